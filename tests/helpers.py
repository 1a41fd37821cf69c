"""Small hand-built tables for edge cases."""

import datetime as dt

from autoledger.sources.tables import SCHEMAS

D = dt.date
TS = dt.datetime


def dealer(dealer_id, country="Montevera", region="Andes Norte", city="Los Tilos", brand="Korvana",
           lat=1.0, lon=2.0):
    return (dealer_id, f"DLR-MV-{dealer_id or 0:05d}", f"Autocentro {dealer_id}", country, city, region, "Standard",
            brand, D(2010, 1, 1), lat, lon)


def sale(sale_id, dealer_id, price, day=D(2024, 1, 10), cost=None, brand="Korvana", segment="SUV", units=1,
         recorded=None, vin=None, finance=True, salesperson="SP-0001", days=5):
    recorded = recorded or TS(day.year, day.month, day.day, 9, 0, 0)
    cost = price * 0.85 if cost is None else cost
    return (sale_id, day, dealer_id, vin or f"VIN{sale_id}", brand, segment, f"{brand} {segment}", units, price, cost,
            finance, salesperson, days, recorded)


def order(order_id, dealer_id, day=D(2024, 1, 10), parts=100.0, hours=2.0, total=None, csi=4, status="Closed",
          updated=None, vin="VIN1", service_type="Mantenimiento"):
    labor = hours * 45.0
    total = parts + labor if total is None else total
    updated = updated or TS(day.year, day.month, day.day, 12, 0, 0)
    return (order_id, day, dealer_id, vin, service_type, hours, parts, labor, total, csi, status, updated)


def stock(day, dealer_id, part, qty, reorder=50, cost=10.0, moved=D(2026, 1, 1), obsolete=False, category="Motor"):
    return (day, dealer_id, part, category, qty, reorder, cost, moved, obsolete)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])
