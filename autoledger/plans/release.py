"""Gold tables that are rebuilt together and released in one step."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.operators.merge import TableVersions
from autoledger.operators.relational import latest_by, lookup_join, one_per_key
from autoledger.plans import curate

GOLD_LAYER_RELEASE_SQL = """
WITH s AS (SELECT * FROM (SELECT * FROM vehicle_sales QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1)
           WHERE sale_price_usd > 0 AND dealer_id IN (SELECT dealer_id FROM dealerships)),
o AS (SELECT * FROM (SELECT * FROM service_orders QUALIFY ROW_NUMBER() OVER (PARTITION BY service_order_id ORDER BY updated_at DESC) = 1)
      WHERE dealer_id IN (SELECT dealer_id FROM dealerships)),
d AS (SELECT DISTINCT dealer_id, country, region FROM dealerships),
k AS (SELECT sale_date AS day, country, region FROM s JOIN d USING (dealer_id) UNION SELECT order_date, country, region FROM o JOIN d USING (dealer_id)),
r AS (SELECT COALESCE(SUM(sale_price_usd), 0) AS usd FROM s),
v AS (SELECT COALESCE(SUM(parts_cost_usd + labor_cost_usd), 0) AS usd FROM o)
SELECT 'dealerships' AS table_name, COUNT(DISTINCT dealer_id) AS n_rows, CAST(NULL AS DOUBLE) AS revenue_usd, CAST(NULL AS DOUBLE) AS service_usd FROM dealerships
UNION ALL SELECT 'vehicle_sales', (SELECT COUNT(*) FROM s), (SELECT usd FROM r), NULL
UNION ALL SELECT 'service_orders', (SELECT COUNT(*) FROM o), NULL, (SELECT usd FROM v)
UNION ALL SELECT 'parts_stock', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM parts_stock)), NULL, NULL
UNION ALL SELECT 'daily_kpis', (SELECT COUNT(*) FROM k), (SELECT usd FROM r), (SELECT usd FROM v)
UNION ALL SELECT 'dealer_months', (SELECT COUNT(*) FROM (SELECT DISTINCT dealer_id, date_trunc('month', sale_date) FROM s)), (SELECT usd FROM r), NULL
"""

#: How revenue and service value are read from each gold table that has them.
REVENUE = {"vehicle_sales": "sale_price_usd", "daily_kpis": "vehicle_revenue_usd", "dealer_months": "revenue_usd"}
SERVICE = {"service_orders": "parts_cost_usd + labor_cost_usd", "daily_kpis": "parts_revenue_usd + service_revenue_usd"}
#: Sums of doubles depend on the order of addition by less than this share of them.
ROUNDING = 1e-9


class ReleaseError(ValueError):
    """The rebuilt tables contradict each other and were not released."""


def _figures(name: str, table: DataFrame) -> tuple[str, int, float | None, float | None]:
    total = lambda sums: F.coalesce(F.sum(F.expr(sums[name])), F.lit(0.0)) if name in sums else F.lit(None).cast("double")
    return (name, *table.agg(F.count(F.lit(1)), total(REVENUE), total(SERVICE)).first())


def check_agreement(figures: list[tuple[str, int, float | None, float | None]]) -> None:
    """Raise ``ReleaseError`` if tables that have the same sum differ in it."""
    for place, name in ((2, "revenue"), (3, "service value")):
        sums = {row[0]: row[place] for row in figures if row[place] is not None}
        least, most = min(sums.values()), max(sums.values())
        if not math.isclose(least, most, rel_tol=ROUNDING, abs_tol=ROUNDING):
            raise ReleaseError(f"gold tables disagree on {name}: {sums}")


def release_gold_layer(release: TableVersions, dealers: DataFrame, sales: DataFrame, orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Rebuild the six gold tables, compare their sums, release them together and list their figures.

    Current sales and orders are the latest versions with a known dealer; sales also need a price.
    Readers take all tables from one record (``TableVersions.read_all``), so they never mix two
    releases. If a table can't be built or the sums disagree, the earlier release stays.
    """
    dealers = release.stage("dealerships", one_per_key(dealers, "dealer_id"))
    known = dealers.select("dealer_id")
    sales = release.stage("vehicle_sales", lookup_join(latest_by(sales, "sale_id", "recorded_at").where("sale_price_usd > 0"), known, "dealer_id", "left_semi"))
    orders = release.stage("service_orders", lookup_join(latest_by(orders, "service_order_id", "updated_at"), known, "dealer_id", "left_semi"))
    tables = {
        "dealerships": dealers,
        "vehicle_sales": sales,
        "service_orders": orders,
        "parts_stock": release.stage("parts_stock", stock.distinct()),
        "daily_kpis": release.stage("daily_kpis", curate.daily_kpis(sales, orders, dealers, null_safe=True)),
        "dealer_months": release.stage("dealer_months", curate.dealer_monthly_sales(sales, dealers)),
    }
    figures = [_figures(name, table) for name, table in tables.items()]
    check_agreement(figures)
    release.commit()
    return dealers.sparkSession.createDataFrame(figures, "table_name string, n_rows bigint, revenue_usd double, service_usd double")
