"""Releases, shares, change trails and material pairs with results worked out by hand. All rows are made up."""

import datetime as dt
import hashlib
import hmac
import os

import pytest
from helpers import D, TS, dealer, frame, order, sale, stock

from autoledger.functions.exprs import plain_number
from autoledger.operators.merge import TableVersions
from autoledger.plans import affinity, audit, curate, partners, release


def tuples(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def network(spark, *sales):
    return (frame(spark, "dealerships", [dealer(1), dealer(1), dealer(2, region=None)]), frame(spark, "vehicle_sales", sales),
            frame(spark, "service_orders", [order("a", 1), order("a", 1), order("b", 7), order("c", 2, day=D(2024, 2, 1), parts=10.0, hours=2.0)]),
            frame(spark, "parts_stock", [stock(D(2026, 1, 1), 1, "P", 3)] * 2))


def test_readers_find_one_whole_release(spark, scratch, monkeypatch):
    versions = TableVersions(spark, f"{scratch}/release")
    first = [sale("A", 1, 10.0), sale("A", 1, 12.0, recorded=TS(2024, 2, 2)), sale("B", 7, 5.0), sale("C", 2, 0.0)]
    found = {row[0]: tuple(row)[1:] for row in release.release_gold_layer(versions, *network(spark, *first)).collect()}
    assert found == {"dealerships": (2, None, None), "vehicle_sales": (1, 12.0, None), "service_orders": (2, None, 290.0),
                     "parts_stock": (1, None, None), "daily_kpis": (2, 12.0, 290.0), "dealer_months": (1, 12.0, None)}
    before = {name: tuples(table) for name, table in versions.read_all().items()}

    # A table that loses rows contradicts the others: nothing of the run is released.
    with monkeypatch.context() as patched:
        patched.setattr(curate, "dealer_monthly_sales", lambda sales, dealers: sales.selectExpr("sale_price_usd as revenue_usd").limit(1))
        with pytest.raises(release.ReleaseError, match="revenue"):
            release.release_gold_layer(versions, *network(spark, *first, sale("D", 2, 7.0)))
    assert {name: tuples(table) for name, table in versions.read_all().items()} == before

    release.release_gold_layer(TableVersions(spark, versions.root), *network(spark, *first, sale("D", 2, 7.0)))
    assert versions.read_all()["vehicle_sales"].count() == 2


def test_an_empty_network_is_released(spark, scratch):
    empty = [table.limit(0) for table in network(spark, sale("A", 1, 1.0))]
    found = tuples(release.release_gold_layer(TableVersions(spark, f"{scratch}/release"), *empty))
    assert [row[1:] for row in found] == [(0, 0.0, 0.0), (0, 0.0, None), (0, None, None), (0, None, None), (0, None, 0.0), (0, 0.0, None)]


def test_each_brand_gets_its_own_vehicles_only(spark, scratch):
    sales = frame(spark, "vehicle_sales", [
        sale("1", 1, 10.0, vin="V", brand=" korvana"), sale("2", 1, 20.0, vin="V", brand="BREVIK"),  # sold twice on one day
        sale("3", 9, 30.0, vin="W", brand="BREVIK"), sale("4", 99999, 30.0, vin="X", brand="BREVIK")])
    orders = frame(spark, "service_orders", [
        order("a", 1, vin="V"), order("b", 1, vin="X"), order("c", None, vin="W"), order("d", 1, vin="W", status="Cancelled")])
    events = partners.shared_events(sales, orders, frame(spark, "dealerships", [dealer(1), dealer(1)]))
    found = partners.write_brand_shares(events, b"made up", f"{scratch}/shares")
    assert found.columns == ["brand", "event", "event_id", "event_date", "country", "vehicle_token", "amount_usd"]
    token = {vin: hmac.new(b"made up", vin.encode(), hashlib.sha256).hexdigest() for vin in "VW"}
    assert {(r.brand, r.event, r.event_id, r.country, r.vehicle_token) for r in found.collect()} == {
        ("KORVANA", "sale", "1", "Montevera", token["V"]), ("BREVIK", "sale", "2", "Montevera", token["V"]), ("BREVIK", "sale", "3", None, token["W"]),
        ("KORVANA", "service", "a", "Montevera", token["V"]), ("BREVIK", "service", "c", None, token["W"])}
    assert {name for name in os.listdir(f"{scratch}/shares") if "=" in name} == {"share=KORVANA", "share=BREVIK"}
    for brand in ("KORVANA", "BREVIK"):
        assert {r.brand for r in spark.read.parquet(f"{scratch}/shares/share={brand}").collect()} == {brand}


def test_the_key_of_pseudonyms_stays_out_of_plans(spark):
    rows = spark.createDataFrame([("V",), (None,)], "vin string").select(partners.pseudonym("vin", b"made-up-key").alias("token"))
    assert "made-up-key" not in rows._jdf.queryExecution().toString()
    assert [r.token for r in rows.collect()][1] is None


def test_changes_between_versions(spark):
    first, second, third = (TS(2024, 1, day) for day in (1, 2, 3))
    rows = [("100", "A", 10000000.0, "USD", first), ("100", "A", None, "USD", second), ("100", "A", None, "USD", second),
            ("100", "A", 0.5, "usd", third), ("100", "B", 1.0, "USD", first), ("200", "A", 2.0, "USD", second)]
    limits = frame(spark, "erp_credit_limits", rows[::-1])
    assert tuples(audit.value_changes(limits, ("mandt", "kunnr"), "extracted_at")) == sorted([
        ("100|A", "klimk", second, "10000000", None), ("100|A", "klimk", third, None, "0.5"), ("100|A", "waers", third, "USD", "usd")], key=str)
    assert audit.value_changes(limits.limit(0), ("mandt", "kunnr"), "extracted_at").count() == 0


def test_plain_numbers(spark):
    expected = {45000.0: "45000", 0.5: "0.5", -1.25e-5: "-0.0000125", 1.2e7: "12000000", 123456789.12: "123456789.12", 1e22: "1" + "0" * 22, -0.0: "0", 100.0: "100"}
    rows = spark.createDataFrame([(x,) for x in expected], "x double").select("x", plain_number("x").alias("text")).collect()
    assert {row.x: row.text for row in rows} == expected


def test_materials_ordered_together(spark):
    at, later = TS(2024, 1, 1), TS(2024, 2, 1)

    def item(document, position, material, client="100", extracted=at):
        return (client, document, position, material, "x", 1, 5.0, "P", "ST", extracted)

    items = frame(spark, "erp_doc_items", [
        item("1", "10", "A"), item("1", "20", "B"), item("1", "30", "B"), item("1", "20", "B"),
        item("2", "10", "A"), item("2", "20", "B"), item("2", "20", "C", extracted=later),  # B was replaced by C
        item("3", "10", "A"), item("4", "10", "C"), item("1", "10", "C", client="200")])
    materials = frame(spark, "erp_materials", [("100", "A", "T", "G", "ST", 1.0, 1.0, "Filtro"), ("200", "B", "T", "G", "ST", 1.0, 1.0, "other client")])
    third = pytest.approx(1 / 3)
    assert tuples(affinity.material_affinity(items, materials)) == [
        ("100", "A", "B", "Filtro", None, 1, 3, 1, third, 1.0, pytest.approx(4 / 3)),
        ("100", "A", "C", "Filtro", None, 1, 3, 2, third, 0.5, pytest.approx(4 / 6))]


def test_days_without_kpis(spark):
    dealers, sales, orders, _ = network(spark, sale("A", 1, 10.0, day=D(2024, 1, 30)), sale("B", 99999, 1.0, day=D(2024, 2, 3)))
    orders = orders.where("order_date > '2024-01-15'")
    kpis = curate.daily_kpis(sales, orders, dealers)
    found = curate.kpi_gaps(kpis, "folder", sales, orders, dealers)
    assert tuples(found) == [(dt.date(2024, *day), "Montevera", "folder") for day in ((1, 31), (2, 2), (2, 3))]
    assert curate.kpi_gaps(kpis, "folder", sales.limit(0), orders.limit(0), dealers).count() == 0
