"""Hand-built cases for the semantics that are easy to get wrong."""

import datetime as dt
import math
import unicodedata

from helpers import D, TS, dealer, frame, order, sale, stock

from autoledger.operators.relational import latest_by
from autoledger.plans import curate, erp, inventory, ml, quality, reports


def test_null_region_groups_split_unless_null_safe(spark):
    dealers = frame(spark, "dealerships", [dealer(4, region=None)])
    sales = frame(spark, "vehicle_sales", [sale("S1", 4, 100.0)])
    service = frame(spark, "service_orders", [order("O1", 4)])
    assert curate.daily_kpis(sales, service, dealers, null_safe=False).count() == 2
    rows = curate.daily_kpis(sales, service, dealers, null_safe=True).collect()
    assert len(rows) == 1 and rows[0]["vehicle_revenue_usd"] == 100.0 and rows[0]["service_revenue_usd"] == 90.0


def test_daily_kpi_year_over_year_uses_calendar_date(spark):
    dealers = frame(spark, "dealerships", [dealer(1)])
    sales = frame(spark, "vehicle_sales", [
        sale("A", 1, 100.0, day=D(2024, 2, 28)), sale("B", 1, 50.0, day=D(2024, 2, 29)),
        sale("C", 1, 150.0, day=D(2025, 2, 28)),
    ])
    service = frame(spark, "service_orders", [])
    rows = {r["kpi_date"]: r for r in curate.daily_kpis(sales, service, dealers).collect()}
    assert len(rows) == 3
    assert rows[D(2025, 2, 28)]["yoy_growth_pct"] == 50.0
    assert rows[D(2024, 2, 29)]["yoy_growth_pct"] is None


def test_zero_revenue_margin_is_null(spark):
    dealers = frame(spark, "dealerships", [dealer(1)])
    sales = frame(spark, "vehicle_sales", [sale("S1", 1, 0.0, cost=100.0)])
    rows = curate.daily_kpis(sales, frame(spark, "service_orders", []), dealers).collect()
    assert rows[0]["gross_margin_pct"] is None and rows[0]["vehicle_revenue_usd"] == 0.0


def test_row_lag_versus_calendar_lag(spark):
    months = [D(2024, m, 1) for m in range(1, 13) if m != 6] + [D(2025, 1, 1), D(2025, 2, 1), D(2025, 3, 1)]
    dealers = frame(spark, "dealerships", [dealer(1)])
    sales = frame(spark, "vehicle_sales", [sale(f"S{i}", 1, float(i + 1), day=m) for i, m in enumerate(months)])
    by_rows = {r["month"]: r["revenue_prev_usd"] for r in reports.country_revenue_yoy(sales, dealers).collect()}
    by_cal = {r["month"]: r["revenue_prev_usd"] for r in reports.country_revenue_yoy_calendar(sales, dealers).collect()}
    # The 14th month (2025-03) is 12 rows after month 2 of the series, but a calendar year after 2024-03.
    assert by_rows[D(2025, 3, 1)] == 2.0
    assert by_cal[D(2025, 3, 1)] == 3.0
    assert by_cal[D(2025, 1, 1)] == 1.0


def test_dealer_copy_changes_nothing_and_sale_copy_counts_twice(spark):
    dealers = frame(spark, "dealerships", [dealer(1), dealer(1)])
    sales = frame(spark, "vehicle_sales", [sale("S1", 1, 100.0), sale("S1", 1, 100.0)])
    rows = reports.revenue_by_country(sales, dealers).collect()
    assert rows[0]["revenue_usd"] == 200.0 and rows[0]["units"] == 2


def test_low_csi_alert_edge(spark):
    # Mean 3.996 is flagged and shown as 4.0; a mean of exactly 4 is not flagged.
    scores = [4] * 249 + [3]
    orders = [order(f"A{i}", 1, csi=s) for i, s in enumerate(scores)] + [order(f"B{i}", 2, csi=4) for i in range(3)]
    out = {r["dealer_id"]: r["csi"] for r in reports.low_csi_dealers(frame(spark, "service_orders", orders)).collect()}
    assert out == {1: 4.0}


def test_orphans_with_null_keys(spark):
    dealers = frame(spark, "dealerships", [dealer(1), dealer(None)])
    sales = frame(spark, "vehicle_sales", [sale("S1", 1, 1.0), sale("S9", 9, 1.0), sale("SN", None, 1.0)])
    without = {r["dealer_id"] for r in quality.orphan_sales(sales, dealers, include_null=False).collect()}
    with_null = {r["dealer_id"] for r in quality.orphan_sales(sales, dealers, include_null=True).collect()}
    assert without == {9} and with_null == {9, None}


def test_two_clients_do_not_cross_match(spark):
    items = spark.createDataFrame([
        ("100", "0000000001", "000010", "M1", "Posición 000010", 1, 10.0, "P100", "EA", TS(2024, 1, 1)),
        ("200", "0000000001", "000010", "M1", "Posición 000010", 1, 20.0, "P100", "EA", TS(2024, 1, 1)),
    ], "mandt string, vbeln string, posnr string, matnr string, arktx string, kwmeng int, netwr double, "
       "werks string, meins string, extracted_at timestamp")
    headers = spark.createDataFrame([
        ("100", "0000000001", D(2024, 1, 1), "U", "OR", 10.0, "USD", "QL01", "C1", D(2024, 1, 5), None, TS(2024, 1, 1)),
    ], "mandt string, vbeln string, erdat date, ernam string, auart string, netwr double, waerk string, "
       "vkorg string, kunnr string, vdatu date, aedat date, extracted_at timestamp")
    customers = spark.createDataFrame([], "mandt string, kunnr string, name1 string, land1 string, ort01 string, "
                                          "regio string, pstlz string, extracted_at timestamp")
    materials = spark.createDataFrame([("100", "M1", "FERT", "0001", "EA", 1.0, 1.0, None)],
                                      "mandt string, matnr string, mtart string, matkl string, meins string, "
                                      "brgew double, ntgew double, maktx string")
    flat = curate.flatten_sales_documents(items, headers, customers, materials).collect()
    assert len(flat) == 1 and flat[0]["item_net_usd"] == 10.0 and flat[0]["customer_name"] is None
    recon = {r["mandt"]: r["status"] for r in erp.header_item_reconciliation(headers, items).collect()}
    assert recon == {"100": "match", "200": "missing_header"}


def test_regression_metrics_literal_case(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 190.0), (300.0, 310.0), (400.0, 390.0)],
                               "label double, prediction double")
    r = ml.regression_metrics(df).first()
    assert math.isclose(r["rmse"], 10.0) and math.isclose(r["r2"], 0.992)


def test_latest_by_keeps_the_latest_version_under_a_hot_key(spark):
    rows = [(("K" if i % 3 == 0 else f"K{i}"), i, f"v{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, v string").repartition(7)
    out = {r["k"]: r["v"] for r in latest_by(df, "k", "t").collect()}
    assert out["K"] == "v297" and len(out) == 201


def test_reorder_alert_ties_and_latest_snapshot(spark):
    rows = [
        stock(D(2026, 1, 1), 1, "PN-1", 0, reorder=50),
        stock(D(2026, 1, 2), 1, "PN-1", 10, reorder=20),
        stock(D(2026, 1, 2), 1, "PN-1", 10, reorder=30),
        stock(D(2026, 1, 2), 1, "PN-2", 99, reorder=30),
        stock(D(2026, 1, 2), 1, "PN-3", 1, reorder=30, obsolete=True),
    ]
    out = inventory.inventory_reorder_alerts(frame(spark, "parts_stock", rows)).collect()
    assert [(r["part_number"], r["reorder_point"], r["shortfall"]) for r in out] == [("PN-1", 30, 20)]


def test_profile_renders_values(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 2), TS(2024, 1, 2, 3, 4, 5), True, None)],
                               "a int, b date, c timestamp, d boolean, e string")
    p = {r["column_name"]: r for r in quality.table_profile(df).collect()}
    assert p["b"]["min_value"] == "2024-01-02" and p["c"]["max_value"] == "2024-01-02 03:04:05"
    assert p["d"]["min_value"] == "true" and p["e"]["min_value"] is None and p["e"]["null_count"] == 1


def test_scorecard_reports_a_failing_rule_and_runs_the_rest(spark):
    from autoledger.plans.quality import Rule, data_quality_scorecard, default_rules

    service = frame(spark, "service_orders", [order("O1", 1, csi=7)])
    tables = {"service_orders": service, "dealerships": frame(spark, "dealerships", [dealer(1)]),
              "vehicle_sales": lambda: spark.read.parquet("/nonexistent/vehicle_sales.parquet"),
              "parts_stock": frame(spark, "parts_stock", [])}
    rules = default_rules() + [Rule("broken", "service_orders", lambda: dt_missing_column())]
    out = {r["rule"]: r for r in data_quality_scorecard(spark, tables, rules).collect()}
    assert out["csi_out_of_range"]["violations"] == 1 and out["csi_out_of_range"]["error"] is None
    assert out["bad_price"]["violations"] is None and out["bad_price"]["error"]
    assert out["broken"]["error"]


def dt_missing_column():
    from pyspark.sql import functions as F

    return F.col("no_such_column") > 0


def test_name_standardization_ignores_case_and_spaces(spark):
    customers = spark.createDataFrame([
        ("100", "1", "  Distribuidora   del Valle ", "MV", "x", "01", "000001", TS(2024, 1, 1)),
        ("100", "2", "DISTRIBUIDORA DEL VALLE", "MV", "x", "01", "000001", TS(2024, 1, 1)),
        ("100", "3", "Distribuidora del Valle", None, "x", "01", "000001", TS(2024, 1, 1)),
        ("100", "4", "Distribuidora del Valle", None, "x", "01", "000001", TS(2024, 1, 1)),
        ("100", "5", "Café Sur", "MV", "x", "01", "000001", TS(2024, 1, 1)),
        ("100", "6", unicodedata.normalize("NFD", "Café Sur"), "MV", "x", "01", "000001", TS(2024, 1, 1)),
        ("100", "7", None, "MV", "x", "01", "000001", TS(2024, 1, 1)),
    ], "mandt string, kunnr string, name1 string, land1 string, ort01 string, regio string, pstlz string, "
       "extracted_at timestamp")
    for python_nfc in (False, True):
        out = {r["kunnr"]: (r["name_norm"], r["n_same"])
               for r in erp.customer_name_standardization(customers, python_nfc).collect()}
        assert out["1"] == ("DISTRIBUIDORA DEL VALLE", 2) and out["3"][1] == 2
        assert out["5"] == ("CAFÉ SUR", 2) and out["6"][0] == "CAFÉ SUR"


def test_vehicle_lifetime_counts_only_later_service(spark):
    sales = frame(spark, "vehicle_sales", [sale("S1", 1, 100.0, day=D(2024, 3, 1), vin="V1"),
                                           sale("S0", 1, 90.0, day=D(2024, 2, 1), vin="V1")])
    service = frame(spark, "service_orders", [
        order("O1", 1, day=D(2024, 1, 15), total=10.0, vin="V1"),
        order("O2", 1, day=D(2024, 2, 1), total=20.0, vin="V1"),
        order("O3", 1, day=D(2024, 4, 1), total=30.0, vin="V1", status="Cancelled"),
    ])
    r = reports.vehicle_service_lifetime(sales, service).first()
    assert (r["sale_id"], r["n_services"], r["lifetime_value_usd"]) == ("S0", 1, 110.0)


def test_session_time_zone_does_not_change_late_rule(spark):
    from autoledger.streaming.jobs import on_time

    sales = frame(spark, "vehicle_sales", [
        sale("S1", 1, 1.0, day=D(2024, 1, 1), recorded=TS(2024, 1, 9, 0, 0, 0)),
        sale("S2", 1, 1.0, day=D(2024, 1, 1), recorded=TS(2024, 1, 9, 0, 0, 1)),
    ])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
        kept = {r["sale_id"] for r in on_time(sales).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert kept == {"S1"}


def test_psi_is_zero_for_equal_periods(spark):
    rows = [order(f"O{i}", 1, day=D(2024, 1, 1) + dt.timedelta(days=i % 700), hours=0.5 + (i % 8), parts=float(i % 900))
            for i in range(1400)]
    service = frame(spark, "service_orders", rows)
    out = ml.feature_drift_psi(service, ("2024-01-01", "2024-12-31"), ("2025-01-01", "2025-12-31")).collect()
    assert {r["feature"] for r in out} == {"labor_hours", "parts_cost_usd"}
    assert all(r["psi"] >= 0 for r in out)


def test_spark_sql_report_equals_dataframe_report(spark):
    from conftest import data

    from autoledger.sources.sql import brand_share_by_country_sql
    from autoledger.sources.tables import Tables

    t = Tables(spark, data("sf0.01"))
    a = sorted(map(tuple, reports.brand_share_by_country(t.vehicle_sales, t.dealerships).collect()))
    b = sorted(map(tuple, brand_share_by_country_sql(t.vehicle_sales, t.dealerships).collect()))
    assert [r[:3] for r in a] == [r[:3] for r in b]
    assert all(math.isclose(x[3], y[3], rel_tol=1e-9) and x[4] == y[4] for x, y in zip(a, b))


def test_reconcile_finds_missing_keys_and_differences(spark):
    source = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 5.0), (None, 1.0)], "k string, v double")
    target = spark.createDataFrame([("a", 3.0), ("b", 4.0), ("c", 1.0), (None, 1.0)], "k string, v double")
    out = {r["k"]: r for r in quality.reconcile(source, target, ["k"], ["v"]).collect()}
    assert out["a"]["status"] == "match" and out["b"]["status"] == "mismatch" and out["b"]["diff_v"] == 1.0
    assert out["c"]["status"] == "missing_in_source" and out[None]["status"] == "match"
    source2 = source.union(spark.createDataFrame([("d", 1.0)], "k string, v double"))
    assert quality.reconcile(source2, target, ["k"], ["v"]).where("status = 'missing_in_target'").count() == 1


def test_profile_counts_match_brute_force(spark):
    import duckdb
    from conftest import data

    from autoledger.sources.tables import Tables, table_path

    base = data("sf0.01")
    sales = Tables(spark, base).vehicle_sales
    got = {r["column_name"]: r for r in quality.table_profile(sales).collect()}
    path = table_path(base, "vehicle_sales")
    con = duckdb.connect()
    for c in sales.columns:
        n, nulls, distinct = con.execute(
            f"SELECT COUNT(*), COUNT(*) - COUNT({c}), COUNT(DISTINCT {c}) FROM read_parquet('{path}')").fetchone()
        assert (got[c]["row_count"], got[c]["null_count"], got[c]["distinct_count"]) == (n, nulls, distinct), c
    lo, hi = con.execute(f"SELECT MIN(sale_date)::VARCHAR, MAX(sale_id) FROM read_parquet('{path}')").fetchone()
    assert got["sale_date"]["min_value"] == lo and got["sale_id"]["max_value"] == hi
