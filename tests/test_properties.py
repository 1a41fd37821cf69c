"""Property tests on small random tables."""

import datetime as dt
from helpers import D, dealer, frame, order, sale
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from autoledger.plans import curate, reports

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

brands = st.sampled_from(["Korvana", "KORVANA", "Korvana ", "Tamaru", "Brevik"])
sales_rows = st.lists(
    st.tuples(st.integers(1, 4), brands, st.floats(0.0, 80000.0, allow_nan=False).map(lambda x: round(x, 2)),
              st.integers(1, 3)),
    min_size=1, max_size=40)


@SETTINGS
@given(sales_rows)
def test_brand_shares_of_a_country_sum_to_100(spark, rows):
    dealers = frame(spark, "dealerships", [dealer(i, country="A" if i % 2 else "B") for i in range(1, 5)])
    sales = frame(spark, "vehicle_sales", [sale(f"S{i}", d, p, brand=b, units=u) for i, (d, b, p, u) in enumerate(rows)])
    out = reports.brand_share_by_country(sales, dealers).collect()
    by_country: dict[str, list[float]] = {}
    for r in out:
        by_country.setdefault(r["country"], []).append(r["share_pct"])
    for shares in by_country.values():
        assert abs(sum(shares) - 100.0) <= 0.005 * len(shares) + 1e-9
    valid = [(d, p) for d, _, p, _ in rows if p > 0]
    assert abs(sum(r["revenue_usd"] for r in out) - sum(p for _, p in valid)) < 1e-6


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(1, 3), st.booleans()), min_size=1, max_size=30,
                unique_by=lambda t: (t[0], t[1])))
def test_flattening_keeps_one_row_per_item_with_unique_masters(spark, items):
    ts = dt.datetime(2024, 1, 1)
    item_rows = [("100", f"{v:010d}", f"{p * 10:06d}", "M1" if m else "M9", "x", 1, 10.0, "P100", "EA", ts)
                 for v, p, m in items]
    header_rows = [("100", f"{v:010d}", D(2024, 1, 1), "U", "OR", 1.0, "USD", "QL01", "C1", D(2024, 1, 2), None, ts)
                   for v in {v for v, _, _ in items} if v != 0]
    it = spark.createDataFrame(item_rows, "mandt string, vbeln string, posnr string, matnr string, arktx string, "
                                          "kwmeng int, netwr double, werks string, meins string, extracted_at timestamp")
    hd = spark.createDataFrame(header_rows, "mandt string, vbeln string, erdat date, ernam string, auart string, "
                                            "netwr double, waerk string, vkorg string, kunnr string, vdatu date, "
                                            "aedat date, extracted_at timestamp")
    cu = spark.createDataFrame([("100", "C1", "Cliente", "QL", "x", "01", "000001", ts)],
                               "mandt string, kunnr string, name1 string, land1 string, ort01 string, regio string, "
                               "pstlz string, extracted_at timestamp")
    ma = spark.createDataFrame([("100", "M1", "FERT", "0001", "EA", 1.0, 1.0, "Material 1")],
                               "mandt string, matnr string, mtart string, matkl string, meins string, brgew double, "
                               "ntgew double, maktx string")
    flat = curate.flatten_sales_documents(it, hd, cu, ma)
    expected = sum(1 for v, _, _ in items if v != 0)
    assert flat.count() == expected
    assert flat.where(F.col("material_description").isNull()).count() == sum(1 for v, _, m in items if v != 0 and not m)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40)), min_size=1, max_size=25))
def test_rolling_sum_equals_brute_force(spark, rows):
    base = dt.date(2024, 1, 1)
    sales = frame(spark, "vehicle_sales", [sale(f"S{i}", d, 100.0 + i, day=base + dt.timedelta(days=k))
                                           for i, (d, k) in enumerate(rows)])
    got = {(r["dealer_id"], r["sale_date"]): (r["rolling_7d_usd"], r["prev_7d_usd"])
           for r in reports.rolling_dealer_revenue_calendar(sales).collect()}
    daily: dict[tuple, float] = {}
    for i, (d, k) in enumerate(rows):
        key = (d, base + dt.timedelta(days=k))
        daily[key] = daily.get(key, 0.0) + 100.0 + i
    for (d, day), _ in daily.items():
        window = sum(v for (d2, day2), v in daily.items() if d2 == d and 0 <= (day - day2).days <= 6)
        prev = daily.get((d, day - dt.timedelta(days=7)))
        assert abs(got[(d, day)][0] - window) < 1e-6
        assert got[(d, day)][1] == prev or abs(got[(d, day)][1] - prev) < 1e-6


def test_order_helper_builds_consistent_totals():
    r = order("O1", 1, parts=10.0, hours=1.0)
    assert r[8] == r[6] + r[7]
