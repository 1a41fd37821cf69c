"""Laws the jobs promise: batch-order independence, restarts, repeatable draws, error bounds."""

import math
import os

import pytest
from conftest import data
from pyspark.sql import functions as F

from autoledger import jobs
from autoledger.operators.merge import TableVersions, upsert_latest
from autoledger.plans import erp, ml, reports
from autoledger.sources import sinks
from autoledger.sources.tables import Tables
from autoledger.streaming import jobs as streaming


def rows(df, order_by=None):
    cols = order_by or df.columns
    return [tuple(r) for r in df.orderBy(*cols).collect()]


def test_upsert_any_batch_split_and_order(spark, scratch):
    sales = Tables(spark, data("sf0.001")).vehicle_sales
    batches = [sales.where(F.hash("sale_id", "recorded_at") % 3 == i) for i in (0, 1, -1, 2, -2)]
    store_a = TableVersions(spark, f"{scratch}/a")
    for i, b in enumerate(batches):
        upsert_latest(store_a, "t", b, "sale_id", "recorded_at")
    store_b = TableVersions(spark, f"{scratch}/b")
    for i, b in reversed(list(enumerate(batches))):
        upsert_latest(store_b, "t", b, "sale_id", "recorded_at")
    # Replaying a batch (a restart after a stop) leaves the table unchanged.
    upsert_latest(store_b, "t", batches[0], "sale_id", "recorded_at")
    one = upsert_latest(TableVersions(spark, f"{scratch}/c"), "t", sales, "sale_id", "recorded_at")
    assert rows(store_a.read("t")) == rows(store_b.read("t")) == rows(one)
    assert one.count() == sales.select("sale_id").distinct().count()


def test_incremental_erp_load_in_batches_equals_one_load(spark, scratch):
    t = Tables(spark, data("sf0.01"))
    items, headers, customers, materials = t.erp_doc_items, t.erp_doc_headers, t.erp_customers, t.erp_materials
    bounds = items.agg(F.min("extracted_at").alias("lo"), F.max("extracted_at").alias("hi")).first()
    span = bounds["hi"] - bounds["lo"]
    cuts = [bounds["lo"] + span * f for f in (0.25, 0.5, 0.75)]
    store = TableVersions(spark, f"{scratch}/erp")
    for cut in cuts + [None]:
        def upto(df, c=cut):
            return df if c is None else df.where(F.col("extracted_at") <= F.lit(c))
        erp.incremental_document_load(store, upto(items), upto(headers), upto(customers), materials)
        if cut is not None:
            q = erp.quarantined_items(store)
            assert q is not None
    once = erp.incremental_document_load(TableVersions(spark, f"{scratch}/once"), items, headers, customers, materials)
    got = store.read("flat_documents")
    assert rows(got, ["surrogate_key"]) == rows(once.select(*got.columns), ["surrogate_key"])
    # A further run with no newer extracts changes nothing.
    again = erp.incremental_document_load(store, items, headers, customers, materials)
    assert again.count() == once.count()


def test_customer_history_merge_equals_full_build(spark, scratch):
    customers = Tables(spark, data("sf0.01")).erp_customers
    store = TableVersions(spark, f"{scratch}/scd2")
    for i in range(3):
        erp.merge_customer_history(store, customers.where(F.abs(F.hash("mandt", "kunnr", "extracted_at")) % 3 == i))
    merged = store.read("customer_history")
    full = erp.customer_history(customers)
    assert rows(merged, ["mandt", "kunnr", "valid_from"]) == rows(full.select(*merged.columns),
                                                                 ["mandt", "kunnr", "valid_from"])
    per_customer = merged.groupBy("mandt", "kunnr").agg(F.count_if("is_current").alias("c"))
    assert per_customer.where(F.col("c") != 1).count() == 0
    overlaps = merged.alias("a").join(merged.alias("b"), ["mandt", "kunnr"]).where(
        (F.col("a.valid_from") < F.col("b.valid_from"))
        & (F.coalesce(F.col("a.valid_to"), F.lit("9999-12-31").cast("timestamp")) > F.col("b.valid_from")))
    assert overlaps.count() == 0


def test_streaming_restart_resumes_without_double_counting(spark, scratch):
    base = data("sf0.01")
    src = f"{scratch}/src"
    sales = Tables(spark, base).vehicle_sales
    sales.where(F.col("recorded_at") < F.lit("2025-01-01").cast("timestamp")).write.parquet(f"{src}/part1")
    sales.where(F.col("recorded_at") >= F.lit("2025-01-01").cast("timestamp")).write.parquet(f"{src}/part2")
    from autoledger.sources.tables import SCHEMAS
    store = f"{scratch}/store"
    stream = spark.readStream.schema(SCHEMAS["vehicle_sales"]).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", True).parquet(f"{src}")
    # First run processes everything available; the second run (a restart) finds nothing new.
    first = streaming.run_dealer_daily_revenue(stream, store, f"{scratch}/ckpt", f"{scratch}/final")
    n1 = first.agg(F.sum("n_sales")).first()[0]
    second = streaming.run_dealer_daily_revenue(stream, store, f"{scratch}/ckpt", f"{scratch}/final")
    assert second.agg(F.sum("n_sales")).first()[0] == n1
    expected = streaming.on_time(sales.where((F.col("dealer_id") != 99999) & (F.col("sale_price_usd") > 0))).count()
    assert n1 == expected
    finalized = spark.read.parquet(f"{scratch}/final")
    assert finalized.count() <= first.count()


def test_items_from_headers_laws(spark):
    headers = Tables(spark, data("sf0.01")).erp_doc_headers
    items = erp.items_from_headers(headers, material_count=100)
    pairs = headers.select("mandt", "vbeln").distinct().count()
    assert items.count() == 3 * pairs
    assert items.where((F.col("kwmeng") < 1) | (F.col("kwmeng") > 5) | (F.col("netwr") < 3000)
                       | (F.col("netwr") > 28000) | (F.length("matnr") != 18)).count() == 0
    again = erp.items_from_headers(headers.repartition(11), material_count=100)
    assert rows(items, ["mandt", "vbeln", "posnr"]) == rows(again, ["mandt", "vbeln", "posnr"])


def test_split_is_repeatable_and_balanced(spark):
    service = Tables(spark, data("sf0.1")).service_orders
    a = ml.train_test_split(service, seed=9)
    b = ml.train_test_split(service.repartition(17), seed=9)
    assert a.count() == service.count()
    assert rows(a) == rows(b)
    share = a.where(F.col("split") == "test").count() / a.count()
    assert abs(share - 0.2) <= 0.01


def test_stratified_sample_bounds(spark):
    t = Tables(spark, data("sf0.1"))
    sample = reports.stratified_sales_sample(t.vehicle_sales, t.dealerships, seed=3, default_fraction=0.05)
    valid = t.vehicle_sales.where((F.col("dealer_id") != 99999) & (F.col("sale_price_usd") > 0)).join(
        t.dealerships.select("dealer_id", "country").distinct(), "dealer_id")
    n = {r["country"]: r["count"] for r in valid.groupBy("country").count().collect()}
    k = {r["country"]: r["count"] for r in sample.groupBy("country").count().collect()}
    for country, size in n.items():
        assert abs(k.get(country, 0) - size * 0.05) <= 4 * math.sqrt(size * 0.05 * 0.95) + 1


def test_approximate_reports_within_bounds(spark):
    t = Tables(spark, data("sf0.1"))
    sales, dealers = t.vehicle_sales, t.dealerships
    approx = {r["country"]: r["approx_vins"] for r in reports.approx_distinct_vins_by_country(sales, dealers).collect()}
    exact = {r["country"]: r["n"] for r in sales.where(F.col("dealer_id") != 99999).join(
        dealers.select("dealer_id", "country").distinct(), "dealer_id")
        .groupBy("country").agg(F.count_distinct("vin").alias("n")).collect()}
    for c, n in exact.items():
        assert abs(approx[c] - n) <= (0.05 * n if n >= 1000 else 50)
    valid = sales.where((F.col("dealer_id") != 99999) & (F.col("sale_price_usd") > 0))
    q = reports.approx_price_quantiles_by_segment(sales).collect()
    for r in q:
        seg = valid.where(F.col("segment").eqNullSafe(F.lit(r["segment"])))
        prices = sorted(x[0] for x in seg.select("sale_price_usd").collect())
        n = len(prices)
        assert r["p25"] <= r["p50"] <= r["p75"] <= r["p90"]
        for name, qq in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            target = math.ceil(qq * n)
            lo, hi = prices.index(r[name]) + 1, n - prices[::-1].index(r[name])
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi
    top = reports.approx_top_salespersons(sales, k=20).collect()
    counts = {r["salesperson_id"]: r["count"] for r in valid.where(F.col("salesperson_id").isNotNull())
              .groupBy("salesperson_id").count().collect()}
    n_total = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[19]
    got = {r["salesperson_id"]: r["approx_sales"] for r in top}
    assert all(abs(got[s] - counts[s]) <= 0.001 * n_total for s in got)
    assert all(s in got for s, c in counts.items() if c > kth + 0.002 * n_total)


def test_clustered_copy_has_disjoint_file_ranges(spark):
    sales = Tables(spark, data("sf0.1")).vehicle_sales
    copy = sinks.write_clustered(sales, "gold", "clustered_probe", ["dealer_id", "sale_date"],
                                 target_rows_per_file=20_000)
    assert copy.count() == sales.count()
    assert copy.exceptAll(sales).count() == 0 and sales.exceptAll(copy).count() == 0
    ranges = (copy.withColumn("f", F.input_file_name()).groupBy("f")
              .agg(F.min(F.struct("dealer_id", "sale_date")).alias("lo"),
                   F.max(F.struct("dealer_id", "sale_date")).alias("hi")).orderBy("lo").collect())
    assert len(ranges) > 1
    for a, b in zip(ranges, ranges[1:]):
        assert tuple(a["hi"]) <= tuple(b["lo"])


def test_report_export_round_trip(spark, scratch):
    t = Tables(spark, data("sf0.01"))
    report = reports.revenue_by_country(t.vehicle_sales, t.dealerships)
    expected = sorted(map(tuple, report.collect()))
    for fmt in ("csv", "parquet"):
        back = sorted(map(tuple, sinks.export_report(report, f"{scratch}/exports", fmt).collect()))
        assert [(c, u) for c, u, _ in back] == [(c, u) for c, u, _ in expected]
        # The report is recomputed for the export; sums of doubles may differ in the last bit.
        assert all(math.isclose(a[2], b[2], rel_tol=1e-12) for a, b in zip(back, expected))


def test_forest_models_reach_quality_gate(spark):
    service = Tables(spark, data("sf0.01")).service_orders
    r = ml.service_total_regression(service).first()
    assert r["r2"] >= 0.7 and r["n_train"] + r["n_test"] == ml.clean_orders(service).count()
    cmp = ml.service_model_comparison(service).collect()
    assert len(cmp) == 2 and all(x["passed"] for x in cmp)


def test_forest_trains_on_a_bounded_number_of_combined_rows(spark, monkeypatch):
    monkeypatch.setattr(ml, "FOREST_ROWS", 2_000)
    rows = spark.range(40_000).select(
        (F.col("id") % 997).cast("double").alias("a"), (F.col("id") % 89).cast("double").alias("b"),
        (F.col("id") % 100 == 0).cast("double").alias("rare"))
    rows = rows.withColumn("y", F.col("a") + 2 * F.col("b") + 5_000 * F.col("rare"))
    for copies in (1, 4):
        train = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
        combined = ml.combined_rows(train, ["a", "b", "rare"], "y")[2]
        held = combined.agg(F.count("*").alias("n"), F.sum("weight").alias("rows"), F.sum(F.expr("weight * y")).alias("y")).first()
        assert held["n"] <= 2_048 and held["rows"] == 40_000 * copies
        assert math.isclose(held["y"], train.agg(F.sum("y")).first()[0], rel_tol=1e-9)
    model = ml.fit_forest(rows, ["a", "b", "rare"], "y", trees=10, depth=8, seed=1)
    metrics = ml.regression_metrics(model.transform(rows), label="y").first()
    assert metrics["r2"] > 0.97
    assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(ml.held_out_metrics(model, rows, "y"), metrics, strict=True))


def test_batch_scoring_publishes_every_clean_row(spark):
    base = data("sf0.01")
    out = jobs.batch_scoring_publication(spark, base)
    assert out.count() == ml.clean_orders(Tables(spark, base).service_orders).count()
    assert set(out.columns) >= {"predicted_total_usd", "model_version", "_scored_at", "_batch_date"}


def test_segmentation_and_forecast_run_on_spark(spark):
    base = data("sf0.01")
    seg = jobs.dealer_segmentation(spark, base)
    assert seg.count() == Tables(spark, base).dealerships.select("dealer_id").distinct().count()
    assert seg.select("segment").distinct().count() <= 4
    fc = jobs.service_demand_forecast(spark, base)
    assert fc.where(F.col("split") == "holdout").count() > 0
    assert fc.where(F.col("predicted_orders").isNull()).count() == 0
    last = Tables(spark, base).service_orders.agg(F.max("order_date")).first()[0]
    coming = fc.where(F.col("order_date") > F.lit(last))
    assert coming.select("order_date").distinct().count() == 7
    assert coming.where("split <> 'forecast' or n_orders is not null").count() == 0
    assert fc.where("split = 'forecast'").count() == coming.count()


def test_reconciliation_reads_the_published_kpis(spark):
    base = data("sf0.001")
    kpis = jobs.daily_kpi_rollup(spark, base)
    before = jobs.kpi_layer_reconciliation(spark, base)
    assert before.where("status = 'mismatch'").count() == 0
    picked = before.where("status = 'match'").orderBy("kpi_date", "country").first()
    # A made-up error of 500 in the published table.
    wrong = (F.col("kpi_date") == F.lit(picked["kpi_date"])) & (F.col("country") == picked["country"])
    altered = kpis.withColumn("vehicle_revenue_usd", F.col("vehicle_revenue_usd") + F.when(wrong, 500.0).otherwise(0.0))
    sinks.publish_table(altered, "gold", "daily_kpis", source=jobs._folder(base))
    found = jobs.kpi_layer_reconciliation(spark, base).where("status = 'mismatch'").collect()
    assert [(r["kpi_date"], r["country"]) for r in found] == [(picked["kpi_date"], picked["country"])]
    # The table of another folder isn't compared with these sales.
    assert jobs.kpi_layer_reconciliation(spark, data("sf0.01")).where("status = 'mismatch'").count() == 0
    jobs.daily_kpi_rollup(spark, base)


@pytest.mark.parametrize("job", [jobs.daily_kpi_rollup, jobs.sales_document_flattening,
                                 jobs.dealer_monthly_data_product, jobs.service_summary_by_dealer])
def test_published_tables_are_registered(spark, job):
    out = job(spark, data("sf0.001"))
    assert out.count() > 0
    listing = sinks.list_layer_tables(spark)
    assert listing.count() > 0


def test_layer_listing_and_generation(spark):
    listing = jobs.layer_catalog_listing(spark, data("sf0.001"))
    assert listing.where(F.col("layer") == "raw").count() >= 8
    gen = jobs.seeded_table_generation(spark, data("sf0.001"))
    assert gen.count() == 9 and gen.where(F.col("row_count") <= 0).count() == 0


def test_scale_dirs_exist():
    for name in ("sf0.001", "sf0.01", "sf0.1"):
        assert os.path.isdir(data(name))


def test_runs_without_new_rows_write_nothing(spark, scratch):
    sales = Tables(spark, data("sf0.01")).vehicle_sales
    tables = TableVersions(spark, f"{scratch}/current")
    first = upsert_latest(tables, "t", sales, "sale_id", "recorded_at")
    record = tables.current()
    for nothing_new in (sales, sales.limit(5), sales.limit(0), sales.withColumn("recorded_at", F.col("recorded_at") - F.expr("INTERVAL 1 DAY"))):
        assert upsert_latest(tables, "t", nothing_new, "sale_id", "recorded_at").count() == first.count()
        assert tables.current() == record
    batch = sales.orderBy("sale_id").limit(3).withColumn("recorded_at", F.col("recorded_at") + F.expr("INTERVAL 1 DAY"))
    moved = upsert_latest(tables, "t", batch, "sale_id", "recorded_at").join(batch.select("sale_id", F.col("recorded_at").alias("r")), "sale_id")
    assert tables.current()["seq"] == record["seq"] + 1
    assert moved.where(F.col("recorded_at") != F.col("r")).count() == 0
    assert tables.read("t").count() == sales.select("sale_id").distinct().count()
