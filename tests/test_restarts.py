"""Loads and streams that stop, resume, or get their input out of order; checks of damaged tables."""

import datetime as dt
import glob
import math
import os
import shutil
import time

import pytest
from conftest import data
from helpers import frame, order, sale
from pyspark.sql import functions as F

from autoledger import jobs
from autoledger.operators import merge
from autoledger.operators.merge import TableVersions
from autoledger.operators.relational import latest_by
from autoledger.plans import erp, ml, quality
from autoledger.sources import sinks
from autoledger.sources.tables import Tables
from autoledger.streaming import jobs as streaming


def same_rows(one, other):
    return one.count() == other.count() and one.exceptAll(other.select(*one.columns)).isEmpty()


def test_late_headers_and_materials_reach_the_flat_documents(spark, scratch, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        t = Tables(spark, data("sf0.001"))
        middle = t.erp_doc_headers.agg(F.percentile_approx(F.unix_micros("extracted_at"), 0.5)).first()[0]
        older = F.unix_micros("extracted_at") <= middle
        some = t.erp_materials.where("matnr % 2 = 0")
        store = TableVersions(spark, f"{scratch}/lag")
        # Headers lag behind the items, and the later half of the headers comes before the older one.
        erp.incremental_document_load(store, t.erp_doc_items, t.erp_doc_headers.where(~older), t.erp_customers, some)
        erp.incremental_document_load(store, t.erp_doc_items, t.erp_doc_headers.where(older), t.erp_customers, some)
        loaded = erp.incremental_document_load(store, t.erp_doc_items, t.erp_doc_headers, t.erp_customers, t.erp_materials)
        once = erp.incremental_document_load(
            TableVersions(spark, f"{scratch}/once"), t.erp_doc_items, t.erp_doc_headers, t.erp_customers, t.erp_materials)
        assert same_rows(loaded, once)
        commit = store.current()["seq"]
        erp.incremental_document_load(store, t.erp_doc_items, t.erp_doc_headers, t.erp_customers, t.erp_materials)
        assert store.current()["seq"] == commit
    finally:
        monkeypatch.undo()
        time.tzset()


MERGES = [jobs.sales_current_upsert, jobs.service_order_current_state, jobs.erp_documents_incremental_merge, jobs.customer_history_scd2]
STREAMS = [jobs.streaming_sales_dedup, jobs.streaming_csi_alerts, jobs.streaming_dealer_daily_revenue, jobs.streaming_daily_kpis]


@pytest.mark.parametrize("job", MERGES + STREAMS)
def test_stopped_jobs_resume(spark, scratch, monkeypatch, job):
    base = shutil.copytree(data("sf0.001"), f"{scratch}/source")
    append = streaming.append_changes

    def stop(*args):
        raise RuntimeError("stopped before the commit")

    def stop_after(folder):
        def write(*batch):
            append(folder)(*batch)
            raise RuntimeError("stopped before the batch was done")
        return write

    with monkeypatch.context() as stopped:
        stopped.setattr(TableVersions, "commit", stop)
        stopped.setattr(streaming, "append_changes", stop_after)
        with pytest.raises(Exception):
            job(spark, base)
    resumed = job(spark, base)
    assert same_rows(resumed, job(spark, data("sf0.001")))
    before = resumed.collect()
    assert sorted(map(str, job(spark, base).collect())) == sorted(map(str, before))


def test_current_tables_from_late_repeated_and_stopped_runs(spark, scratch, monkeypatch):
    """Any sequence of runs leaves the tables of one run over everything, under the same names."""
    t, names = Tables(spark, data("sf0.001")), list(merge.CURRENT_TABLES)
    base = f"{scratch}/landing"

    def deliver(part):
        for name in names:
            rows = t.read(name)
            chosen = F.pmod(F.xxhash64(*merge.CURRENT_TABLES[name].key, merge.CURRENT_TABLES[name].version), F.lit(3)) == part
            rows.where(chosen).write.mode("overwrite").parquet(f"{base}/{name}.parquet")

    deliver(1)
    jobs.current_tables_refresh(spark, base)
    deliver(0)
    with monkeypatch.context() as stopped:
        stopped.setattr(TableVersions, "commit", lambda *args: 1 / 0)
        failed = jobs.current_tables_refresh(spark, base).collect()
        assert {row.n_current for row in failed} == {None}
    for part in (2, 0, 1):
        deliver(part)
        found = jobs.current_tables_refresh(spark, base)
    once = jobs.current_tables_refresh(spark, data("sf0.001")).collect()
    for row, expected in zip(found.collect(), once):
        assert row.amount_total == (None if expected.amount_total is None else pytest.approx(expected.amount_total))
        assert (row.table_name, row.n_current, row.latest_version) == (expected.table_name, expected.n_current, expected.latest_version)
    jobs.current_tables_refresh(spark, base)
    for name, source in merge.CURRENT_TABLES.items():
        assert same_rows(spark.table(f"autoledger_silver.current_{name}"), latest_by(t.read(name), list(source.key), source.version))


def test_a_missing_source_leaves_the_other_current_tables(spark, scratch):
    t = Tables(spark, data("sf0.001"))
    t.erp_customers.write.parquet(f"{scratch}/part/erp_customers.parquet")
    found = {row.table_name: row.n_current for row in jobs.current_tables_refresh(spark, f"{scratch}/part").collect()}
    assert found == {name: None for name in merge.CURRENT_TABLES} | {"erp_customers": t.erp_customers.select("mandt", "kunnr").distinct().count()}


def test_checks_survive_damaged_tables(spark, scratch):
    base = f"{scratch}/damaged"
    t = Tables(spark, data("sf0.001"))
    for name in ("vehicle_sales", "dealerships", "parts_stock"):
        t.read(name).write.parquet(f"{base}/{name}.parquet")
    t.service_orders.drop("csi_score").write.parquet(f"{base}/service_orders.parquet")
    for path in glob.glob(f"{base}/parts_stock.parquet/part-*"):
        size = os.path.getsize(path)
        with open(path, "r+b") as file:  # damaged on purpose
            file.write(b"\0" * size)
    card = {r.rule: r for r in jobs.data_quality_scorecard(spark, base).collect()}
    assert card["csi_out_of_range"].violations is None and "csi_score" in card["csi_out_of_range"].error
    assert card["bad_price"].error is None and card["bad_price"].violations is not None
    assert card["obsolete_moved"].error
    counts = {r.table_name: r for r in jobs.table_row_counts(spark, base).collect()}
    assert counts["vehicle_sales"].ok and not counts["service_orders"].ok and not counts["erp_customers"].present


def test_constant_labels_have_no_r2(spark):
    rows = spark.createDataFrame([(0.1 + 1e8, 1.0)] * 1000, "label double, prediction double")
    assert ml.regression_metrics(rows).first().r2 is None


def test_small_shares_are_not_raised(spark):
    day, later = dt.date(2024, 6, 1), dt.date(2025, 6, 1)
    rows = [order("A", 1, day=day, hours=1.0)] * 20_000 + [order("B", 1, day=day, hours=8.0)] + [order("C", 1, day=later, hours=1.0)] * 100
    found = ml.feature_drift_psi(frame(spark, "service_orders", rows), edges={"labor_hours": [0.0, 4.0, 9.0]}).first().psi
    p, q = [20_000 / 20_001, 1 / 20_001], [1.0, 0.0001]
    assert found == pytest.approx(sum((b - a) * math.log(b / a) for a, b in zip(p, q)))


def test_csv_export_keeps_text(spark, scratch):
    rows = [("Korvana ",), (" x",), ("two\nlines",), ("",), (None,), ('a "b", c',)]
    back = sinks.export_report(spark.createDataFrame(rows, "name string").coalesce(1), f"{scratch}/out")
    assert {tuple(r) for r in back.collect()} == set(rows)


def test_profile_writes_numbers_without_exponent(spark):
    sales = frame(spark, "vehicle_sales", [sale("A", 1, 12345678.5), sale("B", 1, 0.0001)])
    found = {r.column_name: r for r in quality.table_profile(sales).collect()}["sale_price_usd"]
    assert (found.min_value, found.max_value) == ("0.0001", "12345678.5")
