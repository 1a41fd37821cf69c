"""Physical plans: filters and column pruning reach the scan, lookups are broadcast,
facts are aggregated before joins, and no Python evaluation sits in the report plans."""

import contextlib
import io

import pytest
from conftest import data

from autoledger import jobs

from autoledger.sources.tables import Tables


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_brand_share_prunes_pushes_and_broadcasts(spark):
    p = plan(jobs.brand_share_by_country(spark, data("sf0.01")))
    assert "ReadSchema: struct<dealer_id:bigint,oem_brand:string,units:int,sale_price_usd:double>" in p
    assert "GreaterThan(sale_price_usd,0.0)" in p and "Not(EqualTo(dealer_id,99999))" in p
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_recent_projection_reads_four_columns_with_date_bound(spark):
    p = plan(jobs.recent_sales_projection(spark, data("sf0.01")))
    schema = next(line for line in p.splitlines() if line.startswith("ReadSchema"))
    assert sorted(schema[len("ReadSchema: struct<"):-1].split(",")) == [
        "dealer_id:bigint", "oem_brand:string", "sale_date:date", "sale_price_usd:double"]
    assert "GreaterThanOrEqual(sale_date" in p


def test_orphans_are_a_broadcast_anti_join(spark):
    p = plan(jobs.orphan_sales(spark, data("sf0.01")))
    assert "BroadcastHashJoin LeftAnti" in p


def test_scorecard_reads_the_stock_once(spark):
    p = plan(jobs.dealer_scorecard(spark, data("sf0.01")))
    scans = [line for line in p.splitlines() if line.startswith("Location") and "parts_stock" in line]
    assert len(scans) == 1


def test_sales_are_reduced_per_dealer_before_the_join(spark):
    p = plan(jobs.revenue_by_country(spark, data("sf0.01")))
    join_at = p.index("BroadcastHashJoin")
    assert "HashAggregate" in p[join_at:]


@pytest.mark.parametrize("job", [
    jobs.brand_share_by_country, jobs.daily_kpis_null_safe, jobs.dealer_scorecard, jobs.vehicle_service_lifetime,
    jobs.customer_revenue_by_country, jobs.data_quality_scorecard, jobs.rolling_dealer_revenue_calendar,
    jobs.delivery_time_percentiles, jobs.approx_distinct_vins_by_country,
])
def test_no_python_evaluation(spark, job):
    p = plan(job(spark, data("sf0.01")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_lookup_join_falls_back_to_shuffle_above_its_row_limit(spark):
    from autoledger.operators.relational import lookup_join

    t = Tables(spark, data("sf0.01"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        small = plan(lookup_join(t.vehicle_sales, t.dealerships.select("dealer_id", "country"), "dealer_id"))
        large = plan(lookup_join(t.vehicle_sales, t.dealerships.select("dealer_id", "country"), "dealer_id",
                                 max_rows=10))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large and "SortMergeJoin" in large


def test_registering_never_drops_a_managed_table(spark):
    from autoledger.sources import sinks

    spark.sql("CREATE DATABASE IF NOT EXISTS autoledger_managed_probe")
    spark.range(3).write.mode("overwrite").saveAsTable("autoledger_managed_probe.kept")
    with pytest.raises(ValueError):
        sinks.register_table(spark, "autoledger_managed_probe.kept", data("sf0.001") + "/dealerships.parquet")
    assert spark.table("autoledger_managed_probe.kept").count() == 3
