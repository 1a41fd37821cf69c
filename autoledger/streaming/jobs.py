"""Structured Streaming jobs over the sales capture stream and the service-order update stream.

Each job is a function from streaming DataFrames and folders to started queries; the ``run_*``
helpers drive them to the end of the available input with the ``availableNow`` trigger and
return the result. Every query has its own checkpoint folder, so a restarted query resumes
from its last finished micro-batch.

Queries append what changed to a table of changes, which never rewrites what is there. Readers take
the latest change of each key. A micro-batch that is repeated after a failure appends the same
changes again, which alters nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from autoledger.functions.exprs import day_start_utc, round_half_up, valid_sale, week_start
from autoledger.operators.merge import read_if_written
from autoledger.operators.relational import latest_by, one_per_key
from autoledger.sources.tables import SCHEMAS

LATE_AFTER_DAYS = 7
#: Orders every alert and KPI of the service stream is computed from.
ORDER_COLUMNS = ["service_order_id", "updated_at", "order_date", "dealer_id", "status", "csi_score", "labor_cost_usd", "parts_cost_usd"]


def append_changes(folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each micro-batch to the changes in ``folder``, with its number."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(folder)
    return write


def changes(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All changes in ``folder``; none before the first micro-batch."""
    schema = f"{schema}, _batch bigint"
    written = read_if_written(spark, folder, schema)
    return spark.createDataFrame([], schema) if written is None else written


def _start(changed: DataFrame, folder: str, checkpoint: str, mode: str, trigger: dict | None) -> StreamingQuery:
    return (changed.writeStream.outputMode(mode).foreachBatch(append_changes(folder))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# --------------------------------------------------------------------------- dealer daily revenue

DAILY_REVENUE = "dealer_id bigint, sale_date date, revenue_usd double, units bigint, n_sales bigint, late_rows bigint"


def is_late(late_after_days: int = LATE_AFTER_DAYS) -> F.Column:
    """Whether a row was captured more than ``late_after_days`` after the end of its sale day (UTC)."""
    return F.col("recorded_at") > day_start_utc("sale_date", 1 + late_after_days)


def on_time(sales: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    return sales.where(~is_late(late_after_days))


def dealer_daily_revenue_queries(sales_stream: DataFrame, folder: str, checkpoint: str, finalized_path: str,
                                 late_after_days: int = LATE_AFTER_DAYS, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the two queries of the dealer daily revenue stream.

    * ``current``: running totals per (dealer, day), with the rows that came too late to count;
      each micro-batch appends the totals that it changed to ``folder``;
    * ``finalized``: the totals of a day once it can no longer change, i.e. when the watermark
      (latest sale day seen minus the lateness allowance) has passed it.
    """
    late = is_late(late_after_days)
    counts = valid_sale() & ~late
    # Without a watermark, as files may arrive in any order; the state holds one row per dealer and day.
    current = sales_stream.groupBy("dealer_id", "sale_date").agg(
        F.sum(F.when(counts, F.col("sale_price_usd"))).alias("revenue_usd"),
        F.sum(F.when(counts, F.col("units"))).cast("bigint").alias("units"),
        F.count_if(counts).alias("n_sales"),
        F.count_if(late).alias("late_rows"),
    )
    day = sales_stream.where(counts).withColumn("_day", day_start_utc("sale_date")).withWatermark("_day", f"{late_after_days + 1} days")
    finalized = day.groupBy("dealer_id", "sale_date", "_day").agg(
        F.sum("sale_price_usd").alias("revenue_usd"), F.sum("units").cast("bigint").alias("units"), F.count(F.lit(1)).alias("n_sales")).drop("_day")
    return [
        _start(current, folder, f"{checkpoint}/current", "update", trigger),
        finalized.writeStream.outputMode("append").format("parquet").option("path", finalized_path)
        .option("checkpointLocation", f"{checkpoint}/finalized").trigger(**(trigger or {"availableNow": True})).start(),
    ]


def _daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return latest_by(changes(spark, folder, DAILY_REVENUE), ["dealer_id", "sale_date"], "_batch").drop("_batch")


def late_rows_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that were captured too late, per sale day."""
    return _daily_revenue(spark, folder).where("late_rows > 0").groupBy("sale_date").agg(F.sum("late_rows").alias("late_rows"))


def run_dealer_daily_revenue(sales_stream: DataFrame, folder: str, checkpoint: str, finalized_path: str) -> DataFrame:
    """Process the available sales stream and return the current per-dealer daily totals."""
    for query in dealer_daily_revenue_queries(sales_stream, folder, checkpoint, finalized_path):
        _run(query)
    return _daily_revenue(sales_stream.sparkSession, folder).where("n_sales > 0").drop("late_rows")


# --------------------------------------------------------------------------- sales dedup

def run_sales_dedup(sales_stream: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Process the available sales stream and return the latest version of each sale.

    Files may arrive in any order, as versions are compared by when they were recorded.
    """
    _run(_start(sales_stream, folder, checkpoint, "append", None))
    spark, columns = sales_stream.sparkSession, sales_stream.columns
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["vehicle_sales"])
    return latest_by(changes(spark, folder, fields).select(*columns), "sale_id", "recorded_at")


# --------------------------------------------------------------------------- CSI alerts

def current_orders(service_stream: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Process the available order updates and return the latest version of each order."""
    _run(_start(service_stream.select(*ORDER_COLUMNS), folder, checkpoint, "append", None))
    fields = ", ".join(f"{name} {SCHEMAS['service_orders'][name].dataType.simpleString()}" for name in ORDER_COLUMNS)
    return latest_by(changes(service_stream.sparkSession, folder, fields).drop("_batch"), "service_order_id", "updated_at")


def csi_alerts(orders: DataFrame, min_orders: int = 5, threshold: float = 4.0) -> DataFrame:
    """Weekly low-satisfaction alerts from the current version of each order."""
    closed = orders.where(F.col("dealer_id").isNotNull() & (F.col("status") == "Closed")
                          & F.col("csi_score").between(1, 5))
    g = closed.groupBy("dealer_id", week_start("order_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg("csi_score").alias("_mean"))
    return g.where((F.col("n_orders") >= min_orders) & (F.col("_mean") < threshold)).select(
        "dealer_id", "week_start", "n_orders", round_half_up("_mean").alias("csi_avg"))


def run_csi_alerts(service_stream: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Process the available order updates and return the alerts.

    Micro-batches only add the new versions of orders. Alerts are worked out when they are read, as
    a later version can take an order out of a week.
    """
    return csi_alerts(current_orders(service_stream, folder, checkpoint))


# --------------------------------------------------------------------------- daily country KPIs

SALES_SIDE = "kpi_date date, country string, vehicle_revenue_usd double, units_sold bigint"


def run_daily_kpis(sales_stream: DataFrame, service_stream: DataFrame, dealers: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Process both streams and return the KPIs per day and country.

    Every sale row counts, so Spark's state store keeps their sums, and each micro-batch appends
    those that it changed. Service orders count once in their latest version, so that side
    appends the versions and sums them up when the KPIs are read. A side without rows for a
    day and country contributes zeros.
    """
    spark = sales_stream.sparkSession
    lookup = one_per_key(dealers.select("dealer_id", "country"), "dealer_id")
    sums = sales_stream.where(F.col("dealer_id") != 99999).join(lookup, "dealer_id").groupBy(F.col("sale_date").alias("kpi_date"), "country").agg(
        F.sum("sale_price_usd").alias("vehicle_revenue_usd"), F.sum("units").cast("bigint").alias("units_sold"))
    _run(_start(sums, f"{folder}/sales", f"{checkpoint}/sales", "update", None))
    sales = latest_by(changes(spark, f"{folder}/sales", SALES_SIDE), ["kpi_date", "country"], "_batch").drop("_batch")
    orders = current_orders(service_stream, f"{folder}/orders", f"{checkpoint}/orders")
    # Summed up per dealer first: the join then sees one row per dealer and day.
    per_dealer = orders.groupBy("dealer_id", F.col("order_date").alias("kpi_date")).agg(
        F.sum("labor_cost_usd").alias("labor"), F.sum("parts_cost_usd").alias("parts"))
    service = per_dealer.join(lookup, "dealer_id").groupBy("kpi_date", "country").agg(
        F.sum("labor").alias("service_revenue_usd"), F.sum("parts").alias("parts_revenue_usd"))
    return sales.join(service, ["kpi_date", "country"], "full_outer").fillna(0)


DEALER_DAILY_REVENUE_SQL = """
SELECT dealer_id, sale_date, SUM(sale_price_usd) AS revenue_usd, CAST(SUM(units) AS BIGINT) AS units,
       COUNT(*) AS n_sales
FROM vehicle_sales
WHERE dealer_id <> 99999 AND sale_price_usd > 0
  AND recorded_at <= CAST(sale_date AS TIMESTAMP) + INTERVAL 8 DAY
GROUP BY dealer_id, sale_date
"""

CSI_ALERTS_SQL = """
WITH l AS (SELECT * FROM service_orders
           QUALIFY ROW_NUMBER() OVER (PARTITION BY service_order_id ORDER BY updated_at DESC) = 1)
SELECT dealer_id, CAST(date_trunc('week', order_date) AS DATE) AS week_start, COUNT(*) AS n_orders,
       ROUND(AVG(csi_score), 2) AS csi_avg
FROM l
WHERE dealer_id IS NOT NULL AND status = 'Closed' AND csi_score BETWEEN 1 AND 5
GROUP BY 1, 2
HAVING COUNT(*) >= 5 AND AVG(csi_score) < 4.0
"""

DAILY_COUNTRY_KPIS_SQL = """
WITH d AS (SELECT DISTINCT dealer_id, country FROM dealerships),
s AS (SELECT v.sale_date AS kpi_date, d.country, SUM(v.sale_price_usd) AS vehicle_revenue_usd,
             CAST(SUM(v.units) AS BIGINT) AS units_sold
      FROM vehicle_sales v JOIN d ON v.dealer_id = d.dealer_id WHERE v.dealer_id <> 99999 GROUP BY 1, 2),
l AS (SELECT * FROM service_orders
      QUALIFY ROW_NUMBER() OVER (PARTITION BY service_order_id ORDER BY updated_at DESC) = 1),
o AS (SELECT l.order_date AS kpi_date, d.country, SUM(l.labor_cost_usd) AS service_revenue_usd,
             SUM(l.parts_cost_usd) AS parts_revenue_usd
      FROM l JOIN d ON l.dealer_id = d.dealer_id GROUP BY 1, 2)
SELECT COALESCE(s.kpi_date, o.kpi_date) AS kpi_date, COALESCE(s.country, o.country) AS country,
       COALESCE(s.vehicle_revenue_usd, 0) AS vehicle_revenue_usd, COALESCE(s.units_sold, 0) AS units_sold,
       COALESCE(o.service_revenue_usd, 0) AS service_revenue_usd, COALESCE(o.parts_revenue_usd, 0) AS parts_revenue_usd
FROM s FULL OUTER JOIN o ON s.kpi_date = o.kpi_date AND s.country = o.country
"""
