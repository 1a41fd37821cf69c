"""Vehicle sales routed to a published table or to quarantine, and back once corrected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autoledger.operators.merge import TableVersions
from autoledger.operators.relational import computed_once, latest_by, lookup_join

SALES_QUARANTINE_SQL = """
WITH s AS (SELECT * FROM vehicle_sales QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1),
r AS (SELECT *, NULLIF(concat_ws(',',
        CASE WHEN dealer_id IS NULL OR dealer_id NOT IN (SELECT dealer_id FROM dealerships) THEN 'orphan_dealer' END,
        CASE WHEN sale_price_usd <= 0 THEN 'bad_price' END,
        CASE WHEN vehicle_cost_usd > sale_price_usd THEN 'negative_margin' END), '') AS reasons FROM s)
SELECT sale_id, recorded_at, dealer_id, sale_price_usd, CASE WHEN reasons IS NULL THEN 'published' ELSE 'quarantined' END AS status, reasons
FROM r
"""


def faults(known_dealer: Column) -> dict[str, Column]:
    """What keeps a sale from being published, in the order in which reasons are listed."""
    return {
        "orphan_dealer": ~known_dealer,
        "bad_price": F.col("sale_price_usd") <= 0,
        "negative_margin": F.col("vehicle_cost_usd") > F.col("sale_price_usd"),
    }


def judged(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of a sale's faults, joined by commas; null for a clean one."""
    known = dealers.select("dealer_id", F.lit(True).alias("_known")).where("dealer_id is not null").distinct()
    rows = lookup_join(sales, known, "dealer_id", "left")
    found = F.concat_ws(",", *(F.when(fault, F.lit(name)) for name, fault in faults(F.col("_known").isNotNull()).items()))
    return rows.select(*sales.columns, F.nullif(found, F.lit("")).alias("reasons"))


def publish_with_quarantine(tables: TableVersions, sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Merge captured sales into the tables ``published`` and ``quarantined``, and list where each sale is.

    Each sale is in one of the tables, once, in its latest version. Every run judges all sales
    anew, so a correction moves a sale to the other table, and so does a dealer that has become known.
    Both tables change in one step.
    """
    published, held = tables.read("published"), tables.read("quarantined")
    if published is not None:
        sales = sales.unionByName(published).unionByName(held.drop("reasons"))
    # Written once, as both tables are cut from it.
    rows = computed_once(judged(latest_by(sales, "sale_id", "recorded_at"), dealers))
    published = tables.stage("published", rows.where("reasons is null").drop("reasons"))
    held = tables.stage("quarantined", rows.where("reasons is not null"))
    tables.commit()
    columns = ["sale_id", "recorded_at", "dealer_id", "sale_price_usd"]
    return published.select(*columns, F.lit("published").alias("status"), F.lit(None).cast("string").alias("reasons")).unionByName(
        held.select(*columns, F.lit("quarantined").alias("status"), "reasons"))
