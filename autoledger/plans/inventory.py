"""Parts-stock jobs: reorder alerts, stock value and obsolete exposure.

Stock is a series of snapshots per dealer. "Latest snapshot" jobs find each dealer's
greatest ``snapshot_date`` with a small grouped aggregate and keep that snapshot's rows
with a left-semi join, so only one snapshot per dealer flows into the rest of the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autoledger.functions.exprs import month_start, pct
from autoledger.operators.relational import lookup_join
from autoledger.plans.quality import OBSOLETE_MOVEMENT_SINCE
from autoledger.plans.reports import dealer_lookup, dealer_pairs, stock_at_latest_snapshot


def stock_value(qty: str = "on_hand_qty", cost: str = "unit_cost_usd"):
    """Value of a stock row, counting negative quantities as 0."""
    return F.greatest(F.col(qty), F.lit(0)) * F.col(cost)


INVENTORY_REORDER_ALERTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM parts_stock),
l AS (SELECT dealer_id, MAX(snapshot_date) AS snap FROM s GROUP BY dealer_id),
p AS (SELECT s.* FROM s JOIN l ON s.dealer_id = l.dealer_id AND s.snapshot_date = l.snap
      QUALIFY ROW_NUMBER() OVER (PARTITION BY s.dealer_id, s.part_number
                                 ORDER BY s.on_hand_qty ASC, s.reorder_point DESC, s.obsolete_flag ASC) = 1)
SELECT dealer_id, snapshot_date, part_number, on_hand_qty, reorder_point,
       reorder_point - on_hand_qty AS shortfall
FROM p WHERE on_hand_qty <= reorder_point AND NOT obsolete_flag
"""


def inventory_reorder_alerts(stock: DataFrame) -> DataFrame:
    """Parts at or below their reorder point in each dealer's latest snapshot.

    Within the snapshot, one row per (dealer, part) is kept, whether or not it repeats: the smallest quantity, ties by the largest reorder point, then a non-obsolete
    row before an obsolete one.
    """
    latest = stock_at_latest_snapshot(stock)
    order = F.struct(
        (-F.col("on_hand_qty")).alias("q"), F.col("reorder_point").alias("r"), (~F.col("obsolete_flag")).alias("o"),
    )
    picked = (
        latest.groupBy("dealer_id", "part_number")
        .agg(F.max_by(F.struct("snapshot_date", "on_hand_qty", "reorder_point", "obsolete_flag"), order).alias("_r"))
        .select("dealer_id", "part_number", "_r.*")
    )
    return picked.where((F.col("on_hand_qty") <= F.col("reorder_point")) & ~F.col("obsolete_flag")).select(
        "dealer_id", "snapshot_date", "part_number", "on_hand_qty", "reorder_point",
        (F.col("reorder_point") - F.col("on_hand_qty")).alias("shortfall"),
    )


INVENTORY_VALUE_BY_CATEGORY_SQL = """
WITH g AS (
  SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS month, part_category, COUNT(*) AS n_rows,
         SUM(GREATEST(on_hand_qty, 0) * unit_cost_usd) AS stock_value_usd,
         COALESCE(SUM(GREATEST(on_hand_qty, 0) * unit_cost_usd) FILTER (WHERE obsolete_flag), 0) AS obsolete_value_usd
  FROM parts_stock GROUP BY 1, 2)
SELECT *, CASE WHEN stock_value_usd = 0 THEN NULL
               ELSE ROUND(100.0 * obsolete_value_usd / stock_value_usd, 2) END AS obsolete_share_pct
FROM g
"""


def inventory_value_by_category(stock: DataFrame) -> DataFrame:
    """Stock value per snapshot month and part category, with the obsolete share."""
    v = stock_value()
    g = stock.groupBy(month_start("snapshot_date").alias("month"), "part_category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(v).alias("stock_value_usd"),
        F.coalesce(F.sum(F.when(F.col("obsolete_flag"), v)), F.lit(0.0)).alias("obsolete_value_usd"),
    )
    return g.withColumn("obsolete_share_pct", pct("obsolete_value_usd", "stock_value_usd"))


OBSOLETE_STOCK_EXPOSURE_SQL = """
WITH l AS (SELECT dealer_id, MAX(snapshot_date) AS snap FROM parts_stock GROUP BY dealer_id),
p AS (SELECT s.* FROM parts_stock s JOIN l ON s.dealer_id = l.dealer_id AND s.snapshot_date = l.snap
      WHERE s.obsolete_flag),
d AS (SELECT DISTINCT dealer_id, country FROM dealerships)
SELECT p.dealer_id, d.country, MAX(p.snapshot_date) AS snapshot_date, COUNT(DISTINCT p.part_number) AS n_parts,
       SUM(GREATEST(p.on_hand_qty, 0) * p.unit_cost_usd) AS obsolete_value_usd,
       COALESCE(SUM(GREATEST(p.on_hand_qty, 0) * p.unit_cost_usd)
                FILTER (WHERE p.last_movement_date >= DATE '2026-06-01'), 0) AS moved_value_usd
FROM p LEFT JOIN d ON p.dealer_id = d.dealer_id
GROUP BY p.dealer_id, d.country
"""


def obsolete_stock_exposure(stock: DataFrame, dealers: DataFrame, since: str = OBSOLETE_MOVEMENT_SINCE) -> DataFrame:
    """Obsolete stock value per dealer at its latest snapshot, and the part that moved since ``since``."""
    p = stock_at_latest_snapshot(stock).where(F.col("obsolete_flag"))
    v = stock_value()
    moved = F.col("last_movement_date") >= F.lit(since).cast("date")
    g = p.groupBy("dealer_id").agg(
        F.max("snapshot_date").alias("snapshot_date"),
        F.count_distinct("part_number").alias("n_parts"),
        F.sum(v).alias("obsolete_value_usd"),
        F.coalesce(F.sum(F.when(moved, v)), F.lit(0.0)).alias("moved_value_usd"),
    )
    return g.join(dealer_lookup(dealers, "country"), "dealer_id", "left").select(
        "dealer_id", "country", "snapshot_date", "n_parts", "obsolete_value_usd", "moved_value_usd"
    )


# --------------------------------------------------------------------------- transfers between dealers

STOCK_TRANSFER_PROPOSALS_SQL = """
WITH p AS (
  SELECT dealer_id, part_number, on_hand_qty, reorder_point FROM parts_stock
  QUALIFY snapshot_date = MAX(snapshot_date) OVER (PARTITION BY dealer_id, part_number)),
x AS (
  SELECT dealer_id, part_number, snapshot_date, bool_or(obsolete_flag) AS obsolete FROM parts_stock
  GROUP BY dealer_id, part_number, snapshot_date QUALIFY snapshot_date = MAX(snapshot_date) OVER (PARTITION BY dealer_id, part_number)),
q AS (
  SELECT p.* FROM p JOIN x USING (dealer_id, part_number) WHERE NOT obsolete
  QUALIFY ROW_NUMBER() OVER (PARTITION BY dealer_id, part_number ORDER BY on_hand_qty, reorder_point DESC) = 1),
d AS (SELECT DISTINCT dealer_id, country FROM dealerships),
b AS (SELECT country, part_number, dealer_id, on_hand_qty - reorder_point AS spare FROM q JOIN d USING (dealer_id)),
r AS (
  SELECT *, abs(spare) AS qty, SUM(abs(spare)) OVER (
    PARTITION BY country, part_number, spare > 0 ORDER BY abs(spare) DESC, dealer_id ROWS UNBOUNDED PRECEDING) AS total
  FROM b WHERE spare <> 0)
SELECT g.country, g.part_number, g.dealer_id AS from_dealer_id, n.dealer_id AS to_dealer_id,
       CAST(LEAST(g.total, n.total) - GREATEST(g.total - g.qty, n.total - n.qty) AS BIGINT) AS quantity
FROM r g JOIN r n ON g.country = n.country AND g.part_number = n.part_number AND g.spare > 0 AND n.spare < 0
WHERE LEAST(g.total, n.total) > GREATEST(g.total - g.qty, n.total - n.qty)
"""


def stock_transfer_proposals(stock: DataFrame, dealers: DataFrame) -> DataFrame:
    """Which dealers should send how many of a part to which others in their country.

    Stock below the reorder point is a need, stock above it can be spared, both by the latest
    snapshot of each dealer and part (parts with an obsolete row there are left alone). Needs are
    served from the largest to the smallest, by the largest spare stock first; ties go to the
    smaller dealer_id.

    Needs and spares, each laid end to end, are two rulers of the same length of parts. Between two
    neighbouring marks of either ruler, one dealer gives to one other. So the marks are sorted once,
    and givers are never paired with receivers to find those that overlap.
    """
    keys = ["dealer_id", "part_number"]
    daily = stock.groupBy(*keys, "snapshot_date").agg(
        F.max("obsolete_flag").alias("obsolete"), F.min(F.struct("on_hand_qty", (-F.col("reorder_point")).alias("reorder"))).alias("row"))
    latest = daily.groupBy(*keys).agg(F.max_by(F.struct("obsolete", "row"), "snapshot_date").alias("last"))
    spare = (F.col("last.row.on_hand_qty") + F.col("last.row.reorder")).cast("bigint")
    balances = latest.where("not last.obsolete").select(*keys, spare.alias("spare")).where("spare <> 0")
    balances = lookup_join(balances, dealer_pairs(dealers, "country"), "dealer_id")

    part = ["country", "part_number"]
    laid_out = Window.partitionBy(*part, F.col("spare") > 0).orderBy(F.abs("spare").desc(), "dealer_id").rowsBetween(Window.unboundedPreceding, 0)
    marks = balances.withColumn("mark", F.sum(F.abs("spare")).over(laid_out)).groupBy(*part, "mark").agg(
        F.max(F.when(F.col("spare") > 0, F.col("dealer_id"))).alias("giver"), F.max(F.when(F.col("spare") < 0, F.col("dealer_id"))).alias("receiver"))
    ruler = Window.partitionBy(*part).orderBy("mark")
    onwards = ruler.rowsBetween(0, Window.unboundedFollowing)
    stretches = marks.select(
        *part,
        F.first("giver", ignorenulls=True).over(onwards).alias("from_dealer_id"),
        F.first("receiver", ignorenulls=True).over(onwards).alias("to_dealer_id"),
        (F.col("mark") - F.lag("mark", 1, 0).over(ruler)).alias("quantity"),
    )
    return stretches.dropna(subset=["from_dealer_id", "to_dealer_id"])


# --------------------------------------------------------------------------- turnover

PARTS_STOCK_TURNOVER_SQL = """
WITH s AS (
  SELECT dealer_id, part_category, part_number, snapshot_date, SUM(GREATEST(on_hand_qty, 0)) AS qty, MAX(last_movement_date) AS moved
  FROM (SELECT DISTINCT * FROM parts_stock) GROUP BY ALL),
n AS (
  SELECT *, LEAD(snapshot_date) OVER w AS next_date, LEAD(qty) OVER w AS next_qty, LEAD(moved) OVER w AS next_moved
  FROM s WINDOW w AS (PARTITION BY dealer_id, part_category, part_number ORDER BY snapshot_date)),
t AS (
  SELECT dealer_id, part_category, CAST(SUM(COALESCE(qty * (next_date - snapshot_date), 0)) AS BIGINT) AS unit_days,
         CAST(SUM(CASE WHEN next_moved > snapshot_date AND next_qty < qty THEN qty - next_qty ELSE 0 END) AS BIGINT) AS used_qty
  FROM n GROUP BY ALL)
SELECT *, CASE WHEN used_qty > 0 THEN unit_days / used_qty END AS days_on_hand FROM t
"""


def parts_stock_turnover(stock: DataFrame) -> DataFrame:
    """How many days the stock of a dealer and part category lasts, from successive snapshots.

    Between two snapshots of a part, the earlier quantity lay in stock every day, and a fall in
    quantity was used, if the part moved after the earlier snapshot. Negative quantities count as 0.
    """
    line = ["dealer_id", "part_category", "part_number"]
    dated = stock.distinct().groupBy(*line, "snapshot_date").agg(
        F.sum(F.greatest("on_hand_qty", F.lit(0))).alias("quantity"), F.max("last_movement_date").alias("moved"))
    following = Window.partitionBy(*line).orderBy("snapshot_date")
    held = dated.select(
        "dealer_id", "part_category",
        (F.col("quantity") * F.date_diff(F.lead("snapshot_date").over(following), "snapshot_date")).alias("unit_days"),
        F.when(F.lead("moved").over(following) > F.col("snapshot_date"), F.greatest(F.col("quantity") - F.lead("quantity").over(following), F.lit(0))).alias("used"),
    )
    totals = held.groupBy("dealer_id", "part_category").agg(
        F.coalesce(F.sum("unit_days"), F.lit(0)).alias("unit_days"), F.coalesce(F.sum("used"), F.lit(0)).alias("used_qty"))
    return totals.withColumn("days_on_hand", F.try_divide(F.col("unit_days").cast("double"), F.col("used_qty").cast("double")))
