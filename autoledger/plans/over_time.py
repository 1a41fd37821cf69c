"""Reports that follow vehicle sales over time: restated months, returning vehicles, salespersons' months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autoledger.functions.exprs import day_start_utc, month_start, pct, quarter_number, round_half_up, valid_sale
from autoledger.operators.relational import latest_by, lookup_join
from autoledger.plans.reports import dealer_pairs

MONTHLY_REVENUE_RESTATEMENT_SQL = """
WITH v AS (SELECT DISTINCT sale_id, sale_date, dealer_id, sale_price_usd, recorded_at FROM vehicle_sales),
c AS (SELECT DISTINCT dealer_id, country FROM dealerships),
months AS (SELECT DISTINCT CAST(date_trunc('month', sale_date) AS DATE) AS month FROM v),
closes AS (SELECT month, CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) AS close FROM months),
-- Every sale as it stood at every close, kept where its month is the one that closes.
standing AS (SELECT m.month, arg_max(v, v.recorded_at) AS s FROM closes m JOIN v ON v.recorded_at < m.close GROUP BY m.month, v.sale_id),
now AS (SELECT arg_max(v, v.recorded_at) AS s, MIN(v.recorded_at) AS first_at FROM v GROUP BY v.sale_id),
reported AS (
  SELECT c.country, month, SUM(s.sale_price_usd) AS usd FROM standing JOIN c ON c.dealer_id = s.dealer_id
  WHERE date_trunc('month', s.sale_date) = month AND s.sale_price_usd > 0 GROUP BY ALL),
today AS (
  SELECT c.country, CAST(date_trunc('month', s.sale_date) AS DATE) AS month, SUM(s.sale_price_usd) AS usd,
         SUM(CASE WHEN first_at >= date_trunc('month', s.sale_date) + INTERVAL 1 MONTH THEN s.sale_price_usd ELSE 0 END) AS late
  FROM now JOIN c ON c.dealer_id = s.dealer_id WHERE s.sale_price_usd > 0 GROUP BY ALL)
SELECT COALESCE(r.country, t.country) AS country, COALESCE(r.month, t.month) AS month, COALESCE(r.usd, 0) AS reported_usd,
       COALESCE(t.usd, 0) AS current_usd, COALESCE(t.late, 0) AS late_usd,
       ROUND(COALESCE(t.usd, 0) - COALESCE(r.usd, 0), 2) AS restatement_usd
FROM reported r FULL JOIN today t ON r.country = t.country AND r.month = t.month
"""


def monthly_revenue_restatement(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Revenue per country and month as known when the month closed, and as known now.

    A month closes at midnight UTC after its last day. A version of a sale counts as reported if
    it was the newest one when the month of its own sale date closed; so a sale that moves to
    another month afterwards leaves the first one's current figure and joins the second one's.
    One pass over the versions finds this, as each one stands until the next is recorded.
    """
    versions = Window.partitionBy("sale_id")
    ordered = versions.orderBy("recorded_at")
    close = day_start_utc(F.last_day("sale_date"), 1)
    known = sales.select("sale_id", "sale_date", "dealer_id", "sale_price_usd", "recorded_at").withColumns({
        "until": F.lead("recorded_at").over(ordered),
        "first_at": F.min("recorded_at").over(versions),
    })
    # Re-sent rows are replaced at the very moment they are recorded, so one of each stays.
    known = known.where((F.col("until").isNull() | (F.col("until") > F.col("recorded_at"))) & (F.col("sale_price_usd") > 0))
    current = F.col("until").isNull()
    reported = (F.col("recorded_at") < close) & (current | (F.col("until") >= close))
    parts = {"reported_usd": reported, "current_usd": current, "late_usd": current & (F.col("first_at") >= close)}

    per_dealer = known.where(reported | current).groupBy("dealer_id", month_start("sale_date").alias("month")).agg(
        *(F.sum(F.when(counts, F.col("sale_price_usd")).otherwise(0.0)).alias(name) for name, counts in parts.items()))
    figures = lookup_join(per_dealer, dealer_pairs(dealers, "country"), "dealer_id").groupBy("country", "month").agg(
        *(F.sum(name).alias(name) for name in parts))
    return figures.withColumn("restatement_usd", round_half_up(F.col("current_usd") - F.col("reported_usd")))


SERVICE_RETENTION_COHORTS_SQL = """
WITH s AS (SELECT * FROM vehicle_sales QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1),
v AS (SELECT vin, sale_date, upper(trim(oem_brand)) AS brand, CAST(date_trunc('quarter', sale_date) AS DATE) AS cohort
      FROM s WHERE dealer_id <> 99999 AND sale_price_usd > 0
      QUALIFY ROW_NUMBER() OVER (PARTITION BY vin ORDER BY sale_date, sale_id) = 1),
o AS (SELECT * FROM service_orders QUALIFY ROW_NUMBER() OVER (PARTITION BY service_order_id ORDER BY updated_at DESC) = 1),
last AS (SELECT MAX(order_date) AS day FROM o),
axis AS (SELECT brand, cohort, COUNT(*) AS n_vehicles,
                UNNEST(range(0, 1 + date_diff('quarter', cohort, (SELECT day FROM last)))) AS quarter_no
         FROM v GROUP BY brand, cohort),
back AS (SELECT v.brand, v.cohort, date_diff('quarter', v.cohort, o.order_date) AS quarter_no, COUNT(DISTINCT v.vin) AS n
         FROM v JOIN o ON o.vin = v.vin AND o.order_date >= v.sale_date AND o.status <> 'Cancelled' GROUP BY ALL)
SELECT a.brand, a.cohort, CAST(a.quarter_no AS INT) AS quarter_no, a.n_vehicles, COALESCE(b.n, 0) AS n_returned,
       ROUND(100.0 * COALESCE(b.n, 0) / a.n_vehicles, 2) AS returned_pct
FROM axis a LEFT JOIN back b ON b.brand = a.brand AND b.cohort = a.cohort AND b.quarter_no = a.quarter_no
"""


def service_retention_cohorts(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of vehicles that come back for service in each quarter since their sale.

    Vehicles belong to the brand (without blanks around it, in capitals) and calendar quarter of
    their first valid sale. Quarters run without gaps from that of the sale, number 0, to that of
    the newest order; those without a visit show 0. Cancelled orders are no visits.
    """
    columns = ["sale_id", "recorded_at", "vin", "sale_date", "oem_brand", "dealer_id", "sale_price_usd"]
    first = F.min(F.struct("sale_date", "sale_id", "oem_brand")).alias("sale")
    vehicles = latest_by(sales.select(*columns), "sale_id", "recorded_at").where(valid_sale()).groupBy("vin").agg(first).select(
        "vin", F.col("sale.sale_date").alias("sale_date"), F.upper(F.trim("sale.oem_brand")).alias("brand"),
        F.trunc("sale.sale_date", "quarter").alias("cohort"),
    )
    current = latest_by(orders.select("service_order_id", "updated_at", "vin", "order_date", "status"), "service_order_id", "updated_at")
    # A vehicle was there after its sale if its last visit of the quarter was.
    visits = current.where("status <> 'Cancelled'").groupBy("vin", quarter_number("order_date").alias("quarter")).agg(
        F.max("order_date").alias("last_visit"))
    returned = vehicles.join(visits, "vin").where("last_visit >= sale_date").groupBy(
        "brand", "cohort", (F.col("quarter") - quarter_number("cohort")).alias("quarter_no")).agg(F.count(F.lit(1)).alias("n_returned"))
    newest = current.agg(quarter_number(F.max("order_date")).alias("newest"))
    sizes = vehicles.groupBy("brand", "cohort").agg(F.count(F.lit(1)).alias("n_vehicles"))
    span = F.col("newest") - quarter_number("cohort")
    axis = sizes.join(F.broadcast(newest)).where(span >= 0).withColumn("quarter_no", F.explode(F.sequence(F.lit(0), span)))
    counted = axis.join(returned, ["brand", "cohort", "quarter_no"], "left").fillna(0, ["n_returned"])
    return counted.select("brand", "cohort", "quarter_no", "n_vehicles", "n_returned", pct("n_returned", "n_vehicles").alias("returned_pct"))


SALESPERSON_FUNNEL_SQL = """
WITH s AS (SELECT * FROM vehicle_sales QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1)
SELECT salesperson_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, COUNT(*) AS n_sales, CAST(SUM(units) AS BIGINT) AS units,
       SUM(sale_price_usd) AS revenue_usd,
       ROUND(100.0 * COUNT(*) FILTER (WHERE finance_attached) / NULLIF(COUNT(finance_attached), 0), 2) AS finance_attach_pct,
       AVG(days_to_deliver) AS avg_days_to_deliver
FROM s WHERE dealer_id <> 99999 AND sale_price_usd > 0 GROUP BY ALL
"""


def salesperson_funnel(sales: DataFrame) -> DataFrame:
    """Sales, units, revenue, finance share and delivery time per salesperson and month.

    Every sale counts once, in its latest version. Sales without a salesperson have rows of their own,
    so that the rows add up to all valid sales.
    """
    columns = ["sale_id", "recorded_at", "salesperson_id", "sale_date", "dealer_id", "units", "sale_price_usd", "finance_attached", "days_to_deliver"]
    valid = latest_by(sales.select(*columns), "sale_id", "recorded_at").where(valid_sale())
    totals = valid.groupBy("salesperson_id", month_start("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("sale_price_usd").alias("revenue_usd"),
        F.count_if("finance_attached").alias("financed"),
        F.count("finance_attached").alias("answered"),
        F.avg("days_to_deliver").alias("avg_days_to_deliver"),
    )
    return totals.select("salesperson_id", "month", "n_sales", "units", "revenue_usd",
                         pct("financed", "answered").alias("finance_attach_pct"), "avg_days_to_deliver")
