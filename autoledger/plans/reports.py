"""Sales and service reports, dashboard panels and alerts.

Reports that roll sales up to a dealer attribute (country, region, brand of the dealer)
first aggregate the sales per ``dealer_id`` and only then join the small dealer
dimension: the fact is reduced on the map side before any shuffle, and the join runs on
a few thousand rows whatever the size of the sales table. Each report has a reference
query in SQL beside it, stated over the raw tables, that tests compare against.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autoledger.functions.exprs import (
    margin_pct,
    month_start,
    pct,
    round_half_up,
    uniform,
    valid_sale,
)
from autoledger.operators.relational import (
    computed_once,
    latest_by,
    lookup_join,
    one_per_key,
    top_k_per_group,
)


def dealer_pairs(dealers: DataFrame, *attrs: str) -> DataFrame:
    """Distinct (dealer_id, attrs...) rows of the dealer dimension."""
    return dealers.select("dealer_id", *attrs).distinct()


def dealer_lookup(dealers: DataFrame, *attrs: str) -> DataFrame:
    """One dealer row per dealer_id, with the chosen attributes."""
    return one_per_key(dealers.select("dealer_id", *attrs), "dealer_id")


# --------------------------------------------------------------------------- brand share

BRAND_SHARE_BY_COUNTRY_SQL = """
WITH v AS (SELECT * FROM vehicle_sales WHERE dealer_id <> 99999 AND sale_price_usd > 0),
d AS (SELECT DISTINCT dealer_id, country FROM dealerships),
g AS (
  SELECT d.country, v.oem_brand, CAST(SUM(v.units) AS BIGINT) AS units,
         SUM(v.sale_price_usd) AS revenue_usd
  FROM v JOIN d ON v.dealer_id = d.dealer_id
  GROUP BY d.country, v.oem_brand)
SELECT country, oem_brand, units, revenue_usd,
       ROUND(100.0 * revenue_usd / SUM(revenue_usd) OVER (PARTITION BY country), 2) AS share_pct
FROM g
"""


def brand_share_by_country(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Valid units and revenue per dealer country and sold brand, with the brand's share.

    The brand is the sale's own text, so spelling variants stay separate brands.
    """
    per_dealer = (
        sales.where(valid_sale())
        .groupBy("dealer_id", "oem_brand")
        .agg(F.sum("units").alias("units"), F.sum("sale_price_usd").alias("revenue_usd"))
    )
    per_country = (
        per_dealer.join(dealer_pairs(dealers, "country"), "dealer_id")
        .groupBy("country", "oem_brand")
        .agg(F.sum("units").alias("units"), F.sum("revenue_usd").alias("revenue_usd"))
    )
    total = F.sum("revenue_usd").over(Window.partitionBy("country"))
    return per_country.select(
        "country", "oem_brand", F.col("units").cast("bigint").alias("units"), "revenue_usd",
        pct(F.col("revenue_usd"), total).alias("share_pct"),
    )


# --------------------------------------------------------------------------- revenue by country

REVENUE_BY_COUNTRY_SQL = """
WITH v AS (SELECT * FROM vehicle_sales WHERE dealer_id <> 99999 AND sale_price_usd > 0),
d AS (SELECT DISTINCT dealer_id, country FROM dealerships)
SELECT d.country, CAST(SUM(v.units) AS BIGINT) AS units, SUM(v.sale_price_usd) AS revenue_usd
FROM v JOIN d ON v.dealer_id = d.dealer_id
GROUP BY d.country
ORDER BY revenue_usd DESC, country ASC
"""


def revenue_by_country(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Valid units and revenue per dealer country, highest revenue first."""
    per_dealer = (
        sales.where(valid_sale())
        .groupBy("dealer_id")
        .agg(F.sum("units").alias("units"), F.sum("sale_price_usd").alias("revenue_usd"))
    )
    return (
        per_dealer.join(dealer_pairs(dealers, "country"), "dealer_id")
        .groupBy("country")
        .agg(F.sum("units").cast("bigint").alias("units"), F.sum("revenue_usd").alias("revenue_usd"))
        .orderBy(F.col("revenue_usd").desc(), F.col("country").asc())
    )


# --------------------------------------------------------------------------- top dealers

TOP_DEALERS_BY_REVENUE_SQL = """
SELECT dealer_id, SUM(sale_price_usd) AS revenue_usd
FROM vehicle_sales
WHERE dealer_id <> 99999 AND sale_price_usd > 0
GROUP BY dealer_id
ORDER BY revenue_usd DESC, dealer_id ASC
LIMIT 10
"""


def top_dealers_by_revenue(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dealers with the most valid revenue; ties broken by dealer id."""
    return (
        sales.where(valid_sale())
        .groupBy("dealer_id")
        .agg(F.sum("sale_price_usd").alias("revenue_usd"))
        .orderBy(F.col("revenue_usd").desc(), F.col("dealer_id").asc())
        .limit(k)
    )


# --------------------------------------------------------------------------- revenue by region

REVENUE_BY_REGION_SQL = """
WITH d AS (SELECT DISTINCT dealer_id, region FROM dealerships)
SELECT d.region, SUM(s.sale_price_usd) AS revenue_usd
FROM vehicle_sales s JOIN d ON s.dealer_id = d.dealer_id
WHERE s.dealer_id <> 99999
GROUP BY d.region
"""


def revenue_by_region(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Revenue per dealer region, zero prices kept, NULL region its own row.

    Only ``dealer_id`` and ``sale_price_usd`` are read, and the dealer filter reaches the
    scan, so on a copy of the sales laid out by dealer the read skips files.
    """
    per_dealer = (
        sales.where(F.col("dealer_id") != 99999)
        .groupBy("dealer_id")
        .agg(F.sum("sale_price_usd").alias("revenue_usd"))
    )
    return (
        per_dealer.join(dealer_lookup(dealers, "region"), "dealer_id")
        .groupBy("region")
        .agg(F.sum("revenue_usd").alias("revenue_usd"))
    )


# --------------------------------------------------------------------------- segment units

SEGMENT_MONTHLY_UNITS_SQL = """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, segment,
       CAST(SUM(units) AS BIGINT) AS units
FROM vehicle_sales
WHERE dealer_id <> 99999 AND sale_price_usd > 0
GROUP BY 1, 2
ORDER BY month ASC, segment ASC NULLS LAST
"""


def segment_monthly_units(sales: DataFrame) -> DataFrame:
    """Valid units per month and segment, in month order."""
    return (
        sales.where(valid_sale())
        .groupBy(month_start("sale_date").alias("month"), "segment")
        .agg(F.sum("units").cast("bigint").alias("units"))
        .orderBy(F.col("month").asc(), F.col("segment").asc_nulls_last())
    )


# --------------------------------------------------------------------------- monthly country revenue

def monthly_country_revenue(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Valid revenue per (country, month)."""
    per_dealer = (
        sales.where(valid_sale())
        .groupBy("dealer_id", month_start("sale_date").alias("month"))
        .agg(F.sum("sale_price_usd").alias("revenue_usd"))
    )
    return (
        per_dealer.join(dealer_pairs(dealers, "country"), "dealer_id")
        .groupBy("country", "month")
        .agg(F.sum("revenue_usd").alias("revenue_usd"))
    )


COUNTRY_REVENUE_YOY_SQL = """
WITH v AS (SELECT * FROM vehicle_sales WHERE dealer_id <> 99999 AND sale_price_usd > 0),
d AS (SELECT DISTINCT dealer_id, country FROM dealerships),
m AS (
  SELECT d.country, CAST(date_trunc('month', v.sale_date) AS DATE) AS month,
         SUM(v.sale_price_usd) AS revenue_usd
  FROM v JOIN d ON v.dealer_id = d.dealer_id GROUP BY 1, 2)
SELECT country, month, revenue_usd,
       LAG(revenue_usd, 12) OVER (PARTITION BY country ORDER BY month) AS revenue_prev_usd
FROM m
"""


def country_revenue_yoy(sales: DataFrame, dealers: DataFrame, rows_back: int = 12) -> DataFrame:
    """Monthly revenue per country beside the value ``rows_back`` rows earlier in the series.

    Rows, not calendar months, are counted: a month without sales shifts the comparison.
    """
    w = Window.partitionBy("country").orderBy("month")
    return monthly_country_revenue(sales, dealers).select(
        "country", "month", "revenue_usd",
        F.lag("revenue_usd", rows_back).over(w).alias("revenue_prev_usd"),
    )


COUNTRY_REVENUE_YOY_CALENDAR_SQL = """
WITH v AS (SELECT * FROM vehicle_sales WHERE dealer_id <> 99999 AND sale_price_usd > 0),
d AS (SELECT DISTINCT dealer_id, country FROM dealerships),
m AS (
  SELECT d.country, CAST(date_trunc('month', v.sale_date) AS DATE) AS month,
         SUM(v.sale_price_usd) AS revenue_usd
  FROM v JOIN d ON v.dealer_id = d.dealer_id GROUP BY 1, 2)
SELECT a.country, a.month, a.revenue_usd, b.revenue_usd AS revenue_prev_usd,
       CASE WHEN b.revenue_usd IS NULL OR b.revenue_usd = 0 THEN NULL
            ELSE ROUND(100.0 * (a.revenue_usd - b.revenue_usd) / b.revenue_usd, 2) END AS yoy_pct
FROM m a LEFT JOIN m b
  ON a.country = b.country AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
"""


def country_revenue_yoy_calendar(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Monthly revenue per country against the same calendar month a year earlier.

    A month index turns "twelve months earlier" into a range frame of exactly -12, so the
    comparison needs one sort per country and no self-join, and gaps are respected.
    """
    monthly = monthly_country_revenue(sales, dealers).withColumn(
        "_m", F.year("month") * 12 + F.month("month")
    )
    w = Window.partitionBy("country").orderBy("_m").rangeBetween(-12, -12)
    prev = F.sum("revenue_usd").over(w)
    return monthly.select(
        "country", "month", "revenue_usd", prev.alias("revenue_prev_usd"),
    ).withColumn("yoy_pct", pct(F.col("revenue_usd") - F.col("revenue_prev_usd"), "revenue_prev_usd"))


# --------------------------------------------------------------------------- alerts

LOW_CSI_DEALERS_SQL = """
SELECT dealer_id, ROUND(AVG(csi_score), 2) AS csi
FROM service_orders
WHERE csi_score BETWEEN 1 AND 5
GROUP BY dealer_id
HAVING AVG(csi_score) < 4.0
"""


def low_csi_dealers(service: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Dealers whose exact mean in-range score is below ``threshold``, shown rounded."""
    return (
        service.where(F.col("csi_score").between(1, 5))
        .groupBy("dealer_id")
        .agg(F.avg("csi_score").alias("_mean"))
        .where(F.col("_mean") < F.lit(threshold))
        .select("dealer_id", round_half_up("_mean").alias("csi"))
    )


LOW_VOLUME_BRANDS_SQL = """
SELECT oem_brand, COUNT(*) AS n
FROM vehicle_sales
WHERE dealer_id <> 99999 AND sale_price_usd > 0
GROUP BY oem_brand
HAVING COUNT(*) < 10
"""


def low_volume_brands(sales: DataFrame, threshold: int = 10) -> DataFrame:
    """Sold brands, exactly as stored, with fewer valid sale rows than ``threshold``."""
    return (
        sales.where(valid_sale())
        .groupBy("oem_brand")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") < threshold)
    )


# --------------------------------------------------------------------------- finance attach

FINANCE_ATTACH_RATE_SQL = """
WITH v AS (SELECT * FROM vehicle_sales WHERE dealer_id <> 99999 AND sale_price_usd > 0),
d AS (SELECT DISTINCT dealer_id, country FROM dealerships),
g AS (
  SELECT d.country, v.oem_brand, CAST(date_trunc('month', v.sale_date) AS DATE) AS month,
         COUNT(*) AS n_sales, COUNT(v.finance_attached) AS n_known,
         COUNT(*) FILTER (WHERE v.finance_attached) AS n_financed
  FROM v JOIN d ON v.dealer_id = d.dealer_id GROUP BY 1, 2, 3)
SELECT country, oem_brand, month, n_sales, n_known, n_financed,
       CASE WHEN n_known = 0 THEN NULL ELSE ROUND(100.0 * n_financed / n_known, 2) END AS attach_rate_pct
FROM g
"""


def finance_attach_rate(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Share of valid sales with financing attached per country, sold brand and month."""
    per_dealer = (
        sales.where(valid_sale())
        .groupBy("dealer_id", "oem_brand", month_start("sale_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            F.count("finance_attached").alias("n_known"),
            F.count_if(F.col("finance_attached")).alias("n_financed"),
        )
    )
    g = (
        per_dealer.join(dealer_lookup(dealers, "country"), "dealer_id")
        .groupBy("country", "oem_brand", "month")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("n_sales", "n_known", "n_financed")])
    )
    return g.withColumn("attach_rate_pct", pct("n_financed", "n_known"))


# --------------------------------------------------------------------------- delivery percentiles

DELIVERY_TIME_PERCENTILES_SQL = """
WITH v AS (
  SELECT d.country, s.segment, s.days_to_deliver
  FROM vehicle_sales s JOIN (SELECT DISTINCT dealer_id, country FROM dealerships) d
    ON s.dealer_id = d.dealer_id
  WHERE s.dealer_id <> 99999 AND s.sale_price_usd > 0 AND s.days_to_deliver IS NOT NULL),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country, segment ORDER BY days_to_deliver) AS rn,
         COUNT(*) OVER (PARTITION BY country, segment) AS n
  FROM v)
SELECT country, segment, MAX(n) AS n, AVG(days_to_deliver) AS mean_days,
       CAST(MAX(CASE WHEN rn = CEIL(0.5 * n) THEN days_to_deliver END) AS INTEGER) AS p50_days,
       CAST(MAX(CASE WHEN rn = CEIL(0.9 * n) THEN days_to_deliver END) AS INTEGER) AS p90_days
FROM r GROUP BY country, segment
"""


def delivery_time_percentiles(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of days to deliver per country and segment.

    ``percentile_disc`` keeps a count per distinct value, so the state is bounded by the
    small range of delivery days rather than by the number of sales, and the exact
    nearest rank ``ceil(q * n)`` is what it returns.
    """
    v = lookup_join(
        sales.where(valid_sale() & F.col("days_to_deliver").isNotNull()),
        dealer_lookup(dealers, "country"),
        "dealer_id",
    )
    return v.groupBy("country", "segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("days_to_deliver").alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days_to_deliver)").cast("int").alias("p50_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY days_to_deliver)").cast("int").alias("p90_days"),
    )


# --------------------------------------------------------------------------- salesperson leaderboard

SALESPERSON_LEADERBOARD_SQL = """
WITH g AS (
  SELECT dealer_id, salesperson_id, SUM(sale_price_usd) AS revenue_usd,
         CAST(SUM(units) AS BIGINT) AS units
  FROM vehicle_sales
  WHERE dealer_id <> 99999 AND sale_price_usd > 0 AND salesperson_id IS NOT NULL
  GROUP BY 1, 2),
r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY dealer_id
                                    ORDER BY revenue_usd DESC, salesperson_id ASC) AS INTEGER) AS rank_in_dealer
  FROM g)
SELECT dealer_id, rank_in_dealer, salesperson_id, revenue_usd, units FROM r WHERE rank_in_dealer <= 3
"""


def salesperson_leaderboard(sales: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` salespersons per dealer by valid revenue, ranked without ties."""
    g = (
        sales.where(valid_sale() & F.col("salesperson_id").isNotNull())
        .groupBy("dealer_id", "salesperson_id")
        .agg(F.sum("sale_price_usd").alias("revenue_usd"), F.sum("units").cast("bigint").alias("units"))
    )
    ranked = top_k_per_group(
        g, "dealer_id", [F.col("revenue_usd").desc(), F.col("salesperson_id").asc()], k, "rank_in_dealer"
    )
    return ranked.select(
        "dealer_id", F.col("rank_in_dealer").cast("int"), "salesperson_id", "revenue_usd", "units"
    )


# --------------------------------------------------------------------------- metric view

METRIC_VIEW_DIMENSIONS = ("country", "region", "city", "dealer_type", "oem_brand", "segment", "month", "year")


def sales_measures() -> dict[str, F.Column]:
    """The named sales measures, defined once for every grain."""
    return {
        "revenue_usd": F.sum("sale_price_usd"),
        "units": F.sum("units").cast("bigint"),
        "cost_usd": F.sum("vehicle_cost_usd"),
        "sales_count": F.count(F.lit(1)),
    }


METRIC_VIEW_SALES_SQL = """
WITH v AS (SELECT * FROM vehicle_sales WHERE dealer_id <> 99999 AND sale_price_usd > 0),
d AS (SELECT DISTINCT dealer_id, country FROM dealerships),
g AS (
  SELECT d.country, CAST(year(v.sale_date) AS INTEGER) AS year,
         SUM(v.sale_price_usd) AS revenue_usd, CAST(SUM(v.units) AS BIGINT) AS units,
         SUM(v.vehicle_cost_usd) AS cost_usd, COUNT(*) AS sales_count
  FROM v JOIN d ON v.dealer_id = d.dealer_id GROUP BY 1, 2)
SELECT country, year, revenue_usd, units, cost_usd,
       CASE WHEN revenue_usd = 0 THEN NULL
            ELSE ROUND(100.0 * (revenue_usd - cost_usd) / revenue_usd, 2) END AS gross_margin_pct,
       sales_count
FROM g
"""


def metric_view_sales(sales: DataFrame, dealers: DataFrame,
                      grain: Sequence[str] = ("country", "year")) -> DataFrame:
    """The sales measures evaluated at a caller-chosen grain of dealer and time attributes.

    Sales are first reduced per dealer and per the sale-level grain columns, then joined
    to the dealer attributes and rolled up; every measure is additive, so this equals
    aggregating the joined rows directly.
    """
    unknown = [g for g in grain if g not in METRIC_VIEW_DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown grain columns: {unknown}")
    sale_level = {
        "oem_brand": F.col("oem_brand"),
        "segment": F.col("segment"),
        "month": month_start("sale_date"),
        "year": F.year("sale_date").cast("int"),
    }
    dealer_level = [g for g in grain if g not in sale_level]
    sale_keys = [sale_level[g].alias(g) for g in grain if g in sale_level]
    partial = (
        sales.where(valid_sale())
        .groupBy("dealer_id", *sale_keys)
        .agg(*[m.alias(n) for n, m in sales_measures().items()])
    )
    joined = partial.join(dealer_lookup(dealers, *dealer_level), "dealer_id")
    out = joined.groupBy(*grain).agg(
        F.sum("revenue_usd").alias("revenue_usd"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("cost_usd").alias("cost_usd"),
        F.sum("sales_count").cast("bigint").alias("sales_count"),
    )
    return out.select(
        *grain, "revenue_usd", "units", "cost_usd",
        margin_pct("revenue_usd", "cost_usd").alias("gross_margin_pct"), "sales_count",
    )


# --------------------------------------------------------------------------- service mix

SERVICE_MIX_SHARE_SQL = """
WITH l AS (
  SELECT * FROM service_orders
  QUALIFY ROW_NUMBER() OVER (PARTITION BY service_order_id ORDER BY updated_at DESC) = 1),
g AS (
  SELECT dealer_id, service_type, COUNT(*) AS n_orders, SUM(total_usd) AS revenue_usd
  FROM l WHERE status = 'Closed' AND dealer_id IS NOT NULL GROUP BY 1, 2)
SELECT dealer_id, service_type, n_orders, revenue_usd,
       ROUND(100.0 * n_orders / SUM(n_orders) OVER (PARTITION BY dealer_id), 2) AS order_share_pct,
       CASE WHEN SUM(revenue_usd) OVER (PARTITION BY dealer_id) = 0 THEN NULL
            ELSE ROUND(100.0 * revenue_usd / SUM(revenue_usd) OVER (PARTITION BY dealer_id), 2) END
         AS revenue_share_pct
FROM g
"""


def latest_service_orders(service: DataFrame) -> DataFrame:
    """The latest version of each service order."""
    return latest_by(service, "service_order_id", "updated_at")


def service_mix_share(service: DataFrame) -> DataFrame:
    """Each service type's share of a dealer's closed orders, by count and by revenue."""
    latest = latest_service_orders(
        service.select("service_order_id", "updated_at", "dealer_id", "service_type", "status", "total_usd")
    )
    g = (
        latest.where((F.col("status") == "Closed") & F.col("dealer_id").isNotNull())
        .groupBy("dealer_id", "service_type")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("total_usd").alias("revenue_usd"))
    )
    w = Window.partitionBy("dealer_id")
    return g.select(
        "dealer_id", "service_type", "n_orders", "revenue_usd",
        pct(F.col("n_orders"), F.sum("n_orders").over(w)).alias("order_share_pct"),
        pct(F.col("revenue_usd"), F.sum("revenue_usd").over(w)).alias("revenue_share_pct"),
    )


# --------------------------------------------------------------------------- rolling dealer revenue

ROLLING_DEALER_REVENUE_CALENDAR_SQL = """
WITH g AS (
  SELECT dealer_id, sale_date, SUM(sale_price_usd) AS revenue_usd
  FROM vehicle_sales WHERE dealer_id <> 99999 AND sale_price_usd > 0 GROUP BY 1, 2)
SELECT a.dealer_id, a.sale_date, a.revenue_usd,
       (SELECT SUM(b.revenue_usd) FROM g b WHERE b.dealer_id = a.dealer_id
          AND b.sale_date BETWEEN a.sale_date - 6 AND a.sale_date) AS rolling_7d_usd,
       (SELECT MAX(c.revenue_usd) FROM g c WHERE c.dealer_id = a.dealer_id
          AND c.sale_date = a.sale_date - 7) AS prev_7d_usd
FROM g a
"""


def rolling_dealer_revenue_calendar(sales: DataFrame, days: int = 7) -> DataFrame:
    """Daily valid revenue per dealer with a calendar rolling sum and the value ``days`` earlier.

    The frames are ranges over a day number, so missing days shorten the window instead of
    pulling in older rows.
    """
    g = (
        sales.where(valid_sale())
        .groupBy("dealer_id", "sale_date")
        .agg(F.sum("sale_price_usd").alias("revenue_usd"))
        .withColumn("_d", F.unix_date("sale_date"))
    )
    w = Window.partitionBy("dealer_id").orderBy("_d")
    return g.select(
        "dealer_id", "sale_date", "revenue_usd",
        F.sum("revenue_usd").over(w.rangeBetween(-(days - 1), 0)).alias("rolling_7d_usd"),
        F.sum("revenue_usd").over(w.rangeBetween(-days, -days)).alias("prev_7d_usd"),
    )


# --------------------------------------------------------------------------- approximate reports

def approx_distinct_vins_by_country(sales: DataFrame, dealers: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct vehicles per dealer country from mergeable sketches.

    One HyperLogLog sketch is built per dealer on the map side, the sketches of a
    country's dealers are unioned, and only then estimated: no VIN list is ever shuffled.
    With 2**14 buckets the relative standard error is under 1%.
    """
    per_dealer = (
        sales.where((F.col("dealer_id") != 99999) & F.col("vin").isNotNull())
        .groupBy("dealer_id")
        .agg(F.hll_sketch_agg("vin", lg_config_k).alias("sketch"))
    )
    return (
        per_dealer.join(dealer_lookup(dealers, "country"), "dealer_id")
        .groupBy("country")
        .agg(F.hll_union_agg("sketch", True).alias("sketch"))
        .select("country", F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_vins"))
    )


def approx_price_quantiles_by_segment(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of valid prices per segment.

    ``percentile_approx`` keeps a bounded quantile summary per group and task; with
    ``accuracy`` 10,000 the rank error is at most n / 10,000.
    """
    q = F.percentile_approx("sale_price_usd", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        sales.where(valid_sale())
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "segment", "n",
            *[F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))],
        )
    )


def approx_top_salespersons(sales: DataFrame, k: int = 20) -> DataFrame:
    """Heavy hitters: the ``k`` salespersons with the most valid sale rows.

    Counts are combined per task before the shuffle, so a single pass over the sales
    moves only (tasks x distinct salespersons) partial counts; the reported counts are
    exact, which is within any error budget of an approximate sketch.
    """
    counts = (
        sales.where(valid_sale() & F.col("salesperson_id").isNotNull())
        .groupBy("salesperson_id")
        .agg(F.count(F.lit(1)).alias("approx_sales"))
    )
    return counts.orderBy(F.col("approx_sales").desc(), F.col("salesperson_id").asc()).limit(k)


# --------------------------------------------------------------------------- stratified sample

def stratified_sales_sample(sales: DataFrame, dealers: DataFrame, seed: int = 7,
                            fractions: Mapping[str, float] | None = None,
                            default_fraction: float = 0.01) -> DataFrame:
    """A repeatable sample of valid sales with a fixed fraction per country.

    Each row is kept by a draw hashed from the seed and the row's values, so alike rows
    share the outcome and the sample does not depend on partitioning.
    """
    cols = ["sale_id", "sale_date", "dealer_id", "oem_brand", "segment", "units",
            "sale_price_usd", "vehicle_cost_usd", "recorded_at"]
    v = lookup_join(sales.where(valid_sale()), dealer_lookup(dealers, "country"), "dealer_id")
    frac = F.lit(default_fraction)
    for country, f in (fractions or {}).items():
        frac = F.when(F.col("country") == country, F.lit(f)).otherwise(frac)
    draw = uniform(seed, *[F.col(c) for c in sales.columns])
    return v.where(draw < frac).select("country", *cols)


# --------------------------------------------------------------------------- dealer scorecard

DEALER_SCORECARD_SQL = """
WITH d AS (SELECT DISTINCT dealer_id, country, region FROM dealerships),
s AS (
  SELECT dealer_id, SUM(sale_price_usd) AS revenue_usd, CAST(SUM(units) AS BIGINT) AS units,
         SUM(vehicle_cost_usd) AS cost_usd
  FROM vehicle_sales WHERE sale_price_usd > 0 GROUP BY dealer_id),
l AS (
  SELECT * FROM service_orders
  QUALIFY ROW_NUMBER() OVER (PARTITION BY service_order_id ORDER BY updated_at DESC) = 1),
v AS (
  SELECT dealer_id, COUNT(*) AS n_service_orders,
         COALESCE(SUM(total_usd) FILTER (WHERE status = 'Closed'), 0) AS service_revenue_usd,
         ROUND(AVG(csi_score) FILTER (WHERE csi_score BETWEEN 1 AND 5), 2) AS csi_avg
  FROM l GROUP BY dealer_id),
ls AS (SELECT dealer_id, MAX(snapshot_date) AS snap FROM parts_stock GROUP BY dealer_id),
k AS (
  SELECT p.dealer_id,
         SUM(GREATEST(p.on_hand_qty, 0) * p.unit_cost_usd) AS stock_value_usd,
         COALESCE(SUM(GREATEST(p.on_hand_qty, 0) * p.unit_cost_usd) FILTER (WHERE p.obsolete_flag), 0)
           AS obsolete_value_usd
  FROM parts_stock p JOIN ls ON p.dealer_id = ls.dealer_id AND p.snapshot_date = ls.snap
  GROUP BY p.dealer_id)
SELECT d.dealer_id, d.country, d.region,
       COALESCE(s.revenue_usd, 0) AS revenue_usd, COALESCE(s.units, 0) AS units,
       CASE WHEN s.revenue_usd IS NULL OR s.revenue_usd = 0 THEN NULL
            ELSE ROUND(100.0 * (s.revenue_usd - s.cost_usd) / s.revenue_usd, 2) END AS gross_margin_pct,
       COALESCE(v.n_service_orders, 0) AS n_service_orders,
       COALESCE(v.service_revenue_usd, 0) AS service_revenue_usd, v.csi_avg,
       COALESCE(k.stock_value_usd, 0) AS stock_value_usd,
       COALESCE(k.obsolete_value_usd, 0) AS obsolete_value_usd
FROM d LEFT JOIN s ON d.dealer_id = s.dealer_id
LEFT JOIN v ON d.dealer_id = v.dealer_id
LEFT JOIN k ON d.dealer_id = k.dealer_id
"""


def stock_at_latest_snapshot(stock: DataFrame) -> DataFrame:
    """Stock rows of each dealer's latest snapshot date.

    The latest dates form one row per dealer; that small table is computed once and broadcast
    (after a size check) into a semi join, so the stock itself is filtered in place without a
    shuffle.
    """
    latest = computed_once(stock.groupBy("dealer_id").agg(F.max("snapshot_date").alias("snapshot_date")))
    return lookup_join(stock, latest, ["dealer_id", "snapshot_date"], "left_semi")


def dealer_scorecard(dealers: DataFrame, sales: DataFrame, service: DataFrame,
                     stock: DataFrame) -> DataFrame:
    """One row per dealer with sales, aftersales service, satisfaction and stock value."""
    d = dealer_lookup(dealers, "country", "region")
    s = (
        sales.where(F.col("sale_price_usd") > 0)
        .groupBy("dealer_id")
        .agg(
            F.sum("sale_price_usd").alias("revenue_usd"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("vehicle_cost_usd").alias("_cost"),
        )
    )
    latest = latest_service_orders(
        service.select("service_order_id", "updated_at", "dealer_id", "status", "total_usd", "csi_score")
    )
    v = latest.groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("n_service_orders"),
        F.sum(F.when(F.col("status") == "Closed", F.col("total_usd"))).alias("service_revenue_usd"),
        round_half_up(F.avg(F.when(F.col("csi_score").between(1, 5), F.col("csi_score")))).alias("csi_avg"),
    )
    value = F.greatest(F.col("on_hand_qty"), F.lit(0)) * F.col("unit_cost_usd")
    # Sums of every snapshot, then the latest of each dealer: the stock is read once.
    k = latest_by(
        stock.where(F.col("snapshot_date").isNotNull())
        .groupBy("dealer_id", "snapshot_date")
        .agg(
            F.sum(value).alias("stock_value_usd"),
            F.sum(F.when(F.col("obsolete_flag"), value)).alias("obsolete_value_usd"),
        ),
        "dealer_id", "snapshot_date",
    )
    out = d.join(s, "dealer_id", "left").join(v, "dealer_id", "left").join(k, "dealer_id", "left")
    zero = F.lit(0.0)
    return out.select(
        "dealer_id", "country", "region",
        F.coalesce("revenue_usd", zero).alias("revenue_usd"),
        F.coalesce("units", F.lit(0).cast("bigint")).alias("units"),
        margin_pct("revenue_usd", "_cost").alias("gross_margin_pct"),
        F.coalesce("n_service_orders", F.lit(0).cast("bigint")).alias("n_service_orders"),
        F.coalesce("service_revenue_usd", zero).alias("service_revenue_usd"),
        "csi_avg",
        F.coalesce("stock_value_usd", zero).alias("stock_value_usd"),
        F.coalesce("obsolete_value_usd", zero).alias("obsolete_value_usd"),
    )


# --------------------------------------------------------------------------- vehicle lifetime

VEHICLE_SERVICE_LIFETIME_SQL = """
WITH ls AS (
  SELECT * FROM vehicle_sales
  QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1),
fs AS (
  SELECT * FROM ls WHERE dealer_id <> 99999 AND sale_price_usd > 0 AND vin IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY vin ORDER BY sale_date, sale_id) = 1),
lo AS (
  SELECT * FROM service_orders
  QUALIFY ROW_NUMBER() OVER (PARTITION BY service_order_id ORDER BY updated_at DESC) = 1),
sv AS (
  SELECT fs.vin, COUNT(*) AS n_services, SUM(lo.total_usd) AS service_total_usd
  FROM fs JOIN lo ON lo.vin = fs.vin AND lo.order_date >= fs.sale_date AND lo.status <> 'Cancelled'
  GROUP BY fs.vin)
SELECT fs.vin, fs.sale_id, fs.sale_date, fs.oem_brand, fs.segment, fs.sale_price_usd,
       COALESCE(sv.n_services, 0) AS n_services,
       COALESCE(sv.service_total_usd, 0) AS service_total_usd,
       fs.sale_price_usd + COALESCE(sv.service_total_usd, 0) AS lifetime_value_usd
FROM fs LEFT JOIN sv ON fs.vin = sv.vin
"""


def vehicle_service_lifetime(sales: DataFrame, service: DataFrame) -> DataFrame:
    """Per sold vehicle, its first valid sale and all later non-cancelled service."""
    latest_sales = latest_by(
        sales.select("sale_id", "recorded_at", "sale_date", "dealer_id", "vin", "oem_brand",
                     "segment", "sale_price_usd"),
        "sale_id", "recorded_at",
    )
    first_sale = (
        latest_sales.where(valid_sale() & F.col("vin").isNotNull())
        .groupBy("vin")
        .agg(F.min_by(F.struct("sale_id", "sale_date", "oem_brand", "segment", "sale_price_usd"),
                      F.struct("sale_date", "sale_id")).alias("_s"))
        .select("vin", "_s.*")
    )
    orders = latest_service_orders(
        service.select("service_order_id", "updated_at", "vin", "order_date", "status", "total_usd")
    ).where((F.col("status") != "Cancelled") & F.col("vin").isNotNull())
    later = (
        orders.join(first_sale.select("vin", F.col("sale_date").alias("_since")), "vin")
        .where(F.col("order_date") >= F.col("_since"))
        .groupBy("vin")
        .agg(F.count(F.lit(1)).alias("n_services"), F.sum("total_usd").alias("service_total_usd"))
    )
    out = first_sale.join(later, "vin", "left")
    service_total = F.coalesce("service_total_usd", F.lit(0.0))
    return out.select(
        "vin", "sale_id", "sale_date", "oem_brand", "segment", "sale_price_usd",
        F.coalesce("n_services", F.lit(0).cast("bigint")).alias("n_services"),
        service_total.alias("service_total_usd"),
        (F.col("sale_price_usd") + service_total).alias("lifetime_value_usd"),
    )


REPORT_EXPORT_SQL = """
WITH v AS (SELECT * FROM vehicle_sales WHERE dealer_id <> 99999 AND sale_price_usd > 0),
d AS (SELECT DISTINCT dealer_id, country FROM dealerships)
SELECT d.country, CAST(SUM(v.units) AS BIGINT) AS units, SUM(v.sale_price_usd) AS revenue_usd
FROM v JOIN d ON v.dealer_id = d.dealer_id
GROUP BY d.country
"""


# --------------------------------------------------------------------------- service backlog

OPEN_SERVICE_BACKLOG_SQL = """
WITH l AS (SELECT * FROM service_orders
           QUALIFY ROW_NUMBER() OVER (PARTITION BY service_order_id ORDER BY updated_at DESC) = 1),
a AS (SELECT MAX(order_date) AS as_of FROM service_orders),
o AS (SELECT l.dealer_id, l.order_date, DATEDIFF('day', l.order_date, a.as_of) AS age
      FROM l, a WHERE l.status = 'Open')
SELECT dealer_id, COUNT(*) AS n_open,
       COUNT(*) FILTER (WHERE age <= 7) AS age_0_7, COUNT(*) FILTER (WHERE age BETWEEN 8 AND 30) AS age_8_30,
       COUNT(*) FILTER (WHERE age BETWEEN 31 AND 90) AS age_31_90, COUNT(*) FILTER (WHERE age > 90) AS age_over_90,
       MIN(order_date) AS oldest_order_date, CAST(MAX(age) AS INTEGER) AS max_age_days
FROM o GROUP BY dealer_id
"""


def open_service_backlog(service: DataFrame, as_of: str | None = None) -> DataFrame:
    """Open service orders per dealer (NULL dealer its own row) by age band, in their latest version.

    Age is days from the order date to ``as_of``; by default ``as_of`` is the latest order
    date in the table, so the report is repeatable on a given extract.
    """
    latest = latest_service_orders(service.select("service_order_id", "updated_at", "dealer_id", "order_date",
                                                  "status"))
    if as_of is None:
        as_of = service.agg(F.max("order_date").alias("d")).first()["d"]
    opened = latest.where(F.col("status") == "Open").withColumn("_as_of", F.lit(str(as_of)).cast("date"))
    age = F.datediff("_as_of", "order_date")
    return opened.withColumn("_age", age).groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("n_open"),
        F.count_if(F.col("_age") <= 7).alias("age_0_7"),
        F.count_if(F.col("_age").between(8, 30)).alias("age_8_30"),
        F.count_if(F.col("_age").between(31, 90)).alias("age_31_90"),
        F.count_if(F.col("_age") > 90).alias("age_over_90"),
        F.min("order_date").alias("oldest_order_date"),
        F.max("_age").cast("int").alias("max_age_days"),
    )
