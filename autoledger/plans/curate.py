"""Curation jobs: marts and layer tables built from the raw dealer-network tables.

* ``daily_kpis``: the gold KPI table per date, country and region.
* ``dealer_monthly_sales``: the dealer-by-month data product.
* ``service_summary``: per-dealer service sums for the bronze layer.
* ``flatten_sales_documents``: ERP items, headers and masters as one flat silver table.
* ``recent_sales``: the narrow, recent projection of sales read by downstream jobs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autoledger.functions.exprs import hash_key, known_dealer, margin_pct, month_start, pct, round_half_up, valid_sale
from autoledger.operators.relational import lookup_join, one_per_key

KPI_KEYS = ("kpi_date", "country", "region")


def _sales_side(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    per_dealer_day = (
        sales.where(known_dealer())
        .groupBy("dealer_id", F.col("sale_date").alias("kpi_date"))
        .agg(
            F.sum("sale_price_usd").alias("vehicle_revenue_usd"),
            F.sum("units").alias("units_sold"),
            F.sum("vehicle_cost_usd").alias("_cost"),
        )
    )
    return (
        per_dealer_day.join(dealers, "dealer_id")
        .groupBy(*KPI_KEYS)
        .agg(
            F.sum("vehicle_revenue_usd").alias("vehicle_revenue_usd"),
            F.sum("units_sold").cast("bigint").alias("units_sold"),
            F.sum("_cost").alias("_cost"),
        )
        .withColumn("gross_margin_pct", margin_pct("vehicle_revenue_usd", "_cost"))
        .drop("_cost")
    )


def _service_side(service: DataFrame, dealers: DataFrame) -> DataFrame:
    per_dealer_day = (
        service.groupBy("dealer_id", F.col("order_date").alias("kpi_date"))
        .agg(
            F.sum("labor_cost_usd").alias("service_revenue_usd"),
            F.sum("parts_cost_usd").alias("parts_revenue_usd"),
            F.sum("csi_score").alias("_csi_sum"),
            F.count("csi_score").alias("_csi_n"),
        )
    )
    return (
        per_dealer_day.join(dealers, "dealer_id")
        .groupBy(*KPI_KEYS)
        .agg(
            F.sum("service_revenue_usd").alias("service_revenue_usd"),
            F.sum("parts_revenue_usd").alias("parts_revenue_usd"),
            round_half_up(F.try_divide(F.sum("_csi_sum").cast("double"), F.sum("_csi_n"))).alias("csi_avg"),
        )
    )


def _key_match(a: DataFrame, b: DataFrame, null_safe: bool) -> Column:
    eq = [a[k].eqNullSafe(b[k]) if null_safe else a[k] == b[k] for k in KPI_KEYS]
    return eq[0] & eq[1] & eq[2]


def daily_kpis(sales: DataFrame, service: DataFrame, dealers: DataFrame, null_safe: bool = False) -> DataFrame:
    """Daily KPIs per date, country and region from vehicle sales and service orders.

    Both facts are reduced per dealer and day before the small dealer dimension is joined,
    so the shuffles carry one row per dealer-day instead of one per sale. With
    ``null_safe`` false a NULL region never matches, which yields a separate sales row and
    service row for such groups; with it true, NULL regions merge. Missing sums are 0,
    margin and mean score stay NULL. ``yoy_growth_pct`` compares revenue with the row of
    the same country and region one calendar year earlier.
    """
    d = one_per_key(dealers.select("dealer_id", "country", "region"), "dealer_id")
    s = _sales_side(sales, d).alias("s")
    v = _service_side(service, d).alias("v")
    merged = s.join(v, _key_match(s, v, null_safe), "full_outer").select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"v.{k}")).alias(k) for k in KPI_KEYS],
        F.coalesce("s.vehicle_revenue_usd", F.lit(0.0)).alias("vehicle_revenue_usd"),
        F.coalesce("s.units_sold", F.lit(0).cast("bigint")).alias("units_sold"),
        F.col("s.gross_margin_pct").alias("gross_margin_pct"),
        F.coalesce("v.service_revenue_usd", F.lit(0.0)).alias("service_revenue_usd"),
        F.coalesce("v.parts_revenue_usd", F.lit(0.0)).alias("parts_revenue_usd"),
        F.col("v.csi_avg").alias("csi_avg"),
    )
    return merged.withColumn("yoy_growth_pct", _year_over_year(null_safe))


def _year_over_year(null_safe: bool) -> Column:
    """Growth over the same country and region one calendar year earlier, as a window.

    The date is keyed as yyyymmdd, so "one year earlier" is a range frame of exactly
    -10000; 29 February looks back to 28 February (-10001), as calendar arithmetic does.
    The window runs over the KPI rows, not the facts, and needs no self-join.
    """
    key = F.year("kpi_date") * 10000 + F.month("kpi_date") * 100 + F.dayofmonth("kpi_date")
    w = Window.partitionBy("country", "region").orderBy(key)
    prev = F.when((F.month("kpi_date") == 2) & (F.dayofmonth("kpi_date") == 29),
                  F.sum("vehicle_revenue_usd").over(w.rangeBetween(-10001, -10001))) \
        .otherwise(F.sum("vehicle_revenue_usd").over(w.rangeBetween(-10000, -10000)))
    growth = pct(F.col("vehicle_revenue_usd") - prev, prev)
    return growth if null_safe else F.when(F.col("region").isNotNull(), growth)


DAILY_KPI_ROLLUP_SQL = """
WITH d AS (SELECT DISTINCT dealer_id, country, region FROM dealerships),
s AS (
  SELECT v.sale_date AS kpi_date, d.country, d.region, SUM(v.sale_price_usd) AS vehicle_revenue_usd,
         CAST(SUM(v.units) AS BIGINT) AS units_sold,
         CASE WHEN SUM(v.sale_price_usd) = 0 THEN NULL
              ELSE ROUND(100.0 * (SUM(v.sale_price_usd) - SUM(v.vehicle_cost_usd)) / SUM(v.sale_price_usd), 2)
         END AS gross_margin_pct
  FROM vehicle_sales v JOIN d ON v.dealer_id = d.dealer_id
  WHERE v.dealer_id <> 99999 GROUP BY 1, 2, 3),
o AS (
  SELECT o.order_date AS kpi_date, d.country, d.region, SUM(o.labor_cost_usd) AS service_revenue_usd,
         SUM(o.parts_cost_usd) AS parts_revenue_usd, ROUND(AVG(o.csi_score), 2) AS csi_avg
  FROM service_orders o JOIN d ON o.dealer_id = d.dealer_id GROUP BY 1, 2, 3),
k AS (
  SELECT COALESCE(s.kpi_date, o.kpi_date) AS kpi_date, COALESCE(s.country, o.country) AS country,
         COALESCE(s.region, o.region) AS region,
         COALESCE(s.vehicle_revenue_usd, 0) AS vehicle_revenue_usd, COALESCE(s.units_sold, 0) AS units_sold,
         s.gross_margin_pct, COALESCE(o.service_revenue_usd, 0) AS service_revenue_usd,
         COALESCE(o.parts_revenue_usd, 0) AS parts_revenue_usd, o.csi_avg
  FROM s FULL OUTER JOIN o
    ON s.kpi_date = o.kpi_date AND s.country = o.country AND s.region = o.region)
SELECT k.*,
       CASE WHEN p.vehicle_revenue_usd IS NULL OR p.vehicle_revenue_usd = 0 THEN NULL
            ELSE ROUND(100.0 * (k.vehicle_revenue_usd - p.vehicle_revenue_usd) / p.vehicle_revenue_usd, 2)
       END AS yoy_growth_pct
FROM k LEFT JOIN k p
  ON p.country = k.country AND p.region = k.region AND p.region IS NOT NULL
 AND p.kpi_date = CAST(k.kpi_date - INTERVAL 1 YEAR AS DATE)
"""

DAILY_KPIS_NULL_SAFE_SQL = """
WITH d AS (SELECT DISTINCT dealer_id, country, region FROM dealerships),
s AS (
  SELECT v.sale_date AS kpi_date, d.country, d.region, SUM(v.sale_price_usd) AS vehicle_revenue_usd,
         CAST(SUM(v.units) AS BIGINT) AS units_sold,
         CASE WHEN SUM(v.sale_price_usd) = 0 THEN NULL
              ELSE ROUND(100.0 * (SUM(v.sale_price_usd) - SUM(v.vehicle_cost_usd)) / SUM(v.sale_price_usd), 2)
         END AS gross_margin_pct
  FROM vehicle_sales v JOIN d ON v.dealer_id = d.dealer_id
  WHERE v.dealer_id <> 99999 GROUP BY 1, 2, 3),
o AS (
  SELECT o.order_date AS kpi_date, d.country, d.region, SUM(o.labor_cost_usd) AS service_revenue_usd,
         SUM(o.parts_cost_usd) AS parts_revenue_usd, ROUND(AVG(o.csi_score), 2) AS csi_avg
  FROM service_orders o JOIN d ON o.dealer_id = d.dealer_id GROUP BY 1, 2, 3),
k AS (
  SELECT COALESCE(s.kpi_date, o.kpi_date) AS kpi_date, COALESCE(s.country, o.country) AS country,
         COALESCE(s.region, o.region) AS region,
         COALESCE(s.vehicle_revenue_usd, 0) AS vehicle_revenue_usd, COALESCE(s.units_sold, 0) AS units_sold,
         s.gross_margin_pct, COALESCE(o.service_revenue_usd, 0) AS service_revenue_usd,
         COALESCE(o.parts_revenue_usd, 0) AS parts_revenue_usd, o.csi_avg
  FROM s FULL OUTER JOIN o
    ON s.kpi_date = o.kpi_date AND s.country = o.country AND s.region IS NOT DISTINCT FROM o.region)
SELECT k.*,
       CASE WHEN p.vehicle_revenue_usd IS NULL OR p.vehicle_revenue_usd = 0 THEN NULL
            ELSE ROUND(100.0 * (k.vehicle_revenue_usd - p.vehicle_revenue_usd) / p.vehicle_revenue_usd, 2)
       END AS yoy_growth_pct
FROM k LEFT JOIN k p
  ON p.country = k.country AND p.region IS NOT DISTINCT FROM k.region
 AND p.kpi_date = CAST(k.kpi_date - INTERVAL 1 YEAR AS DATE)
"""


def kpi_layer_reconciliation_sql() -> str:
    """Reference SQL of the KPI layer reconciliation, over the default KPI rollup."""
    from autoledger.plans.quality import kpi_layer_reconciliation_sql as build

    return build(DAILY_KPI_ROLLUP_SQL)


# --------------------------------------------------------------------------- gaps in the KPIs

#: ``{folder}`` stands for the folder of the tables.
DAILY_KPI_GAP_REPORT_SQL = """
WITH f AS (SELECT sale_date AS day, dealer_id FROM vehicle_sales UNION SELECT order_date, dealer_id FROM service_orders),
p AS (SELECT DISTINCT day, country FROM f JOIN dealerships USING (dealer_id) WHERE dealer_id <> 99999),
axis AS (SELECT CAST(UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM f),
c AS (SELECT DISTINCT country FROM dealerships)
SELECT axis.day AS kpi_date, c.country, '{folder}' AS source_folder
FROM axis CROSS JOIN c WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.day = axis.day AND p.country = c.country)
"""


def kpi_gaps(kpis: DataFrame, source_folder: str, sales: DataFrame, service: DataFrame, dealers: DataFrame) -> DataFrame:
    """Days and countries that the daily KPI table ``kpis`` lacks, with the folder it was built from.

    Expected is every calendar day from the first to the last sale or order, for every country
    with a dealer. There are as many expected rows as days times countries, however large the facts.
    """
    ends = sales.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last")).unionByName(
        service.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")))
    first, last = ends.agg(F.min("first"), F.max("last")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("kpi_date")
    expected = dealers.select("country").where("country is not null").distinct().select(days, "country")
    return expected.join(kpis.select("kpi_date", "country"), ["kpi_date", "country"], "left_anti").withColumn("source_folder", F.lit(source_folder))


# --------------------------------------------------------------------------- dealer monthly

DEALER_MONTHLY_DATA_PRODUCT_SQL = """
WITH g AS (
  SELECT dealer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
         SUM(sale_price_usd) AS revenue_usd, CAST(SUM(units) AS BIGINT) AS units,
         ROUND(100.0 * (SUM(sale_price_usd) - SUM(vehicle_cost_usd)) / SUM(sale_price_usd), 2) AS gross_margin_pct
  FROM vehicle_sales WHERE dealer_id <> 99999 AND sale_price_usd > 0 GROUP BY 1, 2),
d AS (SELECT DISTINCT dealer_id, country, city, region, oem_brand FROM dealerships)
SELECT g.dealer_id, g.month, g.revenue_usd, g.units, g.gross_margin_pct, d.country, d.city, d.region, d.oem_brand
FROM g JOIN d ON g.dealer_id = d.dealer_id
"""


def dealer_monthly_sales(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Valid sales per dealer and month with the dealer's location and brand.

    Aggregation runs before the join, so the join sees one row per dealer-month. The brand
    is the dealer's, not the sale's.
    """
    g = (
        sales.where(valid_sale())
        .groupBy("dealer_id", month_start("sale_date").alias("month"))
        .agg(
            F.sum("sale_price_usd").alias("revenue_usd"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("vehicle_cost_usd").alias("_cost"),
        )
        .withColumn("gross_margin_pct", margin_pct("revenue_usd", "_cost"))
        .drop("_cost")
    )
    d = one_per_key(dealers.select("dealer_id", "country", "city", "region", "oem_brand"), "dealer_id")
    return g.join(d, "dealer_id").select(
        "dealer_id", "month", "revenue_usd", "units", "gross_margin_pct", "country", "city", "region", "oem_brand"
    )


# --------------------------------------------------------------------------- service summary

SERVICE_SUMMARY_BY_DEALER_SQL = """
SELECT dealer_id, COUNT(*) AS n_orders, SUM(parts_cost_usd) AS parts, SUM(labor_cost_usd) AS labor,
       SUM(total_usd) AS total
FROM service_orders GROUP BY dealer_id
"""


def service_summary(service: DataFrame) -> DataFrame:
    """Per dealer: order rows and sums of parts, labor and total, with no cleaning."""
    return service.groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("parts_cost_usd").alias("parts"),
        F.sum("labor_cost_usd").alias("labor"),
        F.sum("total_usd").alias("total"),
    )


# --------------------------------------------------------------------------- recent projection

def recent_sales(sales: DataFrame, as_of: _dt.date | str | None = None, days: int = 3650) -> DataFrame:
    """The four sales columns read downstream, for sales on or after ``as_of - days``.

    Only these columns are read from storage and the date bound is pushed into the scan.
    With no ``as_of`` the run date is used.
    """
    anchor = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return sales.select("dealer_id", "sale_date", "sale_price_usd", "oem_brand").where(
        F.col("sale_date") >= F.date_sub(anchor, days)
    )


# --------------------------------------------------------------------------- flat documents

TECHNICAL_COLUMNS = ("surrogate_key", "_ingested_at", "_source_system", "_batch_date", "_is_current")
SOURCE_SYSTEM = "SAP-ECC"


def flatten_sales_documents(items: DataFrame, headers: DataFrame, customers: DataFrame,
                            materials: DataFrame) -> DataFrame:
    """Items joined to their header on (mandt, vbeln), then to both masters on the client key.

    Every matching row multiplies, as in a plain relational join: repeated and
    re-extracted rows are not collapsed here (see ``erp.latest_flat_documents`` for the
    version-aware load). Items without a header are dropped; missing masters give NULLs.
    """
    i = items.select("mandt", "vbeln", "posnr", F.col("matnr").alias("material_id"),
                     F.col("netwr").alias("item_net_usd"), F.col("werks").alias("plant"))
    h = headers.select("mandt", "vbeln", "erdat", "auart", "kunnr", "vkorg")
    c = customers.select("mandt", "kunnr", "name1", "land1")
    m = materials.select("mandt", F.col("matnr").alias("material_id"), "maktx")
    flat = lookup_join(lookup_join(i.join(h, ["mandt", "vbeln"]), c, ["mandt", "kunnr"], "left"),
                       m, ["mandt", "material_id"], "left")
    return flat.select(
        F.col("vbeln").alias("document_id"),
        F.col("posnr").alias("position"),
        F.col("erdat").alias("created_date"),
        F.col("auart").alias("document_type"),
        "item_net_usd",
        F.col("kunnr").alias("customer_id"),
        F.col("name1").alias("customer_name"),
        F.col("land1").alias("customer_country"),
        "material_id",
        F.col("maktx").alias("material_description"),
        F.col("vkorg").alias("sales_org"),
        "plant",
    )


def add_technical_columns(df: DataFrame, key_cols: tuple[str, ...] = ("document_id", "position"),
                          as_of: _dt.date | str | None = None, source_system: str = SOURCE_SYSTEM) -> DataFrame:
    """Add the surrogate key, load time, source system, batch date and current flag."""
    batch_date = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return df.withColumns({
        "surrogate_key": hash_key(*key_cols),
        "_ingested_at": F.current_timestamp(),
        "_source_system": F.lit(source_system),
        "_batch_date": batch_date,
        "_is_current": F.lit(True),
    })


def missing_technical_columns(df: DataFrame) -> list[str]:
    """Technical columns absent from ``df``'s schema."""
    return [c for c in TECHNICAL_COLUMNS if c not in df.columns]


SALES_DOCUMENT_FLATTENING_SQL = """
SELECT h.vbeln AS document_id, i.posnr AS position, h.erdat AS created_date, h.auart AS document_type,
       i.netwr AS item_net_usd, h.kunnr AS customer_id, c.name1 AS customer_name, c.land1 AS customer_country,
       i.matnr AS material_id, m.maktx AS material_description, h.vkorg AS sales_org, i.werks AS plant,
       sha256(h.vbeln || '|' || i.posnr) AS surrogate_key
FROM erp_doc_items i
JOIN erp_doc_headers h ON i.mandt = h.mandt AND i.vbeln = h.vbeln
LEFT JOIN erp_customers c ON c.mandt = h.mandt AND c.kunnr = h.kunnr
LEFT JOIN erp_materials m ON m.mandt = i.mandt AND m.matnr = i.matnr
"""
