"""Spark SQL text over DataFrames.

``sql_query`` runs a SQL statement (CTEs and subqueries allowed) in which each DataFrame
passed by keyword is referenced as ``{name}``; nothing is registered globally, so
concurrent jobs cannot see each other's views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_query(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """Run ``text`` with ``{name}`` bound to the DataFrame given as ``name``."""
    return spark.sql(text, **frames)


# Brand share of valid revenue per country, written in Spark SQL over {sales} and {dealers}.
BRAND_SHARE_SPARK_SQL = """
WITH per_dealer AS (
  SELECT dealer_id, oem_brand, SUM(units) AS units, SUM(sale_price_usd) AS revenue_usd
  FROM {sales}
  WHERE dealer_id <> 99999 AND sale_price_usd > 0
  GROUP BY dealer_id, oem_brand),
per_country AS (
  SELECT d.country, p.oem_brand, CAST(SUM(p.units) AS BIGINT) AS units, SUM(p.revenue_usd) AS revenue_usd
  FROM per_dealer p JOIN (SELECT DISTINCT dealer_id, country FROM {dealers}) d ON p.dealer_id = d.dealer_id
  GROUP BY d.country, p.oem_brand)
SELECT country, oem_brand, units, revenue_usd,
       CAST(ROUND(try_divide(100.0 * revenue_usd, SUM(revenue_usd) OVER (PARTITION BY country)), 2) AS DOUBLE)
         AS share_pct
FROM per_country
"""


def brand_share_by_country_sql(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """The brand-share report expressed as Spark SQL text; same result as the DataFrame version."""
    return sql_query(sales.sparkSession, BRAND_SHARE_SPARK_SQL, sales=sales, dealers=dealers)
