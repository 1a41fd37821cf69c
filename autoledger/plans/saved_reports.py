"""Reports kept as SQL text: run over named tables, and each result published under its report's name."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.sources.sinks import publish_table


class SavedReport(NamedTuple):
    """A query text, the table that its result is published as, and the column to total."""

    name: str
    text: str
    measure: str


_VALID_SALES = "SELECT * FROM vehicle_sales WHERE dealer_id <> 99999 AND sale_price_usd > 0"
_DEALER_COUNTRIES = "SELECT DISTINCT dealer_id, country FROM dealerships"

SALES_REPORTS = (
    SavedReport("brand_share", f"""
SELECT country, oem_brand, revenue, ROUND(100 * revenue / SUM(revenue) OVER (PARTITION BY country), 2) AS share_pct
FROM (SELECT c.country, s.oem_brand, SUM(s.sale_price_usd) AS revenue
      FROM ({_VALID_SALES}) s JOIN ({_DEALER_COUNTRIES}) c ON s.dealer_id = c.dealer_id
      GROUP BY c.country, s.oem_brand) brands
""", "revenue"),
    SavedReport("segment_units", f"""
SELECT date_trunc('month', sale_date) AS month, segment, SUM(units) AS units
FROM ({_VALID_SALES}) s
GROUP BY date_trunc('month', sale_date), segment
""", "units"),
    SavedReport("top_dealers", f"""
SELECT dealer_id, SUM(sale_price_usd) AS revenue
FROM ({_VALID_SALES}) s
GROUP BY dealer_id
ORDER BY revenue DESC, dealer_id
LIMIT 10
""", "revenue"),
    SavedReport("revenue_yoy", f"""
SELECT country, month, revenue, LAG(revenue, 12) OVER (PARTITION BY country ORDER BY month) AS rev_prev
FROM (SELECT c.country, date_trunc('month', s.sale_date) AS month, SUM(s.sale_price_usd) AS revenue
      FROM ({_VALID_SALES}) s JOIN ({_DEALER_COUNTRIES}) c ON s.dealer_id = c.dealer_id
      GROUP BY c.country, date_trunc('month', s.sale_date)) months
""", "rev_prev"),
)

# The texts above are valid in both dialects, so the reference runs them as they are.
SAVED_SQL_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{report.name}' AS report_name, COUNT(*) AS n_rows, CAST(SUM({report.measure}) AS DOUBLE) AS control_total, "
    f"CAST(NULL AS VARCHAR) AS error FROM ({report.text}) report" for report in SALES_REPORTS
)


@contextmanager
def named_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Give DataFrames names that SQL texts can use. Views of the same names come back afterwards."""
    hidden = {view.name: spark.table(view.name) for view in spark.catalog.listTables() if view.isTemporary and view.name in tables}
    try:
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        yield
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, table in hidden.items():
            table.createOrReplaceTempView(name)


def run_saved_reports(spark: SparkSession, tables: Mapping[str, DataFrame], reports: Sequence[SavedReport] = SALES_REPORTS,
                      layer: str = "gold") -> DataFrame:
    """Run each text over ``tables``, publish its result and return one row per report.

    Any query is accepted, with subqueries, common table expressions and windows; commands that
    change tables are not. ``n_rows`` and ``control_total``, the sum of the report's measure,
    are read from the published table. A text that fails has an error instead, keeps the
    table of its last good run, and doesn't stop the reports behind it.
    """
    found = []
    with named_tables(spark, tables):
        for report in reports:
            try:
                # As a subquery, a text can't be anything but a query.
                result = spark.sql(f"SELECT * FROM (\n{report.text.strip().rstrip(';')}\n) AS report")
                if report.measure not in result.columns:
                    raise ValueError(f"the result has no column {report.measure}")
                table = publish_table(result, layer, report.name, f"Saved report {report.name}")
                totals = table.agg(F.count(F.lit(1)), F.sum(F.col(f"`{report.measure}`").cast("double"))).first()
                found.append((report.name, *totals, None))
            except Exception as exc:  # any failure of a text belongs to its row
                found.append((report.name, None, None, str(exc).strip() or type(exc).__name__))
    return spark.createDataFrame(found, "report_name string, n_rows bigint, control_total double, error string")
