"""Data-quality checks over the dealer-network tables.

Single checks return the offending rows so that they can be inspected or quarantined.
``data_quality_scorecard`` evaluates every rule with one aggregation pass per table and
reports a count per rule; a rule that cannot be analysed (a missing column, a missing
table) becomes a row with its error instead of failing the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autoledger.operators.relational import anti_join_missing, lookup_join

# Cutoff from which movement of an obsolete part is a contradiction.
OBSOLETE_MOVEMENT_SINCE = "2026-06-01"


SERVICE_TOTAL_MISMATCH_SQL = """
SELECT service_order_id, updated_at, parts_cost_usd, labor_cost_usd, total_usd,
       ROUND(parts_cost_usd + labor_cost_usd, 2) AS expected_total_usd
FROM service_orders
WHERE ROUND(total_usd, 2) <> ROUND(parts_cost_usd + labor_cost_usd, 2)
"""


def total_mismatch_predicate() -> Column:
    return F.round("total_usd", 2) != F.round(F.col("parts_cost_usd") + F.col("labor_cost_usd"), 2)


def service_total_mismatch(service: DataFrame) -> DataFrame:
    """Service rows whose total differs from parts plus labor at 2 places; NULLs never flagged."""
    return service.where(total_mismatch_predicate()).select(
        "service_order_id", "updated_at", "parts_cost_usd", "labor_cost_usd", "total_usd",
        F.round(F.col("parts_cost_usd") + F.col("labor_cost_usd"), 2).alias("expected_total_usd"),
    )


CSI_OUT_OF_RANGE_SQL = """
SELECT service_order_id, updated_at, dealer_id, csi_score
FROM service_orders WHERE csi_score < 1 OR csi_score > 5
"""


def csi_out_of_range(service: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """Service rows whose satisfaction score lies outside ``lo``..``hi``; NULL scores pass."""
    return service.where((F.col("csi_score") < lo) | (F.col("csi_score") > hi)).select(
        "service_order_id", "updated_at", "dealer_id", "csi_score"
    )


DEALERS_MISSING_REGION_SQL = """
SELECT dealer_id, dealer_code, country, city FROM dealerships WHERE region IS NULL
"""


def dealers_missing_region(dealers: DataFrame) -> DataFrame:
    """Dealer rows, copies included, whose region is NULL."""
    return dealers.where(F.col("region").isNull()).select("dealer_id", "dealer_code", "country", "city")


DUPLICATE_KEYS_SQL = """
SELECT 'dealerships' AS table_name, CAST(dealer_id AS VARCHAR) AS key_value, COUNT(*) AS occurrences
FROM dealerships WHERE dealer_id IS NOT NULL GROUP BY dealer_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'vehicle_sales', sale_id, COUNT(*)
FROM vehicle_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING COUNT(*) > 1
"""


def repeated_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys occurring on two or more rows, with their occurrence counts."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                "occurrences")
    )


def duplicate_keys(dealers: DataFrame, sales: DataFrame) -> DataFrame:
    """Dealer ids and sale ids that occur on more than one row."""
    return repeated_keys(dealers, "dealer_id", "dealerships").unionByName(
        repeated_keys(sales, "sale_id", "vehicle_sales")
    )


ORPHAN_SALES_SQL = """
SELECT sale_id, recorded_at, dealer_id FROM vehicle_sales s
WHERE dealer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dealerships d WHERE d.dealer_id = s.dealer_id)
"""


def orphan_sales(sales: DataFrame, dealers: DataFrame, include_null: bool = False) -> DataFrame:
    """Sales whose dealer is not in the dealer dimension."""
    return anti_join_missing(
        sales.select("sale_id", "recorded_at", "dealer_id"), dealers, "dealer_id", include_null
    )


ORPHAN_SERVICE_ORDERS_SQL = """
SELECT service_order_id, updated_at, dealer_id FROM service_orders s
WHERE NOT EXISTS (SELECT 1 FROM dealerships d WHERE d.dealer_id = s.dealer_id)
"""


def orphan_service_orders(service: DataFrame, dealers: DataFrame, include_null: bool = True) -> DataFrame:
    """Service rows whose dealer is missing (NULL) or unknown."""
    return anti_join_missing(
        service.select("service_order_id", "updated_at", "dealer_id"), dealers, "dealer_id", include_null
    )


NONPOSITIVE_PRICE_SALES_SQL = """
SELECT sale_id, recorded_at, dealer_id, sale_price_usd FROM vehicle_sales
WHERE sale_price_usd IS NULL OR sale_price_usd <= 0
"""


def nonpositive_price_sales(sales: DataFrame) -> DataFrame:
    """Sales with a price of zero or less, or no price."""
    return sales.where(F.col("sale_price_usd").isNull() | (F.col("sale_price_usd") <= 0)).select(
        "sale_id", "recorded_at", "dealer_id", "sale_price_usd"
    )


NEGATIVE_MARGIN_SALES_SQL = """
SELECT sale_id, recorded_at, sale_price_usd, vehicle_cost_usd,
       sale_price_usd - vehicle_cost_usd AS margin_usd
FROM vehicle_sales WHERE vehicle_cost_usd > sale_price_usd
"""


def negative_margin_sales(sales: DataFrame) -> DataFrame:
    """Sales whose cost exceeds their price."""
    return sales.where(F.col("vehicle_cost_usd") > F.col("sale_price_usd")).select(
        "sale_id", "recorded_at", "sale_price_usd", "vehicle_cost_usd",
        (F.col("sale_price_usd") - F.col("vehicle_cost_usd")).alias("margin_usd"),
    )


TABLE_FRESHNESS_SQL = """
SELECT 'vehicle_sales' AS table_name, MAX(sale_date) AS max_date,
       MAX(recorded_at) AS max_captured_at, COUNT(*) AS row_count FROM vehicle_sales
UNION ALL
SELECT 'service_orders', MAX(order_date), MAX(updated_at), COUNT(*) FROM service_orders
UNION ALL
SELECT 'parts_stock', MAX(snapshot_date), CAST(NULL AS TIMESTAMPTZ), COUNT(*) FROM parts_stock
"""


def freshness(df: DataFrame, table_name: str, date_col: str, captured_col: str | None) -> DataFrame:
    """Latest business date and capture time of one table, with its row count."""
    captured = F.max(captured_col) if captured_col else F.lit(None).cast("timestamp")
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.max(date_col).alias("max_date"),
        captured.alias("max_captured_at"),
        F.count(F.lit(1)).alias("row_count"),
    )


def table_freshness(sales: DataFrame, service: DataFrame, stock: DataFrame) -> DataFrame:
    """Freshness of the three fact tables; no age limit is applied."""
    return (
        freshness(sales, "vehicle_sales", "sale_date", "recorded_at")
        .unionByName(freshness(service, "service_orders", "order_date", "updated_at"))
        .unionByName(freshness(stock, "parts_stock", "snapshot_date", None))
    )


OBSOLETE_RECENT_MOVEMENT_SQL = """
SELECT * FROM parts_stock WHERE obsolete_flag AND last_movement_date >= DATE '2026-06-01'
"""


def obsolete_recent_movement(stock: DataFrame, since: str = OBSOLETE_MOVEMENT_SINCE) -> DataFrame:
    """Stock rows flagged obsolete that moved on or after ``since``."""
    return stock.where(F.col("obsolete_flag") & (F.col("last_movement_date") >= F.lit(since).cast("date")))


ACTIVE_DEALERS_MISSING_REGION_SQL = """
SELECT COUNT(DISTINCT d.dealer_id) AS n_dealers
FROM dealerships d
WHERE d.region IS NULL AND d.dealer_id IN (SELECT dealer_id FROM vehicle_sales)
"""


def active_dealers_missing_region(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Number of distinct dealers with at least one sale and no region."""
    no_region = dealers.where(F.col("region").isNull()).select("dealer_id").distinct()
    active = sales.select("dealer_id").distinct()
    return no_region.join(active, "dealer_id", "left_semi").agg(
        F.count_distinct("dealer_id").alias("n_dealers")
    )


ZERO_COORDINATE_DEALERS_SQL = """
SELECT DISTINCT dealer_id, dealer_code, country, city FROM dealerships
WHERE latitude = 0 AND longitude = 0
"""


def zero_coordinate_dealers(dealers: DataFrame) -> DataFrame:
    """Dealers placed at (0, 0); one row per dealer."""
    return (
        dealers.where((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0))
        .select("dealer_id", "dealer_code", "country", "city")
        .dropDuplicates(["dealer_id"])
    )


# --------------------------------------------------------------------------- scorecard


@dataclass(frozen=True)
class Rule:
    """A counting rule: rows of ``table`` where ``predicate`` holds, or a custom counter."""

    name: str
    table: str
    predicate: Callable[[], Column] | None = None
    counter: Callable[[dict[str, DataFrame]], DataFrame] | None = None


def _count_orphans(child: str, include_null: bool) -> Callable[[dict[str, DataFrame]], DataFrame]:
    def run(t: dict[str, DataFrame]) -> DataFrame:
        return anti_join_missing(t[child].select("dealer_id"), t["dealerships"], "dealer_id", include_null).agg(
            F.count(F.lit(1)).alias("violations")
        )

    return run


def _count_repeated(table: str, key: str) -> Callable[[dict[str, DataFrame]], DataFrame]:
    def run(t: dict[str, DataFrame]) -> DataFrame:
        return repeated_keys(t[table], key, table).agg(F.count(F.lit(1)).alias("violations"))

    return run


def default_rules(since: str = OBSOLETE_MOVEMENT_SINCE) -> list[Rule]:
    """The validation rules of the gold tables."""
    return [
        Rule("total_mismatch", "service_orders", total_mismatch_predicate),
        Rule("csi_out_of_range", "service_orders",
             lambda: (F.col("csi_score") < 1) | (F.col("csi_score") > 5)),
        Rule("region_null", "dealerships", lambda: F.col("region").isNull()),
        Rule("duplicate_dealer_ids", "dealerships", counter=_count_repeated("dealerships", "dealer_id")),
        Rule("duplicate_sale_ids", "vehicle_sales", counter=_count_repeated("vehicle_sales", "sale_id")),
        Rule("orphan_sales", "vehicle_sales", counter=_count_orphans("vehicle_sales", False)),
        Rule("bad_price", "vehicle_sales",
             lambda: F.col("sale_price_usd").isNull() | (F.col("sale_price_usd") <= 0)),
        Rule("negative_margin", "vehicle_sales", lambda: F.col("vehicle_cost_usd") > F.col("sale_price_usd")),
        Rule("orphan_service_orders", "service_orders", counter=_count_orphans("service_orders", True)),
        Rule("obsolete_moved", "parts_stock",
             lambda: F.col("obsolete_flag") & (F.col("last_movement_date") >= F.lit(since).cast("date"))),
    ]


SCORECARD_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("violations", T.LongType()),
    T.StructField("error", T.StringType()),
])

DATA_QUALITY_SCORECARD_SQL = """
SELECT 'total_mismatch' AS rule, 'service_orders' AS table_name,
       COUNT(*) FILTER (WHERE ROUND(total_usd, 2) <> ROUND(parts_cost_usd + labor_cost_usd, 2)) AS violations,
       CAST(NULL AS VARCHAR) AS error FROM service_orders
UNION ALL SELECT 'csi_out_of_range', 'service_orders',
       COUNT(*) FILTER (WHERE csi_score < 1 OR csi_score > 5), NULL FROM service_orders
UNION ALL SELECT 'region_null', 'dealerships', COUNT(*) FILTER (WHERE region IS NULL), NULL FROM dealerships
UNION ALL SELECT 'duplicate_dealer_ids', 'dealerships', COUNT(*), NULL FROM (
       SELECT dealer_id FROM dealerships WHERE dealer_id IS NOT NULL GROUP BY dealer_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'duplicate_sale_ids', 'vehicle_sales', COUNT(*), NULL FROM (
       SELECT sale_id FROM vehicle_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'orphan_sales', 'vehicle_sales', COUNT(*), NULL FROM vehicle_sales s
       WHERE s.dealer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dealerships d WHERE d.dealer_id = s.dealer_id)
UNION ALL SELECT 'bad_price', 'vehicle_sales',
       COUNT(*) FILTER (WHERE sale_price_usd IS NULL OR sale_price_usd <= 0), NULL FROM vehicle_sales
UNION ALL SELECT 'negative_margin', 'vehicle_sales',
       COUNT(*) FILTER (WHERE vehicle_cost_usd > sale_price_usd), NULL FROM vehicle_sales
UNION ALL SELECT 'orphan_service_orders', 'service_orders', COUNT(*), NULL FROM service_orders s
       WHERE NOT EXISTS (SELECT 1 FROM dealerships d WHERE d.dealer_id = s.dealer_id)
UNION ALL SELECT 'obsolete_moved', 'parts_stock',
       COUNT(*) FILTER (WHERE obsolete_flag AND last_movement_date >= DATE '2026-06-01'), NULL FROM parts_stock
"""


def _error_text(exc: Exception) -> str:
    return str(exc).strip() or type(exc).__name__


def data_quality_scorecard(spark: SparkSession, tables: dict[str, DataFrame | Callable[[], DataFrame]],
                           rules: Sequence[Rule] | None = None) -> DataFrame:
    """Evaluate every rule and report its violation count, or its error.

    Predicate rules of one table are counted in a single pass. When that pass fails, each of
    its rules is counted alone, so that a rule which can't run leaves the others their counts:
    it yields a row with the error and NULL violations.
    """
    rules = list(default_rules() if rules is None else rules)
    resolved: dict[str, DataFrame] = {}
    errors: dict[str, str] = {}
    for name, source in tables.items():
        try:
            resolved[name] = source() if callable(source) else source
        except Exception as exc:  # a missing table is reported, not raised
            errors[name] = _error_text(exc)
    counts: dict[str, int] = {}

    def count(named: Sequence[Rule]) -> None:
        table = resolved[named[0].table]
        row = table.agg(*[F.count_if(rule.predicate()).alias(rule.name) for rule in named]).first()
        counts.update(row.asDict())

    for table in dict.fromkeys(rule.table for rule in rules):
        if table not in resolved:
            errors.setdefault(table, f"table {table} is not available")
            continue
        plain = [rule for rule in rules if rule.table == table and rule.predicate is not None]
        try:
            if plain:
                count(plain)
        except Exception:  # found out below, rule by rule
            pass
    found = []
    for rule in rules:
        error = errors.get(rule.table)
        if error is None and rule.name not in counts:
            try:
                if rule.predicate is not None:
                    count([rule])
                else:
                    counts[rule.name] = rule.counter(resolved).first()["violations"]
            except Exception as exc:  # a rule that can't run becomes an error row
                error = _error_text(exc)
        found.append((rule.name, rule.table, None if error else counts[rule.name], error))
    return spark.createDataFrame(found, SCORECARD_SCHEMA)


def scorecard_summary(scorecard: DataFrame) -> DataFrame:
    """Rules run, rules that could not run and rules with violations."""
    return scorecard.agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(F.col("error").isNotNull()).alias("rules_failed"),
        F.count_if(F.col("violations") > 0).alias("rules_with_violations"),
    )


# --------------------------------------------------------------------------- verdicts

# Expected number of findings per check, both ends included; None sets no bound.
EXPECTED_FINDINGS: dict[str, tuple[int | None, int | None]] = {
    "total_mismatch": (80, 320),
    "csi_out_of_range": (10, 90),
    "region_null": (10, None),
    "duplicate_dealer_ids": (1, None),
    "duplicate_sale_ids": (1, None),
    "orphan_sales": (20, 100),
    "bad_price": (0, None),
    "orphan_service_orders": (0, None),
    "obsolete_moved": (1, None),
}

VERDICT_SCHEMA = "check_name string, observed bigint, lo bigint, hi bigint, ok boolean, error string"

VALIDATION_VERDICTS_SQL = f"""
WITH card AS ({DATA_QUALITY_SCORECARD_SQL}),
expected(rule, lo, hi) AS (VALUES {", ".join(
    f"('{name}', {'NULL' if lo is None else lo}, {'NULL' if hi is None else hi})" for name, (lo, hi) in EXPECTED_FINDINGS.items())})
SELECT rule AS check_name, violations AS observed, CAST(lo AS BIGINT) AS lo, CAST(hi AS BIGINT) AS hi,
       violations >= COALESCE(lo, violations) AND violations <= COALESCE(hi, violations) AS ok,
       CAST(NULL AS VARCHAR) AS error
FROM card JOIN expected USING (rule)
"""


def validation_verdicts(spark: SparkSession, tables: dict[str, DataFrame | Callable[[], DataFrame]],
                        expected: dict[str, tuple[int | None, int | None]] | None = None,
                        rules: Sequence[Rule] | None = None) -> DataFrame:
    """Judge each check's count of findings against its expected range.

    ``expected`` names the checks to run, each with its lowest and highest accepted count
    (None: no bound). A check that can't run, or that no rule defines, has an error, no count
    and isn't ok; the others still run.
    """
    expected = EXPECTED_FINDINGS if expected is None else expected
    known = {rule.name: rule for rule in rules or default_rules()}
    chosen = [known[name] for name in expected if name in known]
    card = {row["rule"]: row for row in data_quality_scorecard(spark, tables, chosen).collect()} if chosen else {}
    verdicts = []
    for name, (lo, hi) in expected.items():
        observed, error = (card[name]["violations"], card[name]["error"]) if name in card else (None, f"no rule is named {name}")
        ok = observed is not None and (lo is None or observed >= lo) and (hi is None or observed <= hi)
        verdicts.append((name, observed, lo, hi, ok, error))
    return spark.createDataFrame(verdicts, VERDICT_SCHEMA)


def verdict_summary(verdicts: DataFrame) -> DataFrame:
    """Checks passed, checks run, and the names of those that failed or could not run."""
    return verdicts.agg(
        F.count_if("ok").alias("passed"),
        F.count(F.lit(1)).alias("checks"),
        F.array_sort(F.collect_list(F.when(~F.col("ok"), F.col("check_name")))).alias("failed"),
    )


# --------------------------------------------------------------------------- profile


def _render(c: Column, dtype: T.DataType) -> Column:
    """Render a value as text: ISO dates, UTC timestamps, true/false, numbers without an exponent."""
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        utc = F.to_utc_timestamp(c, F.current_timezone()) if isinstance(dtype, T.TimestampType) else c
        whole = F.date_format(utc, "yyyy-MM-dd HH:mm:ss")
        micros = F.date_format(utc, "SSSSSS")
        return F.when(micros == "000000", whole).otherwise(F.concat(whole, F.lit("."), micros))
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    text = c.cast("string")
    if isinstance(dtype, T.FractionalType):
        # 1.23E7 and 1.0E-4 as decimals; scales that fit either side of 1, then no trailing zeros.
        wide, fine = (text.try_cast(f"decimal(38,{scale})").cast("string") for scale in (10, 37))
        plain = F.regexp_replace(F.when(F.abs(c) < 1, fine).otherwise(wide), r"\.?0+$", "")
        return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)
    return text


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: type, row count, nulls, exact distinct count, minimum and maximum.

    The type is Spark's SQL name of the column type, as in ``DataFrame.dtypes`` (bigint,
    int, string, date, timestamp, ...). Nulls, minimum and maximum of all columns come from one aggregation pass; min and max
    use each column's own ordering and are rendered as text afterwards. Distinct counts
    take one narrow pass per column.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i).alias("_i"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("row_count"),
            F.col(f"n{i}").cast("bigint").alias("null_count"),
            _render(F.col(f"lo{i}"), f.dataType).alias("min_value"),
            _render(F.col(f"hi{i}"), f.dataType).alias("max_value"),
        )
        for i, f in enumerate(fields)
    ]
    stats = wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
    per_column = [
        df.select(F.col(f"`{f.name}`").alias("v")).where(F.col("v").isNotNull()).distinct()
        .agg(F.lit(i).alias("_i"), F.count(F.lit(1)).alias("distinct_count"))
        for i, f in enumerate(fields)
    ]
    distinct = per_column[0]
    for part in per_column[1:]:
        distinct = distinct.unionByName(part)
    return stats.join(distinct, "_i", "left").orderBy("_i").select(
        "column_name", "data_type", "row_count", "null_count",
        F.coalesce("distinct_count", F.lit(0).cast("bigint")).alias("distinct_count"),
        "min_value", "max_value",
    )


# --------------------------------------------------------------------------- row counts

ROW_COUNTS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("present", T.BooleanType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("ok", T.BooleanType()),
])


def table_row_counts(spark: SparkSession, readers: dict[str, Callable[[], DataFrame]],
                     bounds: Sequence[tuple[str, int, int | None]]) -> DataFrame:
    """Presence check: each listed table can be read and its size lies within bounds.

    An upper bound of None sets no limit.
    A table that fails to read gives ``present`` false and ``ok`` false; the remaining
    tables are still counted.
    """
    rows: list[tuple[str, bool, int | None, bool]] = []
    for name, lo, hi in bounds:
        try:
            count = readers[name]().count()
        except Exception:  # an unreadable table is reported as absent
            rows.append((name, False, None, False))
        else:
            rows.append((name, True, count, count >= lo and (hi is None or count <= hi)))
    return spark.createDataFrame(rows, ROW_COUNTS_SCHEMA)


# --------------------------------------------------------------------------- alert board

ALERT_BOARD_SQL = """
SELECT 'low_csi' AS alert, CAST(dealer_id AS VARCHAR) AS entity, AVG(csi_score) AS value, 4.0 AS threshold
FROM service_orders WHERE csi_score BETWEEN 1 AND 5
GROUP BY dealer_id HAVING AVG(csi_score) < 4.0
UNION ALL
SELECT 'low_volume_brand', oem_brand, CAST(COUNT(*) AS DOUBLE), 10.0
FROM vehicle_sales WHERE dealer_id <> 99999 AND sale_price_usd > 0
GROUP BY oem_brand HAVING COUNT(*) < 10
UNION ALL
SELECT 'orphan_sales', 'vehicle_sales', CAST(COUNT(*) AS DOUBLE), 0.0 FROM vehicle_sales s
WHERE s.dealer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dealerships d WHERE d.dealer_id = s.dealer_id)
HAVING COUNT(*) > 0
UNION ALL
SELECT 'obsolete_moved', CAST(dealer_id AS VARCHAR), CAST(COUNT(*) AS DOUBLE), 0.0
FROM parts_stock WHERE obsolete_flag AND last_movement_date >= DATE '2026-06-01'
GROUP BY dealer_id
"""


def alert_board(sales: DataFrame, service: DataFrame, dealers: DataFrame, stock: DataFrame,
                csi_threshold: float = 4.0, threshold_brand: int = 10,
                since: str = OBSOLETE_MOVEMENT_SINCE) -> DataFrame:
    """All alerts in one table: alert, entity, value and threshold."""
    low_csi = (
        service.where(F.col("csi_score").between(1, 5))
        .groupBy("dealer_id").agg(F.avg("csi_score").alias("value"))
        .where(F.col("value") < csi_threshold)
        .select(F.lit("low_csi").alias("alert"), F.col("dealer_id").cast("string").alias("entity"),
                "value", F.lit(float(csi_threshold)).alias("threshold"))
    )
    low_brand = (
        sales.where((F.col("dealer_id") != 99999) & (F.col("sale_price_usd") > 0))
        .groupBy("oem_brand").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") < threshold_brand)
        .select(F.lit("low_volume_brand").alias("alert"), F.col("oem_brand").alias("entity"),
                F.col("n").cast("double").alias("value"), F.lit(float(threshold_brand)).alias("threshold"))
    )
    orphans = (
        orphan_sales(sales, dealers).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
        .select(F.lit("orphan_sales").alias("alert"), F.lit("vehicle_sales").alias("entity"),
                F.col("n").cast("double").alias("value"), F.lit(0.0).alias("threshold"))
    )
    moved = (
        obsolete_recent_movement(stock, since).groupBy("dealer_id").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("obsolete_moved").alias("alert"), F.col("dealer_id").cast("string").alias("entity"),
                F.col("n").cast("double").alias("value"), F.lit(0.0).alias("threshold"))
    )
    return low_csi.unionByName(low_brand).unionByName(orphans).unionByName(moved)


def zero_coordinates_count(dealers: DataFrame) -> DataFrame:
    """Number of dealer rows at (0, 0)."""
    return dealers.agg(F.count_if((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)).alias("n"))



# --------------------------------------------------------------------------- reconciliation


def reconcile(source: DataFrame, target: DataFrame, keys: Sequence[str], measures: Sequence[str],
              tolerance: float = 0.0, scale: int = 2) -> DataFrame:
    """Compare two layers per key: missing keys on either side and differences of sums.

    Both sides are aggregated to one row per key (NULL keys form groups and match each
    other) before the full outer join, so the join sees reduced data. ``status`` is
    ``missing_in_target``, ``missing_in_source``, ``match`` when every measure differs by
    at most ``tolerance`` after rounding to ``scale`` places, else ``mismatch``.
    """
    keys = list(keys)

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"),
            *[F.sum(m).alias(f"{tag}_{m}") for m in measures],
        ).withColumn(f"_{tag}", F.lit(True))

    s, t = side(source, "source").alias("s"), side(target, "target").alias("t")
    cond = None
    for k in keys:
        c = s[k].eqNullSafe(t[k])
        cond = c if cond is None else cond & c
    j = s.join(t, cond, "full_outer")
    diffs = {m: F.round(F.col(f"source_{m}") - F.col(f"target_{m}"), scale) for m in measures}
    within = F.lit(True)
    for d in diffs.values():
        within = within & (F.abs(F.coalesce(d, F.lit(0.0))) <= F.lit(tolerance))
    status = (F.when(F.col("_target").isNull(), F.lit("missing_in_target"))
              .when(F.col("_source").isNull(), F.lit("missing_in_source"))
              .when(within, F.lit("match")).otherwise(F.lit("mismatch")))
    return j.select(
        *[F.coalesce(s[k], t[k]).alias(k) for k in keys],
        F.coalesce("source_rows", F.lit(0).cast("bigint")).alias("source_rows"),
        F.coalesce("target_rows", F.lit(0).cast("bigint")).alias("target_rows"),
        *[c for m in measures for c in (F.col(f"source_{m}"), F.col(f"target_{m}"), diffs[m].alias(f"diff_{m}"))],
        status.alias("status"),
    )


def kpi_layer_reconciliation_sql(kpi_sql: str) -> str:
    """Reference SQL of ``kpi_layer_reconciliation`` over the KPI table defined by ``kpi_sql``."""
    return f"""
WITH k AS ({kpi_sql}),
d AS (SELECT DISTINCT dealer_id, country FROM dealerships),
src AS (SELECT v.sale_date AS kpi_date, d.country, COUNT(*) AS source_rows,
               SUM(v.sale_price_usd) AS source_revenue, CAST(SUM(v.units) AS DOUBLE) AS source_units
        FROM vehicle_sales v JOIN d ON v.dealer_id = d.dealer_id WHERE v.dealer_id <> 99999 GROUP BY 1, 2),
tgt AS (SELECT kpi_date, country, COUNT(*) AS target_rows, SUM(vehicle_revenue_usd) AS target_revenue,
               CAST(SUM(units_sold) AS DOUBLE) AS target_units
        FROM k GROUP BY 1, 2)
SELECT COALESCE(s.kpi_date, t.kpi_date) AS kpi_date, COALESCE(s.country, t.country) AS country,
       COALESCE(s.source_rows, 0) AS source_rows, COALESCE(t.target_rows, 0) AS target_rows,
       s.source_revenue, t.target_revenue, ROUND(s.source_revenue - t.target_revenue, 2) AS diff_revenue,
       s.source_units, t.target_units, ROUND(s.source_units - t.target_units, 2) AS diff_units,
       CASE WHEN t.kpi_date IS NULL THEN 'missing_in_target' WHEN s.kpi_date IS NULL THEN 'missing_in_source'
            WHEN ABS(COALESCE(ROUND(s.source_revenue - t.target_revenue, 2), 0)) <= 0.01
             AND ABS(COALESCE(ROUND(s.source_units - t.target_units, 2), 0)) <= 0.01 THEN 'match'
            ELSE 'mismatch' END AS status
FROM src s FULL OUTER JOIN tgt t ON s.kpi_date = t.kpi_date AND s.country = t.country
"""


def kpi_layer_reconciliation(kpis: DataFrame, sales: DataFrame, dealers: DataFrame,
                             tolerance: float = 0.01) -> DataFrame:
    """Reconcile the daily KPI table's vehicle revenue and units with the sales they came from.

    Both sides are compared per (date, country): the source is vehicle sales of known
    dealers, matched to one dealer row each; the target is the KPI table. Days with only
    service activity appear in the KPI table with zero sales and therefore as
    ``missing_in_source`` with zero revenue.
    """
    d = dealers.select("dealer_id", "country").dropDuplicates(["dealer_id"])
    source = lookup_join(
        sales.where(F.col("dealer_id") != 99999).select(
            "dealer_id", F.col("sale_date").alias("kpi_date"), F.col("sale_price_usd").alias("revenue"),
            F.col("units").cast("double").alias("units")),
        d, "dealer_id")
    target = kpis.select("kpi_date", "country", F.col("vehicle_revenue_usd").alias("revenue"),
                         F.col("units_sold").cast("double").alias("units"))
    out = reconcile(source, target, ["kpi_date", "country"], ["revenue", "units"], tolerance)
    return out.select("kpi_date", "country", "source_rows", "target_rows", "source_revenue", "target_revenue",
                      "diff_revenue", "source_units", "target_units", "diff_units", "status")
