"""The values that changed between successive versions of a record, for auditors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from autoledger.functions.exprs import plain_number
from autoledger.operators.merge import CURRENT_TABLES, CurrentTable
from autoledger.sources.tables import SCHEMAS

#: The tables whose changes are listed, with what identifies a record and dates its versions.
AUDITED_TABLES = CURRENT_TABLES | {"erp_credit_limits": CurrentTable(("mandt", "kunnr"), "extracted_at")}


def _column_changes_sql(table: str, column: str, kind: DataType) -> str:
    source = AUDITED_TABLES[table]
    text = "regexp_replace(CAST({} AS VARCHAR), '\\.0$', '')" if isinstance(kind, DoubleType) else "CAST({} AS VARCHAR)"
    return f"""
SELECT '{table}' AS table_name, concat_ws('|', {", ".join(source.key)}) AS record_key, '{column}' AS column_name,
       {source.version} AS changed_at, {text.format("before")} AS old_value, {text.format(column)} AS new_value
FROM (SELECT *, LAG({column}) OVER w AS before, ROW_NUMBER() OVER w AS version_no FROM (SELECT DISTINCT * FROM {table})
      WINDOW w AS (PARTITION BY {", ".join(source.key)} ORDER BY {source.version}))
WHERE version_no > 1 AND before IS DISTINCT FROM {column}
"""


def change_audit_trail_sql() -> str:
    """Reference SQL: one query for each column of each table, put together."""
    return " UNION ALL ".join(
        _column_changes_sql(table, field.name, field.dataType)
        for table, source in AUDITED_TABLES.items() for field in SCHEMAS[table] if field.name not in (*source.key, source.version))


def value_text(value: Column, kind: DataType) -> Column:
    """A value as auditors read it: plain decimals, yyyy-MM-dd, true or false."""
    return plain_number(value) if isinstance(kind, DoubleType | FloatType) else value.cast("string")


def value_changes(rows: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """One row for each value that differs from the one in the version before.

    Null differs from every value but null. A first version changes nothing, and neither does a
    row that was sent again. All columns of a table are compared in one pass over its versions.
    """
    fields = [field for field in rows.schema if field.name not in (*key, version)]
    before = F.lag(F.struct(*(field.name for field in fields))).over(Window.partitionBy(*key).orderBy(version))
    pairs = [(field, F.col("_before")[field.name], F.col(field.name)) for field in fields]
    changes = F.array(*(
        F.when(~old.eqNullSafe(new), F.struct(
            F.lit(field.name).alias("column_name"), value_text(old, field.dataType).alias("old_value"), value_text(new, field.dataType).alias("new_value")))
        for field, old, new in pairs))
    return rows.withColumn("_before", before).where("_before is not null").select(
        F.concat_ws("|", *key).alias("record_key"), F.col(version).alias("changed_at"), F.explode(F.array_compact(changes)).alias("change"),
    ).select("record_key", "change.column_name", "changed_at", "change.old_value", "change.new_value")


def change_audit_trail(tables: Mapping[str, DataFrame], sources: Mapping[str, CurrentTable] = AUDITED_TABLES) -> DataFrame:
    """The changed values of all ``sources``, each with the name of its table."""
    trails = (
        value_changes(tables[name], source.key, source.version).select(F.lit(name).alias("table_name"), "*")
        for name, source in sources.items())
    return reduce(DataFrame.unionByName, trails)
