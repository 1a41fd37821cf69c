"""Tables that are brought up to date by merging, so that a stopped run leaves them as they were.

Plain Parquet tables can't be changed in place. A merge therefore writes the new version of each
table to a folder of its own, and then one record that names the folders which are current from
now on. Until that record exists, readers see the versions before. Merges keep the latest version
of each key, so that rows may come in any order, late or repeatedly.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.operators.relational import latest_by
from autoledger.sources.sinks import run_id

log = logging.getLogger("autoledger.merge")

_RECORD = "seq long, tables string, notes string"


def read_if_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table in ``path``, or None before anything is written there."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class TableVersions:
    """Tables in one folder that change together. They have one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staged: dict[str, str] = {}

    def current(self) -> dict[str, Any]:
        """The newest record: its number, the folder of each table, and the notes of the load."""
        records = read_if_written(self.spark, f"{self.root}/_current/*", _RECORD)
        newest = records.orderBy(F.desc("seq")).first() if records is not None else None
        if newest is None:
            return {"seq": 0, "tables": {}, "notes": {}}
        return {"seq": newest["seq"], "tables": json.loads(newest["tables"]), "notes": json.loads(newest["notes"])}

    def read(self, name: str) -> DataFrame | None:
        """The current version of a table, or None before its first one."""
        path = self.current()["tables"].get(name)
        return self.spark.read.parquet(path) if path else None

    def read_all(self) -> dict[str, DataFrame]:
        """All tables as one record names them, so that they belong together."""
        return {name: self.spark.read.parquet(path) for name, path in self.current()["tables"].items()}

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the next version of a table and return it. It becomes current with ``commit``."""
        self.staged[name] = f"{self.root}/{name}/v-{run_id()}"
        rows.write.parquet(self.staged[name])
        return self.spark.read.parquet(self.staged[name])

    def commit(self, notes: dict[str, Any] | None = None) -> None:
        """Make all staged versions current at once, and add ``notes`` to those of earlier loads."""
        now = self.current()
        record = (now["seq"] + 1, json.dumps(now["tables"] | self.staged), json.dumps(now["notes"] | (notes or {})))
        self.spark.createDataFrame([record], _RECORD).coalesce(1).write.parquet(f"{self.root}/_current/{run_id()}")
        self.staged = {}


def not_merged(rows: DataFrame, current: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """Rows with a new key, or newer than the current version of theirs."""
    keys = [key] if isinstance(key, str) else list(key)
    known = current.select(*keys, F.col(order).alias("_known"))
    return rows.join(known, keys, "left").where(F.col("_known").isNull() | (F.col(order) > F.col("_known"))).select(*rows.columns)


def upsert_latest(tables: TableVersions, name: str, rows: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """Merge ``rows`` into a table that keeps the latest version of each key by ``order``, and return it.

    A run that brings nothing new writes nothing.
    """
    current = tables.read(name)
    if current is not None:
        rows = rows.select(*current.columns)
        if not_merged(rows, current, key, order).isEmpty():
            return current
        rows = current.unionByName(rows)
    merged = tables.stage(name, latest_by(rows, key, order))
    tables.commit()
    return merged


# --------------------------------------------------------------------------- current tables

class CurrentTable(NamedTuple):
    """What identifies a row of a source, what dates its versions, and the amount to total."""

    key: tuple[str, ...]
    version: str
    amount: str | None = None


CURRENT_TABLES = {
    "vehicle_sales": CurrentTable(("sale_id",), "recorded_at", "sale_price_usd"),
    "service_orders": CurrentTable(("service_order_id",), "updated_at", "total_usd"),
    "erp_customers": CurrentTable(("mandt", "kunnr"), "extracted_at"),
    "erp_doc_headers": CurrentTable(("mandt", "vbeln"), "extracted_at", "netwr"),
    "erp_doc_items": CurrentTable(("mandt", "vbeln", "posnr"), "extracted_at", "netwr"),
}

CURRENT_TABLES_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, COUNT(*) AS n_current, {f"SUM({source.amount})" if source.amount else "CAST(NULL AS DOUBLE)"} AS amount_total,
       MAX({source.version}) AS latest_version
FROM (SELECT * FROM {name} QUALIFY ROW_NUMBER() OVER (PARTITION BY {", ".join(source.key)} ORDER BY {source.version} DESC) = 1)
""" for name, source in CURRENT_TABLES.items())


def refresh_all(spark: SparkSession, refresh: Callable[[str], DataFrame]) -> DataFrame:
    """Refresh every current table and list its rows, total amount and newest version.

    ``refresh`` brings the table of a source up to date and returns it. A source that fails is
    logged and has a row without figures; its table stays as it was, and the others go on.
    """
    found = []
    for name, source in CURRENT_TABLES.items():
        try:
            amount = F.sum(source.amount) if source.amount else F.lit(None)
            totals = refresh(name).agg(F.count(F.lit(1)), amount.cast("double"), F.max(source.version)).first()
        except Exception:  # whatever is wrong with one source must not stop the others
            log.exception("the current table of %s was not refreshed", name)
            totals = (None, None, None)
        found.append((name, *totals))
    return spark.createDataFrame(found, "table_name string, n_current bigint, amount_total double, latest_version timestamp")


LATEST_SALES_SQL = """
SELECT * FROM vehicle_sales
QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1
"""

LATEST_SERVICE_ORDERS_SQL = """
SELECT * FROM service_orders
QUALIFY ROW_NUMBER() OVER (PARTITION BY service_order_id ORDER BY updated_at DESC) = 1
"""

FIRST_CAPTURED_SALES_SQL = """
SELECT * FROM vehicle_sales
QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY recorded_at ASC) = 1
"""
