"""Publishing tables into layered namespaces, and exporting reports.

Tables live in one database per layer (``<prefix>_raw``, ``_bronze``, ``_silver``,
``_gold``) of the session's catalog. A publish never deletes earlier files: every write
goes to a new version folder under the session's warehouse, and the catalog entry is
then pointed at it. Readers therefore see either the old or the new version, a failed
write leaves the previous table in place, and a rerun simply publishes another version.
Old version folders can be removed by the owner of the warehouse when no reader needs them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("raw", "bronze", "silver", "gold")
DEFAULT_PREFIX = "autoledger"
#: Table property that names the data a table was built from.
SOURCE_PROPERTY = "autoledger.source"


def run_id() -> str:
    """A sortable, unique id for one run: UTC time then a random suffix."""
    return _dt.datetime.now(_dt.UTC).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def storage_root(spark: SparkSession) -> str:
    """The session's warehouse folder, shared by every executor on a cluster."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def state_root(spark: SparkSession) -> str:
    """Folder for checkpoints, streaming state and merge staging.

    It is the session's checkpoint folder; when the session names none, a folder inside
    the warehouse is set as the checkpoint folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        current = configured or f"{storage_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir() or current
    return current.rstrip("/")


def layer_db(layer: str, prefix: str = DEFAULT_PREFIX) -> str:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return f"{prefix}_{layer}"


def ensure_layers(spark: SparkSession, prefix: str = DEFAULT_PREFIX,
                  layers: Sequence[str] = LAYERS) -> list[str]:
    """Create the layer databases if absent; returns their names."""
    names = []
    for layer in layers:
        db = layer_db(layer, prefix)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` COMMENT 'autoledger {layer} layer'")
        names.append(db)
    return names


def publish_table(df: DataFrame, layer: str, name: str, comment: str | None = None,
                  prefix: str = DEFAULT_PREFIX, fmt: str = "parquet",
                  partition_by: Sequence[str] = (), source: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``<prefix>_<layer>.<name>`` and return it read back.

    The rows and the schema of the previous version are replaced. ``comment`` becomes the
    table description. ``source`` names the data that the table was built from, for
    ``published_table``.
    """
    spark = df.sparkSession
    db = ensure_layers(spark, prefix, [layer])[0]
    path = f"{storage_root(spark)}/{db}.db/{name}/v-{run_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    table = register_table(spark, f"{db}.{name}", path, fmt, comment)
    if source:
        spark.sql(f"ALTER TABLE {db}.{name} SET TBLPROPERTIES ('{SOURCE_PROPERTY}' = '{_quoted(source)}')")
    return table


def _quoted(text: str) -> str:
    """``text`` for use between single quotes in SQL."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


def published_table(spark: SparkSession, layer: str, name: str, source: str,
                    prefix: str = DEFAULT_PREFIX) -> DataFrame | None:
    """The published table ``name`` if it was built from ``source``, else None."""
    found = table_source(spark, layer, name, prefix)
    return spark.table(f"{layer_db(layer, prefix)}.{name}") if found == source else None


def table_source(spark: SparkSession, layer: str, name: str, prefix: str = DEFAULT_PREFIX) -> str | None:
    """What a published table was built from; None without the table or a record of it."""
    full_name = f"{layer_db(layer, prefix)}.{name}"
    if not spark.catalog.tableExists(full_name):
        return None
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {full_name}").collect()}.get(SOURCE_PROPERTY)


def register_table(spark: SparkSession, full_name: str, path: str, fmt: str = "parquet",
                   comment: str | None = None) -> DataFrame:
    """Point the catalog entry ``full_name`` at the data in ``path`` (an external table).

    An entry with the same columns is moved in one step, so that readers always find it; one with
    others is replaced. Files stay in both cases. An existing managed table is never dropped,
    since that would delete data this run did not write.
    """
    if spark.catalog.tableExists(full_name):
        if spark.catalog.getTable(full_name).tableType.upper() == "MANAGED":
            raise ValueError(f"{full_name} is a managed table; refusing to replace it")
        details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").collect()}
        columns = spark.read.format(fmt).load(path).schema
        if details.get("Provider") == fmt and "# Partition Information" not in details and spark.table(full_name).schema == columns:
            spark.sql(f"ALTER TABLE {full_name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(full_name)
        else:
            spark.sql(f"DROP TABLE {full_name}")
    if not spark.catalog.tableExists(full_name):
        spark.catalog.createTable(full_name, path=path, source=fmt, description=comment)
    if comment:
        comment_table(spark, full_name, comment)
    return spark.table(full_name)


def comment_table(spark: SparkSession, full_name: str, text: str) -> None:
    """Attach a description to a table."""
    spark.sql(f"COMMENT ON TABLE {full_name} IS '{_quoted(text)}'")


def write_clustered(df: DataFrame, layer: str, name: str, by: Sequence[str],
                    comment: str | None = None, prefix: str = DEFAULT_PREFIX,
                    target_rows_per_file: int = 1_000_000) -> DataFrame:
    """Publish a copy laid out by ``by``: range-partitioned, then sorted within each file.

    Each file then holds a narrow, non-overlapping range of the clustering columns, so
    Parquet min/max statistics let filtered reads skip whole files and row groups. The
    number of ranges follows the data size (``target_rows_per_file``), estimated from a
    sample-free row count of the input.
    """
    n_rows = df.count()
    n_files = max(1, -(-n_rows // target_rows_per_file))
    laid_out = df.repartitionByRange(n_files, *[F.col(c).asc_nulls_first() for c in by]) \
        .sortWithinPartitions(*by)
    return publish_table(laid_out, layer, name, comment, prefix)


def list_layer_tables(spark: SparkSession, prefix: str = DEFAULT_PREFIX,
                      layers: Sequence[str] = LAYERS) -> DataFrame:
    """Each layer's tables with their descriptions, for documentation."""
    rows = []
    for layer in layers:
        db = layer_db(layer, prefix)
        if not spark.catalog.databaseExists(db):
            continue
        for t in spark.catalog.listTables(db):
            rows.append((layer, db, t.name, t.tableType, t.description))
    return spark.createDataFrame(
        rows, "layer string, database string, table_name string, table_type string, description string"
    ).orderBy("layer", "table_name")


#: How exported CSV files write NULL.
NULL_TEXT = "\\N"


def export_report(df: DataFrame, path: str, fmt: str = "csv") -> DataFrame:
    """Export a finished report under ``path`` and return it as read back from the files.

    Each export goes to a new folder ``<path>/run-<id>`` (nothing under ``path`` is deleted);
    the newest folder replaces earlier exports for readers. CSV is UTF-8 with a header
    line, comma separators and quoted text where needed; NULL is written as \\N, so that it
    differs from an empty text.
    """
    if fmt not in ("csv", "parquet"):
        raise ValueError("fmt must be 'csv' or 'parquet'")
    target = f"{path.rstrip('/')}/run-{run_id()}"
    spark = df.sparkSession
    if fmt == "parquet":
        df.write.mode("errorifexists").parquet(target)
        return spark.read.parquet(target)
    (df.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8")
     .option("sep", ",").option("escape", '"').option("nullValue", NULL_TEXT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(target))
    return (spark.read.schema(df.schema).option("header", True).option("encoding", "UTF-8")
            .option("escape", '"').option("nullValue", NULL_TEXT).option("emptyValue", "").option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(target))
