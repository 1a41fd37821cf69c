"""Relational building blocks used across the jobs.

Design rules that hold for every operator here:

* One row per key is taken with a grouped ``max_by``/``min_by`` rather than a window, so
  Spark aggregates partially on the map side and a hot key (one dealer or one customer
  holding a large share of the rows) is combined before the shuffle instead of landing
  whole in one sorting task.
* A lookup table is broadcast only after its row count has been checked against a limit;
  above the limit the join falls back to a shuffle join planned by Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autoledger.sources.sinks import state_root

# Largest lookup table, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def pick_by_key(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str],
                latest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (``latest``) or smallest ``order``.

    ``order`` may name several columns, compared left to right. Rows that tie on the key
    and the order must be identical for the choice to be unique.
    """
    keys, order = _cols(keys), _cols(order)
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    chooser = F.max_by if latest else F.min_by
    picked = df.groupBy(*keys).agg(chooser(F.struct(*[F.col(c) for c in rest]), ordering).alias("_row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def latest_by(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """One row per key, the latest version by ``order``."""
    return pick_by_key(df, keys, order, latest=True)


def earliest_by(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """One row per key, the earliest version by ``order``."""
    return pick_by_key(df, keys, order, latest=False)


def one_per_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """One row per key of a table whose rows equal in the key are exact copies."""
    return df.dropDuplicates(_cols(keys))


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and written to the checkpoint folder, for a result that several steps read."""
    state_root(df.sparkSession)
    return df.checkpoint()


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(fact: DataFrame, lookup: DataFrame, on: str | Sequence[str] | Column,
                how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a large table to a lookup table, broadcasting the lookup when its size is proven small."""
    side = F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup
    return fact.join(side, on, how)


def top_k_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k without ties."""
    w = Window.partitionBy(*_cols(group)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def share_of_partition(value: str | Column, partition: str | Sequence[str]) -> Column:
    """A row's value as a percent of its partition's total, unrounded."""
    v = F.col(value) if isinstance(value, str) else value
    return F.try_divide(v * F.lit(100.0), F.sum(v).over(Window.partitionBy(*_cols(partition))))


def anti_join_missing(child: DataFrame, parent_keys: DataFrame, key: str,
                      include_null: bool) -> DataFrame:
    """Child rows whose ``key`` matches no parent key; NULL child keys only when asked.

    NULL parent keys match nothing and therefore hide nothing.
    """
    parents = parent_keys.select(key).where(F.col(key).isNotNull()).distinct()
    missing = lookup_join(child, parents, key, "left_anti")
    return missing if include_null else missing.where(F.col(key).isNotNull())
