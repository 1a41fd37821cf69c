"""Mixing a corpus to target weights by iterative proportional fitting.

The tokens of each combination of source, language and topic are scaled in turn until the
totals of each of these meet their targets. The factors are the probabilities that documents
are drawn with, so none goes above 1: what a combination can't give, others of the same value do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm.common import staged

#: Stands for null, and for all values that given targets don't name.
REST = "(rest)"
ROUNDS = 40
#: Rounds after which targets that no draw meets together give way.
FIRM_ROUNDS = 8

Targets = dict[str, dict[str, float]]


def with_goals(totals: DataFrame, kept: float, goal: str) -> DataFrame:
    """``totals`` with the tokens to draw of each value: ``kept`` dealt by _weight, at most its _own."""
    level = 0.0
    while True:
        whole = F.col("_weight") * F.lit(level) >= F.col("_own")
        sums = totals.agg(F.sum(F.when(whole, F.col("_own"))).alias("own"), F.sum(F.when(~whole, F.col("_weight"))).alias("weight")).first()
        higher = (kept - (sums.own or 0.0)) / sums.weight if sums.weight else level
        if higher <= level * (1 + 1e-9):
            return totals.withColumn(goal, F.least("_own", F.col("_weight") * F.lit(level)))
        level = higher


def rake(cells: DataFrame, goals: dict[str, str]) -> DataFrame:
    """``cells`` with each _chance scaled until the values of all columns have their goals drawn.

    ``goals`` names the column with the goal for each column of values. Goals that can't all be
    met move towards what is drawn.
    """
    for turn in range(ROUNDS):
        change = F.lit(0.0)
        for column, goal in goals.items():
            drawn = cells.groupBy(column).agg(
                F.max(goal).alias("_goal"), F.sum(F.col("_tokens") * F.col("_chance")).alias("_now"),
                F.sum(F.when(F.col("_chance") >= 1, F.col("_tokens")).otherwise(0.0)).alias("_whole"),
            )
            if turn >= FIRM_ROUNDS:
                drawn = drawn.withColumn("_goal", (F.col("_goal") + F.col("_now")) / 2)
            # Only cells that aren't drawn whole can give more.
            scale = (
                F.when(F.col("_now") <= 0, 1.0).when(F.col("_goal") <= F.col("_now"), F.col("_goal") / F.col("_now"))
                .when(F.col("_now") - F.col("_whole") > F.col("_now") * 1e-9, (F.col("_goal") - F.col("_whole")) / (F.col("_now") - F.col("_whole")))
                .otherwise(1.0)
            )
            scales = drawn.select(column, F.col("_goal").alias(goal), scale.alias("_scale"))
            cells = staged(cells.drop(goal).join(scales, column).withColumns({
                "_chance": F.least(F.lit(1.0), F.col("_chance") * F.col("_scale")),
                "_change": F.greatest(change, F.abs(F.col("_scale") - 1)),
            }).drop("_scale"), "mix-round")
            change = F.col("_change")
        if (cells.agg(F.max("_change")).first()[0] or 0.0) < 1e-4:
            break
    return cells


def chances(counted: DataFrame, columns: list[str], keep: float, exponent: float, targets: Targets) -> DataFrame:
    """The drawing probability of each combination of values: ``columns`` and _chance."""
    total = counted.agg(F.sum("_tokens")).first()[0]
    if not total:
        return counted.select(*columns, F.lit(1.0).alias("_chance"))
    cells, given = counted, {}
    for column, shares in targets.items():
        wanted = [(value, float(share)) for value, share in shares.items() if share > 0]
        given[column] = counted.sparkSession.createDataFrame(wanted, f"{column} string, _weight double")
        cells = cells.join(given[column], column, "left_semi")
    kept = min(keep * total, cells.agg(F.sum("_tokens")).first()[0] or 0.0)
    goals = {column: f"_goal{column}" for column in columns}
    aimed = cells.withColumn("_chance", F.lit(float(keep)))
    for column, goal in goals.items():
        totals = cells.groupBy(column).agg(F.sum("_tokens").alias("_own"))
        totals = totals.join(given[column], column) if column in given else totals.withColumn("_weight", F.pow("_own", F.lit(exponent)))
        aimed = aimed.join(with_goals(staged(totals, "mix-totals"), kept, goal).select(column, goal), column)
    return rake(staged(aimed, "mix-goals"), goals).select(*columns, "_chance")


def mix(docs: DataFrame, columns: list[str], tokens: F.Column, keep: float, exponent: float = 0.7, targets: Targets | None = None, seed: int = 1) -> DataFrame:
    """All columns of ``docs``, with probability and selected in place of columns of those names.

    A share ``keep`` of all tokens is drawn. In it, the values of ``columns`` have the shares that
    ``targets`` give or, where a column has none, shares in proportion to a power of their totals:
    an exponent below 1 evens them out. A value with fewer tokens than that is drawn whole, and the
    others of its column share the difference; so the less is kept, the nearer the draw comes to
    the shares. Null is a value of its own; with given targets it counts as the rest, as do all
    values without a target. Draws depend on ``seed`` and doc_id alone, so rows that repeat an id
    are drawn together. Rows without tokens are drawn like the others of their cell. An empty
    table stays empty.
    """
    names = {column: f"_cell_{n}" for n, column in enumerate(columns)}
    given = {names[column]: shares for column, shares in (targets or {}).items() if shares and column in names}
    values = {name: F.coalesce(F.col(column).cast("string"), F.lit(REST)) for column, name in names.items()}
    values |= {name: F.when(values[name].isin(*shares), values[name]).otherwise(REST) for name, shares in given.items()}
    counted = staged(docs.groupBy(*(v.alias(n) for n, v in values.items())).agg(F.sum(F.coalesce(tokens, F.lit(0)).cast("double")).alias("_tokens")), "mix-cells")
    table = chances(counted, list(values), keep, exponent, given)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (
        docs.drop("probability", "selected").withColumns(values).join(table, list(values), "left")
        .withColumn("probability", F.coalesce("_chance", F.lit(0.0)))
        .withColumn("selected", draw < F.col("probability")).drop("_chance", *values)
    )
