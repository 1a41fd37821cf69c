"""Features and models for aftersales service: demand features, encodings, splits,
random-forest regression of the order total, scoring, drift and dealer segmentation.

Everything runs on Spark: features are DataFrame expressions and windows, models are
MLlib estimators fitted on the distributed training rows (no rows are pulled to one
machine), and metrics are single aggregations over the predictions.
"""

from __future__ import annotations

import datetime as _dt
import math
from dataclasses import dataclass
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, QuantileDiscretizer, StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from autoledger.functions.exprs import clean_service, margin_pct, uniform, valid_sale
from autoledger.operators.relational import computed_once, lookup_join
from autoledger.sources.sinks import state_root

# --------------------------------------------------------------------------- demand features

SERVICE_DEMAND_FEATURES_SQL = """
WITH d AS (SELECT dealer_id, order_date, COUNT(*) AS n_orders FROM service_orders GROUP BY 1, 2),
w AS (
  SELECT dealer_id, order_date, n_orders, CAST(dayofweek(order_date) + 1 AS INTEGER) AS dow,
         LAG(n_orders, 7) OVER (PARTITION BY dealer_id ORDER BY order_date) AS lag_7d,
         AVG(n_orders) OVER (PARTITION BY dealer_id ORDER BY order_date
                             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean_7d
  FROM d)
SELECT * FROM w WHERE lag_7d IS NOT NULL
"""


def daily_service_orders(service: DataFrame) -> DataFrame:
    """Service rows per (dealer_id, order_date); a NULL dealer is its own series."""
    return service.groupBy("dealer_id", "order_date").agg(F.count(F.lit(1)).alias("n_orders"))


def demand_features(service: DataFrame, lag: int = 7, window: int = 7, include_current: bool = True,
                    calendar: bool = False) -> DataFrame:
    """Daily order counts per dealer with weekday, a lag and a rolling mean.

    By default the lag and the mean count rows of the series, so a day without orders
    shifts them; ``calendar`` uses day-number ranges instead. ``include_current`` false
    keeps the current day out of the mean, for forecasting. Windows are computed on the
    whole series and rows without a lag are dropped afterwards.
    """
    daily = daily_service_orders(service)
    if calendar:
        daily = daily.withColumn("_d", F.unix_date("order_date"))
        w = Window.partitionBy("dealer_id").orderBy("_d")
        lag_col = F.sum("n_orders").over(w.rangeBetween(-lag, -lag))
        hi = 0 if include_current else -1
        mean_col = F.avg("n_orders").over(w.rangeBetween(-(window - 1) + hi, hi))
    else:
        w = Window.partitionBy("dealer_id").orderBy("order_date")
        lag_col = F.lag("n_orders", lag).over(w)
        hi = 0 if include_current else -1
        mean_col = F.avg("n_orders").over(w.rowsBetween(-(window - 1) + hi, hi))
    return daily.select(
        "dealer_id", "order_date", "n_orders",
        F.dayofweek("order_date").alias("dow"),
        lag_col.cast("bigint").alias("lag_7d"),
        mean_col.alias("rolling_mean_7d"),
    ).where(F.col("lag_7d").isNotNull())


# --------------------------------------------------------------------------- one-hot

# Most categories a one-hot encoded column may have.
MAX_LEVELS = 10_000


def category_levels(df: DataFrame, col: str, max_levels: int = MAX_LEVELS) -> list[str]:
    """Distinct non-NULL values of a low-cardinality column, by code point.

    Only the distinct values reach the driver (as when fitting a string indexer), and at
    most ``max_levels`` of them: a column with more is not categorical and is rejected.
    """
    levels = df.select(col).where(F.col(col).isNotNull()).distinct().limit(max_levels + 1).collect()
    if len(levels) > max_levels:
        raise ValueError(f"{col} has more than {max_levels} distinct values; not a categorical column")
    return sorted(r[0] for r in levels)


def one_hot(col: str, levels: Sequence[str], drop_first: bool = True) -> Column:
    """Indicator array of ``col`` over ``levels``, dropping the first as the reference level."""
    kept = list(levels[1:] if drop_first else levels)
    return F.array(*[F.coalesce((F.col(col) == F.lit(v)).cast("int"), F.lit(0)) for v in kept]) \
        if kept else F.array().cast("array<int>")


ONE_HOT_SERVICE_TYPES_SQL = """
SELECT s.service_order_id,
       CAST(list_transform(
         (SELECT list(service_type ORDER BY service_type)
          FROM (SELECT DISTINCT service_type FROM service_orders WHERE service_type IS NOT NULL))[2:],
         lambda x: CASE WHEN s.service_type = x THEN 1 ELSE 0 END) AS INTEGER[]) AS indicators
FROM service_orders s
"""


def one_hot_service_types(service: DataFrame) -> DataFrame:
    """Per service row, indicators of its service type without the alphabetically first type."""
    levels = category_levels(service, "service_type")
    return service.select("service_order_id", one_hot("service_type", levels).alias("indicators"))


# --------------------------------------------------------------------------- split

def split_column(df: DataFrame, seed: int, test_fraction: float = 0.2, cols: Sequence[str] | None = None) -> Column:
    """'test' with probability ``test_fraction`` by a draw hashed from the seed and the row."""
    draw = uniform(f"split:{seed}", *[F.col(c) for c in (cols or df.columns)])
    return F.when(draw < test_fraction, F.lit("test")).otherwise(F.lit("train"))


def train_test_split(service: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Seeded 80/20 assignment of every service row, independent of partitioning."""
    return service.select("service_order_id", "updated_at",
                          split_column(service, seed, test_fraction).alias("split"))


# --------------------------------------------------------------------------- metrics

def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, RMSE and R2 (label first) of predictions, in a single aggregation pass.

    The total sum of squares is the label's variance times n, which is exactly 0 for a
    constant label; R2 is then NULL.
    """
    y = F.col(label).cast("double")
    resid = y - F.col(prediction)
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(resid * resid).alias("ss_res"),
        F.var_pop(y).alias("variance"),
    )
    ss_tot = F.col("variance") * F.col("n")
    return agg.select(
        "n",
        F.sqrt(F.try_divide(F.col("ss_res"), F.col("n").cast("double"))).alias("rmse"),
        F.when(ss_tot == 0, F.lit(None).cast("double"))
        .otherwise(F.lit(1.0) - F.try_divide(F.col("ss_res"), ss_tot)).alias("r2"),
    )


REGRESSION_METRICS_BASELINE_SQL = """
WITH r AS (SELECT service_type, total_usd FROM service_orders WHERE total_usd IS NOT NULL),
m AS (SELECT service_type, AVG(total_usd) AS pred FROM r GROUP BY service_type),
p AS (SELECT r.total_usd AS y, m.pred FROM r JOIN m ON r.service_type IS NOT DISTINCT FROM m.service_type),
g AS (SELECT AVG(y) AS ybar FROM p)
SELECT COUNT(*) AS n, SQRT(AVG((y - pred) * (y - pred))) AS rmse,
       CASE WHEN SUM((y - ybar) * (y - ybar)) = 0 THEN NULL
            ELSE 1 - SUM((y - pred) * (y - pred)) / SUM((y - ybar) * (y - ybar)) END AS r2
FROM p, g
"""


def regression_metrics_baseline(service: DataFrame) -> DataFrame:
    """RMSE and R2 of predicting each order's total by its service type's mean total.

    The per-type means form a table of a handful of rows, joined back by broadcast, so the
    rows are never partitioned by the few service types.
    """
    rows = service.where(F.col("total_usd").isNotNull()).select("service_type", "total_usd")
    means = computed_once(rows.groupBy("service_type").agg(F.avg("total_usd").alias("prediction")))
    scored = lookup_join(rows, means, rows["service_type"].eqNullSafe(means["service_type"]), "inner")
    return regression_metrics(scored.select(F.col("total_usd").alias("label"), "prediction"))


# --------------------------------------------------------------------------- forest

def clean_orders(service: DataFrame) -> DataFrame:
    """Orders fit for modelling: score 1..5, total = parts + labor at 2 places, known dealer."""
    return service.where(clean_service() & F.col("dealer_id").isNotNull())


def total_features(service: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Feature columns for the total model: type indicators, hours, parts, dealer, weekday."""
    kept = list(levels[1:])
    return service.withColumns({
        **{f"type_{i}": F.coalesce((F.col("service_type") == F.lit(v)).cast("double"), F.lit(0.0))
           for i, v in enumerate(kept)},
        "dealer_num": F.col("dealer_id").cast("double"),
        "dow": F.dayofweek("order_date").cast("double"),
    })


def total_feature_names(levels: Sequence[str]) -> list[str]:
    return [f"type_{i}" for i in range(len(levels) - 1)] + ["labor_hours", "parts_cost_usd", "dealer_num", "dow"]


def spread(df: DataFrame) -> DataFrame:
    """At least one partition per task slot, so training uses every core.

    Small inputs (one file, one partition) would otherwise train on a single core; large
    inputs already have more partitions than slots and are left as they are.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


# Most rows that a forest is trained on one by one; of more, those in the same bins are combined.
FOREST_ROWS = 1_000_000


def combined_rows(train: DataFrame, features: Sequence[str], label: str,
                  max_bins: int = 32) -> tuple[PipelineModel, list[str], DataFrame]:
    """Training rows with those in the same bins of all features combined.

    A forest sees a feature only as one of ``max_bins`` bins, and a split depends on the number
    of rows on each side and their mean labels. So a combined row has the mean label and, as
    ``weight``, the number of its rows. Where few combinations of bins exist, each is dealt into
    blocks, about ``FOREST_ROWS`` in all, so that every tree still draws from many rows. The
    number of combined rows is bounded by the bins, however many rows there are.

    Returns the binning, the names of the binned features, and the combined rows.
    """
    values = train.agg(*[F.approx_count_distinct(c).alias(c) for c in features]).first()
    many = [c for c in features if values[c] > max_bins]
    binning = Pipeline(stages=[QuantileDiscretizer(inputCols=many, outputCols=[f"{c}_bin" for c in many],
                                                   numBuckets=max_bins, handleInvalid="keep")] if many else []).fit(train)
    binned = [f"{c}_bin" if c in many else c for c in features]
    blocks = max(1, FOREST_ROWS // math.prod(max(1, min(values[c], max_bins)) for c in features))
    block = F.pmod(F.xxhash64(*features, label), F.lit(blocks)).alias("_block")
    rows = binning.transform(train).groupBy(*binned, block).agg(
        F.avg(label).alias(label), F.count(F.lit(1)).cast("double").alias("weight"))
    keys = [*binned, "_block"]
    slots = train.sparkSession.sparkContext.defaultParallelism
    # Trees draw rows by their place, so that is made repeatable.
    return binning, binned, rows.repartition(slots, *keys).sortWithinPartitions(*keys)


def fit_forest(train: DataFrame, features: Sequence[str], label: str, trees: int, depth: int, seed: int,
               max_bins: int = 32) -> PipelineModel:
    """Random-forest regression on ``features``; every feature is tried at every split.

    Training keeps a few numbers for each row and tree, so more than ``FOREST_ROWS`` rows are
    combined first (see ``combined_rows``). Node ids are cached between levels and each pass may
    split up to 1 GiB of node statistics, which cuts the number of passes over the data for deep
    trees. The node-id cache is checkpointed to the session's checkpoint folder every 10 levels,
    so a lost executor does not replay the whole training lineage.
    """
    state_root(train.sparkSession)
    forest = RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth,
                                   seed=seed, featureSubsetStrategy="all", maxBins=max_bins,
                                   maxMemoryInMB=1024, cacheNodeIds=True)
    before = []
    if train.count() > FOREST_ROWS:
        binning, features, train = combined_rows(train, features, label, max_bins)
        before, forest = [binning], forest.setWeightCol("weight")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    return PipelineModel([*before, *Pipeline(stages=[assembler, forest]).fit(train).stages])


def held_out_metrics(model: PipelineModel, test: DataFrame, label: str) -> Row:
    """n, RMSE and R2 of a forest of ``fit_forest`` on test rows.

    Rows that are alike in all that the trees see have one prediction, so it is made once for
    them. Their squared errors are those of their mean label and its variance.
    """
    *binning, assembler, forest = model.stages
    alike = PipelineModel(binning).transform(test).groupBy(*assembler.getInputCols()).agg(
        F.count(label).alias("n"), F.avg(label).alias("mean"), F.var_pop(label).alias("variance"))
    error = F.col("mean") - F.col("prediction")
    scored = PipelineModel([assembler, forest]).transform(alike)
    ss_res = scored.agg(F.sum(F.col("n") * (F.pow(error, F.lit(2.0)) + F.col("variance"))).alias("ss_res"))
    n = F.col("n").cast("double")
    return test.agg(F.count(F.lit(1)).alias("n"), F.var_pop(label).alias("variance")).crossJoin(ss_res).select(
        "n", F.sqrt(F.try_divide("ss_res", n)).alias("rmse"),
        F.when(F.col("variance") != 0, 1 - F.try_divide("ss_res", F.col("variance") * n)).alias("r2")).first()


def prepared_total_rows(service: DataFrame, split_seed: int, test_fraction: float = 0.2) -> tuple[DataFrame, list[str]]:
    """Clean rows with features and a seeded split column, persisted for repeated passes."""
    clean = clean_orders(service)
    levels = category_levels(clean, "service_type")
    rows = total_features(clean, levels).withColumn("split", split_column(clean, split_seed, test_fraction,
                                                                          cols=clean.columns))
    rows = spread(rows).persist(StorageLevel.MEMORY_AND_DISK)
    return rows, total_feature_names(levels)


def service_total_regression(service: DataFrame, trees: int = 80, depth: int = 10, seed: int = 42,
                             split_seed: int = 42) -> DataFrame:
    """Train the total model on the train split and report held-out RMSE and R2."""
    rows, features = prepared_total_rows(service, split_seed)
    model = fit_forest(rows.where(F.col("split") == "train"), features, "total_usd", trees, depth, seed)
    metrics = held_out_metrics(model, rows.where(F.col("split") == "test"), "total_usd")
    counts = rows.groupBy().agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                F.count_if(F.col("split") == "test").alias("n_test")).first()
    rows.unpersist()
    spark = service.sparkSession
    return spark.createDataFrame(
        [(counts["n_train"], counts["n_test"], metrics["rmse"], metrics["r2"])],
        "n_train bigint, n_test bigint, rmse double, r2 double",
    )


# Forest sizes compared by ``service_model_comparison``: (name, trees, depth).
MODEL_VARIANTS = (("small", 50, 6), ("large", 150, 10))


def service_model_comparison(service: DataFrame, variants: Sequence[tuple[str, int, int]] = MODEL_VARIANTS,
                             split_seed: int = 1, seed: int = 1, threshold: float = 0.7) -> DataFrame:
    """Fit each forest variant on hours and parts cost over one shared split; report R2."""
    clean = clean_orders(service)
    rows = spread(clean.withColumn("split", split_column(clean, split_seed, 0.2, cols=clean.columns))).persist(
        StorageLevel.MEMORY_AND_DISK)
    features = ["labor_hours", "parts_cost_usd"]
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    out = []
    for name, trees, depth in variants:
        model = fit_forest(train, features, "total_usd", trees, depth, seed)
        r2 = held_out_metrics(model, test, "total_usd")["r2"]
        out.append((name, trees, depth, r2, r2 is not None and r2 >= threshold))
    rows.unpersist()
    return service.sparkSession.createDataFrame(
        out, "variant string, trees int, depth int, r2 double, passed boolean")


@dataclass
class ScoredBatch:
    """Predictions of one scoring run, the held-out R2, and the cached rows behind them."""

    predictions: DataFrame
    r2: float | None
    cached: DataFrame

    def release(self) -> None:
        """Drop the cached training and scoring rows once the predictions are written."""
        self.cached.unpersist()


def batch_score(service: DataFrame, model_version: str = "service-total-rf-v1",
                as_of: _dt.date | str | None = None, trees: int = 80, depth: int = 10, seed: int = 42,
                split_seed: int = 42) -> ScoredBatch:
    """Train the total model, score every clean order and return the predictions with the test R2."""
    rows, features = prepared_total_rows(service, split_seed)
    model = fit_forest(rows.where(F.col("split") == "train"), features, "total_usd", trees, depth, seed)
    scored = model.transform(rows)
    r2 = held_out_metrics(model, rows.where(F.col("split") == "test"), "total_usd")["r2"]
    batch_date = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    out = scored.select(
        "service_order_id", "updated_at", "total_usd", F.col("prediction").alias("predicted_total_usd"),
        F.lit(model_version).alias("model_version"), F.current_timestamp().alias("_scored_at"),
        batch_date.alias("_batch_date"),
    )
    return ScoredBatch(out, r2, rows)


# --------------------------------------------------------------------------- drift

# Default bin edges of the drift features.
DRIFT_EDGES = {
    "labor_hours": [0.5, 1.5, 2.5, 3.5, 4.5, 5.5, 6.5, 7.5, 8.5],
    "parts_cost_usd": [0.0, 100.0, 200.0, 300.0, 400.0, 500.0, 600.0, 700.0, 800.0, 900.0],
}
DRIFT_BASELINE = ("2024-01-01", "2024-12-31")
DRIFT_CURRENT = ("2025-01-01", "2025-12-31")
PSI_FLOOR = 0.0001


def bin_index(c: Column, edges: Sequence[float]) -> Column:
    """Bin of a value over ascending edges; below the first edge is bin 0, at or above the last is the last."""
    k = len(edges) - 1
    above = sum((c >= F.lit(float(e))).cast("int") for e in edges)
    return F.least(F.greatest(above - 1, F.lit(0)), F.lit(k - 1))


def feature_drift_psi(service: DataFrame, baseline: tuple[str, str] = DRIFT_BASELINE,
                      current: tuple[str, str] = DRIFT_CURRENT,
                      edges: Mapping[str, Sequence[float]] | None = None) -> DataFrame:
    """Population stability index per feature between a baseline and a current period.

    One pass bins every feature of every row of both periods and counts (feature, period,
    bin); the PSI is then computed over those few counts.
    """
    edges = dict(edges or DRIFT_EDGES)
    spark = service.sparkSession
    period = (F.when(F.col("order_date").between(F.lit(baseline[0]).cast("date"), F.lit(baseline[1]).cast("date")),
                     F.lit("b"))
              .when(F.col("order_date").between(F.lit(current[0]).cast("date"), F.lit(current[1]).cast("date")),
                    F.lit("c")))
    long = service.select(period.alias("period"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.when(F.col(f).isNotNull(), bin_index(F.col(f), e)).alias("bin"))
        for f, e in edges.items()
    ])).alias("x")).where(F.col("period").isNotNull() & F.col("x.bin").isNotNull())
    counts = long.groupBy("x.feature", "x.bin").agg(
        F.count_if(F.col("period") == "b").alias("nb"), F.count_if(F.col("period") == "c").alias("nc"))
    grid = spark.createDataFrame([(f, i) for f, e in edges.items() for i in range(len(e) - 1)],
                                 "feature string, bin int")
    full = grid.join(counts, ["feature", "bin"], "left").fillna(0, ["nb", "nc"])
    totals = Window.partitionBy("feature")
    p = F.try_divide(F.col("nb").cast("double"), F.sum("nb").over(totals))
    q = F.try_divide(F.col("nc").cast("double"), F.sum("nc").over(totals))
    shares = full.select("feature", "nb", "nc",
                         F.when(F.col("nb") == 0, F.lit(PSI_FLOOR)).otherwise(p).alias("p"),
                         F.when(F.col("nc") == 0, F.lit(PSI_FLOOR)).otherwise(q).alias("q"))
    return shares.groupBy("feature").agg(
        F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"),
        F.sum("nb").cast("bigint").alias("n_baseline"),
        F.sum("nc").cast("bigint").alias("n_current"),
    )


def feature_drift_psi_sql(baseline: tuple[str, str] = DRIFT_BASELINE, current: tuple[str, str] = DRIFT_CURRENT,
                          edges: Mapping[str, Sequence[float]] | None = None) -> str:
    """Reference SQL of ``feature_drift_psi`` for the given parameters."""
    edges = dict(edges or DRIFT_EDGES)
    parts = []
    for f, e in edges.items():
        k = len(e) - 1
        above = " + ".join(f"CASE WHEN {f} >= {float(x)} THEN 1 ELSE 0 END" for x in e)
        parts.append(f"""
SELECT '{f}' AS feature, period, LEAST(GREATEST(({above}) - 1, 0), {k - 1}) AS bin
FROM p WHERE {f} IS NOT NULL""")
        parts.append(f"SELECT '{f}' AS feature, NULL AS period, range AS bin FROM range({k})")
    union = "\nUNION ALL ".join(parts)
    return f"""
WITH p AS (
  SELECT *, CASE WHEN order_date BETWEEN DATE '{baseline[0]}' AND DATE '{baseline[1]}' THEN 'b'
                 WHEN order_date BETWEEN DATE '{current[0]}' AND DATE '{current[1]}' THEN 'c' END AS period
  FROM service_orders),
x AS ({union}),
c AS (SELECT feature, bin, COUNT(*) FILTER (WHERE period = 'b') AS nb, COUNT(*) FILTER (WHERE period = 'c') AS nc
      FROM x GROUP BY feature, bin),
s AS (SELECT feature, nb, nc,
             CASE WHEN nb = 0 THEN {PSI_FLOOR} ELSE nb * 1.0 / SUM(nb) OVER (PARTITION BY feature) END AS p,
             CASE WHEN nc = 0 THEN {PSI_FLOOR} ELSE nc * 1.0 / SUM(nc) OVER (PARTITION BY feature) END AS q
      FROM c)
SELECT feature, SUM((q - p) * LN(q / p)) AS psi, CAST(SUM(nb) AS BIGINT) AS n_baseline,
       CAST(SUM(nc) AS BIGINT) AS n_current
FROM s GROUP BY feature
"""


FEATURE_DRIFT_PSI_SQL = feature_drift_psi_sql()


# --------------------------------------------------------------------------- forecast

def service_demand_forecast(service: DataFrame, holdout_fraction: float = 0.2, seed: int = 42,
                            trees: int = 40, depth: int = 6, horizon: int = 7) -> DataFrame:
    """Forecast each dealer's daily orders from lagged and rolling demand features.

    The ``horizon`` days after the last order date of all dealers are forecast (``split`` is
    forecast, ``n_orders`` is NULL). Features are the weekday and what the dealer's series
    held ``horizon`` rows before and earlier, so they are known for every one of these days.
    Past days are scored too: the last ``holdout_fraction`` of the calendar is held out
    (holdout), and the model is trained on earlier days (train). Dealers with fewer than
    ``horizon`` days of orders are forecast for the days that have all features. Rows without
    a dealer or a date are left out.
    """
    known = daily_service_orders(service.where(F.col("dealer_id").isNotNull() & F.col("order_date").isNotNull()))
    last = known.agg(F.max("order_date")).first()[0]
    coming = known.select("dealer_id").distinct().select(
        "dealer_id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_ahead")
    ).select("dealer_id", F.date_add(F.lit(last).cast("date"), F.col("_ahead")).alias("order_date"), F.lit(None).cast("long").alias("n_orders"))
    w = Window.partitionBy("dealer_id").orderBy("order_date")
    feats = known.unionByName(coming).select(
        "dealer_id", "order_date", "n_orders",
        F.dayofweek("order_date").cast("double").alias("dow"),
        F.lag("n_orders", horizon).over(w).cast("double").alias("lag"),
        F.avg("n_orders").over(w.rowsBetween(-horizon - 6, -horizon)).alias("mean_7d"),
    ).where(F.col("lag").isNotNull())
    bounds = feats.where(F.col("n_orders").isNotNull()).agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).first()
    if bounds["lo"] is None:
        return feats.select("dealer_id", "order_date", "n_orders", F.lit(None).cast("double").alias("predicted_orders"),
                            F.lit(None).cast("string").alias("split"))
    span = (bounds["hi"] - bounds["lo"]).days
    cutoff = bounds["lo"] + _dt.timedelta(days=int(math.floor(span * (1 - holdout_fraction))))
    feats = feats.withColumn("split", F.when(F.col("n_orders").isNull(), F.lit("forecast"))
                             .when(F.col("order_date") > F.lit(cutoff), F.lit("holdout"))
                             .otherwise(F.lit("train"))).persist(StorageLevel.MEMORY_AND_DISK)
    features = ["dow", "lag", "mean_7d"]
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="n_orders", maxIter=trees, maxDepth=depth, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(feats.where(F.col("split") == "train")
                                                  .withColumn("n_orders", F.col("n_orders").cast("double")))
    out = model.transform(feats).select("dealer_id", "order_date", "n_orders",
                                        F.col("prediction").alias("predicted_orders"), "split")
    return out


# --------------------------------------------------------------------------- segmentation

SEGMENT_FEATURES = ("revenue_usd", "gross_margin_pct", "n_service_orders", "csi_avg")


def dealer_profile(sales: DataFrame, service: DataFrame, dealers: DataFrame) -> DataFrame:
    """Per dealer: valid revenue, margin, service order count and mean in-range score."""
    d = dealers.select("dealer_id").distinct()
    s = sales.where(valid_sale()).groupBy("dealer_id").agg(
        F.sum("sale_price_usd").alias("revenue_usd"), F.sum("vehicle_cost_usd").alias("_cost"))
    v = service.groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("n_service_orders"),
        F.avg(F.when(F.col("csi_score").between(1, 5), F.col("csi_score"))).alias("csi_avg"))
    return d.join(s, "dealer_id", "left").join(v, "dealer_id", "left").select(
        "dealer_id",
        F.coalesce("revenue_usd", F.lit(0.0)).alias("revenue_usd"),
        margin_pct("revenue_usd", "_cost").alias("gross_margin_pct"),
        F.coalesce("n_service_orders", F.lit(0)).cast("double").alias("n_service_orders"),
        F.col("csi_avg").cast("double").alias("csi_avg"),
    )


def dealer_segmentation(sales: DataFrame, service: DataFrame, dealers: DataFrame, k: int = 4,
                        seed: int = 42, max_iter: int = 50) -> DataFrame:
    """Group dealers into ``k`` segments with k-means on standardized dealer features.

    Missing margins and scores (dealers without sales or scores) are imputed with the
    feature mean before standardizing.
    """
    profile = dealer_profile(sales, service, dealers)
    imputed = [f"{c}_i" for c in SEGMENT_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=list(SEGMENT_FEATURES), outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=max_iter),
    ])
    model = pipeline.fit(profile)
    return model.transform(profile).select("dealer_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)
