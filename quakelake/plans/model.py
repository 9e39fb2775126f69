"""Forest jobs: predictions, errors, residual breakdowns and backtests.

The forest learns magnitude from position and depth on the clean catalogue
and scores the clean feed.  Exact parts (row counts, the mean predictor's
error) are plain aggregates; model-dependent parts come from one distributed
scoring pass.  A global error that every row carries is computed once as a
scalar and stamped as a literal, so no row-level data passes the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.functions.binning import bin_index, observed_edges
from quakelake.functions.parse import is_finite, normalise_code, to_number
from quakelake.operators.cleaning import constant_columns, drop_incomplete
from quakelake.operators.forest import (
    DEFAULT_SEED,
    FEATURES,
    LABEL,
    TRAINING_PARTITIONS,
    feature_importances,
    rmse,
    score,
    squared_error_mean,
    train_forest,
)
from quakelake.plans import sqlrules as R
from quakelake.plans.catalog import clean_history_frame
from quakelake.plans.dashboard import history_layer, map_layer
from quakelake.plans.feed import clean_feed, raw_feed
from quakelake.sources.workspace import fresh_dir, materialise

# The year stamped on every prediction row.
PREDICTION_YEAR = 2024
# Columns of a cleaned feed row; a NULL or NaN in any of them removes it.
CLEAN_FEED_COLUMNS = ["date", "latitude", "longitude", "depth", "magnitude"]


def fitted_forest(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, partitions: int = TRAINING_PARTITIONS
) -> PipelineModel:
    """The forest trained on the whole clean catalogue."""
    return train_forest(clean_history_frame(spark, data_dir), seed=seed, partitions=partitions)


def predictions_table(
    model: PipelineModel, feed: DataFrame, year: int = PREDICTION_YEAR
) -> DataFrame:
    """prediction_results: position, predicted magnitude, year and overall RMSE.

    Scoring is cheap and repeatable, so the feed is scored once for the RMSE
    and again for the rows that carry it, and nothing is stored in between.
    """
    scored = score(model, feed)
    error = rmse(scored)
    shaped = scored.select(
        F.col("latitude").alias("Latitude"),
        F.col("longitude").alias("Longitude"),
        F.col("prediction").alias("Prediction_Magnitude"),
    )
    return constant_columns(
        shaped, {"Year": F.lit(year).cast("int"), "RMSE": F.lit(error).cast("double")}
    )


def prediction_results(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, partitions: int = TRAINING_PARTITIONS
) -> DataFrame:
    """Train on the clean catalogue, score every clean feed row."""
    model = fitted_forest(spark, data_dir, seed, partitions)
    return predictions_table(model, clean_feed(spark, data_dir))


def prediction_layer(predictions: DataFrame) -> DataFrame:
    return map_layer(
        predictions, "prediction", "Latitude", "Longitude", "Prediction_Magnitude", PREDICTION_YEAR
    )


def prediction_map_layer(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, partitions: int = TRAINING_PARTITIONS
) -> DataFrame:
    """Map point for every prediction row."""
    return prediction_layer(prediction_results(spark, data_dir, seed, partitions))


def combined_map_layers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, partitions: int = TRAINING_PARTITIONS
) -> DataFrame:
    """History and prediction map layers stacked in one table."""
    history = history_layer(clean_history_frame(spark, data_dir))
    return history.unionByName(prediction_map_layer(spark, data_dir, seed, partitions))


def _training_stats(train: DataFrame) -> tuple[int, float | None]:
    row = train.agg(F.count(F.lit(1)), F.avg(LABEL)).first()
    return int(row[0]), row[1]


def baseline_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of always predicting the mean training magnitude on the clean feed."""
    train_rows, mean = _training_stats(clean_history_frame(spark, data_dir).select(LABEL))
    feed = clean_feed(spark, data_dir)
    err = feed.agg(
        F.count(F.lit(1)).alias("feed_rows"),
        squared_error_mean(F.lit(mean).cast("double"), F.col(LABEL)).alias("rmse"),
    )
    return err.select(
        F.lit(train_rows).cast("bigint").alias("training_rows"),
        F.lit(mean).cast("double").alias("training_mean"),
        "feed_rows",
        "rmse",
    )


def forest_vs_mean_rmse(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, partitions: int = TRAINING_PARTITIONS
) -> DataFrame:
    """The forest's error on the clean feed beside the mean predictor's."""
    train = clean_history_frame(spark, data_dir).select(*FEATURES, LABEL)
    train_rows, mean = _training_stats(train)
    model = train_forest(train, seed=seed, partitions=partitions)
    scored = score(model, clean_feed(spark, data_dir))
    return scored.agg(
        F.lit(train_rows).cast("bigint").alias("training_rows"),
        F.count(F.lit(1)).alias("feed_rows"),
        squared_error_mean(F.lit(mean).cast("double"), F.col(LABEL)).alias("mean_rmse"),
        squared_error_mean(F.col("prediction"), F.col(LABEL)).alias("forest_rmse"),
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, partitions: int = TRAINING_PARTITIONS
) -> DataFrame:
    """Normalised impurity importance of latitude, longitude and depth."""
    model = fitted_forest(spark, data_dir, seed, partitions)
    return spark.createDataFrame(
        feature_importances(model), "feature string, importance double"
    )


def residual_rows(model: PipelineModel, feed: DataFrame) -> DataFrame:
    scored = score(model, feed)
    return scored.withColumn("residual", F.col("prediction") - F.col(LABEL))


def prediction_residuals(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, partitions: int = TRAINING_PARTITIONS
) -> DataFrame:
    """Every clean feed row with its prediction and residual."""
    model = fitted_forest(spark, data_dir, seed, partitions)
    return residual_rows(model, clean_feed(spark, data_dir)).select(
        "date", "latitude", "longitude", "depth", "magnitude", "prediction", "residual"
    )


def _residual_stats() -> list:
    return [
        F.avg("residual").alias("mean_residual"),
        F.sqrt(F.avg(F.pow(F.col("residual"), F.lit(2.0)))).alias("rmse"),
    ]


def residuals_by_depth_bin(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, partitions: int = TRAINING_PARTITIONS
) -> DataFrame:
    """Model error per equal-width depth bin of the clean feed."""
    model = fitted_forest(spark, data_dir, seed, partitions)
    feed = clean_feed(spark, data_dir)
    edges = observed_edges(feed, "depth")
    return (
        residual_rows(model, feed)
        .withColumn("depth_bin", bin_index("depth", edges))
        .where(F.col("depth_bin").isNotNull())
        .groupBy("depth_bin")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("depth").alias("mean_depth"),
            F.avg(LABEL).alias("mean_magnitude"),
            *_residual_stats(),
        )
    )


def residuals_by_network(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, partitions: int = TRAINING_PARTITIONS
) -> DataFrame:
    """Model error per contributing feed network."""
    model = fitted_forest(spark, data_dir, seed, partitions)
    cleaned = drop_incomplete(_typed_with_code(raw_feed(spark, data_dir)), subset=CLEAN_FEED_COLUMNS)
    return (
        residual_rows(model, cleaned)
        .groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(LABEL).alias("mean_magnitude"),
            F.avg("prediction").alias("mean_prediction"),
            *_residual_stats(),
        )
        .select("code", "rows", "mean_magnitude", "mean_prediction", "mean_residual", "rmse")
    )


def _typed_with_code(raw: DataFrame) -> DataFrame:
    """Feed rows typed as in feed cleaning, with the network code alongside."""
    return raw.select(
        F.col("time").alias("date"),
        to_number("latitude").alias("latitude"),
        to_number("longitude").alias("longitude"),
        to_number("depth").alias("depth"),
        to_number("mag").alias("magnitude"),
        normalise_code("net").alias("code"),
    )


def training_fit_rmse(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, partitions: int = TRAINING_PARTITIONS
) -> DataFrame:
    """In-sample error of the forest beside the mean predictor's."""
    train = clean_history_frame(spark, data_dir).select(*FEATURES, LABEL)
    train_rows, mean = _training_stats(train)
    model = train_forest(train, seed=seed, partitions=partitions)
    return score(model, train).agg(
        F.count(F.lit(1)).alias("rows"),
        squared_error_mean(F.lit(mean).cast("double"), F.col(LABEL)).alias("mean_rmse"),
        squared_error_mean(F.col("prediction"), F.col(LABEL)).alias("forest_rmse"),
    )


def yearly_backtest(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, partitions: int = TRAINING_PARTITIONS, parallelism: int = 4
) -> DataFrame:
    """Walk-forward test: each year scored by a forest trained on all earlier years.

    The clean training columns are written once, each file sorted by year, so
    every year's training and test scans skip row groups outside their years.  Forests for different
    years are independent distributed jobs and are submitted a few at a time.
    """
    clean = clean_history_frame(spark, data_dir).select(*FEATURES, LABEL, "Year")
    stored = materialise(clean, "backtest_training", sort_within="Year")
    per_year = stored.groupBy("Year").agg(
        F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("s")
    )
    # Cumulative sums over the per-year rows (at most one per calendar year).
    before = Window.orderBy("Year").rowsBetween(Window.unboundedPreceding, -1)
    history = per_year.select(
        "Year",
        F.sum("n").over(before).alias("train_rows"),
        (F.sum("s").over(before) / F.sum("n").over(before)).alias("train_mean"),
    ).where(F.col("train_rows").isNotNull())
    years = [r["Year"] for r in history.select("Year").orderBy("Year").collect()]

    def forest_error(year: int) -> tuple[int, float | None]:
        model = train_forest(stored.where(F.col("Year") < year), seed=seed, partitions=partitions)
        return year, rmse(score(model, stored.where(F.col("Year") == year)))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        errors = list(pool.map(forest_error, years))
    forest = spark.createDataFrame(errors, "Year int, forest_rmse double")
    # ``history`` has one row per year and years come from four-digit text,
    # so the broadcast side holds at most 10,000 rows whatever the data size.
    exact = (
        stored.join(F.broadcast(history), "Year")
        .groupBy("Year", "train_rows", "train_mean")
        .agg(
            F.count(F.lit(1)).alias("test_rows"),
            squared_error_mean(F.col("train_mean"), F.col(LABEL)).alias("mean_rmse"),
        )
    )
    return exact.join(forest, "Year").select(
        "Year", F.col("train_rows").cast("bigint"), "test_rows", "mean_rmse", "forest_rmse"
    )


def id_folds(rows: DataFrame, folds: int, seed: int) -> DataFrame:
    """Adds ``fold``: distinct ids, in the order of a hash, fall into ``folds`` like parts."""
    order = F.shiftright(F.xxhash64("id", F.lit(seed)), 12)  # quantiles are exact up to 53 bits
    ids = rows.select(order.alias("h")).distinct()
    shares = [k / folds for k in range(1, folds)]
    n, cuts = ids.agg(F.count(F.lit(1)), F.percentile_approx("h", shares, 100_000)).first()
    if n < folds:
        raise ValueError(f"cross-validation in {folds} folds needs at least {folds} distinct ids, not {n}")
    return rows.withColumn("fold", sum((order > cut).cast("int") for cut in cuts))


def tune_magnitude_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    trees: Sequence[int] = (20, 50),
    depths: Sequence[int] = (5, 10),
    folds: int = 3,
    seed: int = DEFAULT_SEED,
    partitions: int = TRAINING_PARTITIONS,
    parallelism: int = 4,
) -> DataFrame:
    """Choose the forest's size by cross-validation and store the best model.

    One row per candidate with its error over all training rows, each predicted
    by a forest that never saw its id.  The best candidate, trained on all
    rows, replaces the model at ``model_path``; ``PipelineModel.load`` reads it.
    """
    columns = [*FEATURES, LABEL]
    clean = clean_history_frame(spark, data_dir).select(*columns, "id")
    for c in columns:
        clean = clean.where(is_finite(c))
    rows = materialise(id_folds(clean, folds, seed).select(*columns, "fold"), "folds")

    def fold_error(task: tuple[int, int, int]) -> tuple[int, int, int, float]:
        n_trees, depth, fold = task
        params = {"numTrees": n_trees, "maxDepth": depth}
        model = train_forest(rows.where(F.col("fold") != fold), seed=seed, partitions=partitions, params=params)
        error = F.sum(F.pow(F.col("prediction") - F.col(LABEL), 2))
        n, total = score(model, rows.where(F.col("fold") == fold)).agg(F.count(F.lit(1)), error).first()
        return n_trees, depth, n, total or 0.0

    tasks = [(t, d, k) for t in trees for d in depths for k in range(folds)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        errors = list(pool.map(fold_error, tasks))
    results = []
    for t, d in dict.fromkeys((t, d) for t, d, _ in tasks):
        own = [e for e in errors if e[:2] == (t, d)]
        n = sum(e[2] for e in own)
        results.append((math.sqrt(sum(e[3] for e in own) / n), t, d, n))
    best = min(results)
    model = train_forest(rows, seed=seed, partitions=partitions, params={"numTrees": best[1], "maxDepth": best[2]})
    model.write().overwrite().save(model_path or fresh_dir(spark, "magnitude-model"))
    return spark.createDataFrame(
        [(t, d, n, error, (error, t, d, n) == best) for error, t, d, n in results],
        "trees int, depth int, rows bigint, rmse double, best boolean",
    )


# ---------------------------------------------------------------------------
# Reference SQL for the exact parts (DuckDB).

BASELINE_MEAN_RMSE_SQL = f"""
WITH t AS (SELECT count(*) AS n, avg(magnitude) AS m FROM ({R.CLEAN_HISTORY}) c),
f AS ({R.CLEAN_FEED})
SELECT t.n AS training_rows, t.m AS training_mean, count(f.magnitude) AS feed_rows,
       sqrt(avg(pow(t.m - f.magnitude, 2))) AS rmse
FROM t LEFT JOIN f ON true GROUP BY t.n, t.m
"""

TRAINING_FIT_MEAN_SQL = f"""
SELECT count(*) AS "rows", sqrt(avg(pow(magnitude - (SELECT avg(magnitude) FROM ({R.CLEAN_HISTORY}) a), 2)))
       AS mean_rmse
FROM ({R.CLEAN_HISTORY}) c
"""

YEARLY_BACKTEST_MEAN_SQL = f"""
WITH c AS ({R.CLEAN_HISTORY}),
y AS (SELECT DISTINCT Year FROM c),
h AS (SELECT y.Year, (SELECT count(*) FROM c WHERE c.Year < y.Year) AS train_rows,
             (SELECT avg(magnitude) FROM c WHERE c.Year < y.Year) AS train_mean FROM y)
SELECT h.Year, h.train_rows, count(*) AS test_rows,
       sqrt(avg(pow(c.magnitude - h.train_mean, 2))) AS mean_rmse
FROM h JOIN c ON c.Year = h.Year WHERE h.train_rows > 0
GROUP BY h.Year, h.train_rows
"""
