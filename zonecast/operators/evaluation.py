"""Forecast scoring: error metrics, leaderboards, winner selection and lift.

Metrics are one grouped aggregate over a long table of (model, split, actual,
prediction) rows, so any number of models is scored in a single pass and a single
small shuffle, instead of one job per metric and model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.config import BASELINE_MODEL, SPLITS, FeatureSpec

SPEC = FeatureSpec()

METRIC_SCHEMA = "rmse double, mae double, r2 double, n_scored long"


def _scorable(actual: Column, pred: Column) -> Column:
    return actual.isNotNull() & pred.isNotNull() & ~F.isnan(actual) & ~F.isnan(pred)


def regression_metrics(
    scored: DataFrame, group_cols: list[str], actual: str = "actual", prediction: str = "prediction"
) -> DataFrame:
    """rmse, mae, r2 and n_scored per group over rows with a finite actual and prediction.

    r2 = 1 − Σe² / Σ(y − ȳ)², with Σ(y − ȳ)² taken as n · var_pop(y), which Spark
    accumulates with a numerically stable merge of central moments.  NULL metrics when
    nothing is scored; NULL r2 when the actuals do not vary.
    """
    y = F.col(actual).cast("double")
    p = F.col(prediction).cast("double")
    rows = scored.where(_scorable(y, p)).select(*group_cols, y.alias("__y"), (p - y).alias("__e"))
    agg = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(F.col("__e") * F.col("__e")).alias("__mse"),
        F.avg(F.abs(F.col("__e"))).alias("mae"),
        F.var_pop("__y").alias("__var"),
    )
    return agg.select(
        *group_cols,
        F.sqrt("__mse").alias("rmse"),
        "mae",
        F.when(F.col("__var") > 0, F.lit(1.0) - F.col("__mse") / F.col("__var")).alias("r2"),
        "n_scored",
    )


def metrics_grid(spark: SparkSession, metrics: DataFrame, keys: dict[str, list[str]]) -> DataFrame:
    """Complete the metrics with one row per combination of ``keys`` (n_scored 0 and
    NULL metrics where nothing was scored)."""
    import itertools

    names = list(keys)
    combos = list(itertools.product(*[keys[k] for k in names]))
    grid = spark.createDataFrame(combos, ", ".join(f"{k} string" for k in names))
    out = F.broadcast(grid).join(metrics, names, "left")
    return out.select(
        *names, "rmse", "mae", "r2", F.coalesce(F.col("n_scored"), F.lit(0)).cast("long").alias("n_scored")
    )


def history_predictions(labelled: DataFrame, spec: FeatureSpec = SPEC) -> DataFrame:
    """Long form (predictor, split, actual, prediction) of the four history columns."""
    cols = spec.history_cols
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in cols)
    return labelled.selectExpr(
        "split", f"cast(`{spec.target}` as double) as actual", f"stack({len(cols)}, {stack}) as (predictor, prediction)"
    )


def history_metrics(spark: SparkSession, labelled: DataFrame, spec: FeatureSpec = SPEC) -> DataFrame:
    """Metrics per (history column, split), all three splits always present."""
    m = regression_metrics(history_predictions(labelled, spec), ["predictor", "split"])
    return metrics_grid(spark, m, {"predictor": spec.history_cols, "split": list(SPLITS)})


def rank_leaderboard(board: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """rank 1.. by rmse ascending (NULL last), ties by model name."""
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("model"))
    if partition:
        w = Window.partitionBy(*partition).orderBy(F.col("rmse").asc_nulls_last(), F.col("model"))
    return board.withColumn("rank", F.row_number().over(w).cast("int"))


def select_winner(board: DataFrame, baseline: str = BASELINE_MODEL, model_col: str = "model") -> DataFrame:
    """overall_winner (lowest rmse, ties by name) and best_ml_model (same, without the
    baseline), with their rmse.  Rows with NULL rmse take no part."""
    valid = board.where(F.col("rmse").isNotNull())
    key = F.struct(F.col("rmse"), F.col(model_col))
    cand = F.col(model_col) != F.lit(baseline)
    return valid.agg(
        F.min_by(F.col(model_col), key).alias("overall_winner"),
        F.min_by(F.col("rmse"), key).alias("winner_rmse"),
        F.min_by(F.when(cand, F.col(model_col)), F.when(cand, key)).alias("best_ml_model"),
        F.min_by(F.when(cand, F.col("rmse")), F.when(cand, key)).alias("best_ml_rmse"),
    )


def baseline_lift(best_ml_model: str, baseline_rmse, best_rmse, spark: SparkSession) -> DataFrame:
    """lift_pct = (b − m) / b × 100 (NULL when b is 0 or NULL) and the strict m < b flag."""
    schema = T.StructType(
        [
            T.StructField("best_ml_model", T.StringType()),
            T.StructField("baseline_rmse", T.DoubleType()),
            T.StructField("best_rmse", T.DoubleType()),
        ]
    )
    df = spark.createDataFrame(
        [(best_ml_model, None if baseline_rmse is None else float(baseline_rmse), None if best_rmse is None else float(best_rmse))],
        schema,
    )
    return lift_columns(df)


def lift_columns(df: DataFrame) -> DataFrame:
    b, m = F.col("baseline_rmse"), F.col("best_rmse")
    return df.select(
        "best_ml_model",
        "baseline_rmse",
        "best_rmse",
        (m < b).alias("ml_beats_persistence"),
        F.when(b != 0, (b - m) / b * F.lit(100.0)).alias("lift_pct"),
    )


def persistence_predictions(labelled: DataFrame, spec: FeatureSpec = SPEC) -> DataFrame:
    """The persistence baseline: prediction = previous observed row's count."""
    return labelled.select(
        spec.zone, spec.hour_col, "split", spec.target, F.col(spec.lag_cols[0]).cast("double").alias("prediction")
    )
