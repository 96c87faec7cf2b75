"""Training, selection, storage, scoring and reporting jobs of the forecast flow.

Models are fitted on the training split only. A training run stores them with their scores as a
new version in the registry of its input folder, outside the application, and puts the version in
use once it is complete. A nightly scoring job in another Spark application loads the version in
use and fits nothing, even when new trips have landed since.
"""

from __future__ import annotations

import hashlib
import threading
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.config import BASELINE_MODEL, ModelSettings
from zonecast.functions.sampling import fixed_size_by_key, random_ranks
from zonecast.models import features as fx
from zonecast.models import training
from zonecast.models.registry import ModelRegistry
from zonecast.operators import evaluation, panel, quality, splits
from zonecast.plans.batch import TRIPS_TABLE, BatchRun, batch_run, table_path
from zonecast.session import fresh_folder, path_exists, shared_root, use_wall_clock
from zonecast.sources import tables
from zonecast.sources.landing import conform_trips, scan_landing


class ForecastRun:
    """Fitted models and scores of one ``BatchRun``, and the registry of its folder's models."""

    def __init__(self, run: BatchRun, settings: ModelSettings = ModelSettings(), root: str | None = None):
        self.run = run
        self.spark = run.spark
        self.settings = settings
        tag = hashlib.sha1(f"{run.folder} {settings}".encode()).hexdigest()[:10]
        self.registry = ModelRegistry(self.spark, root or f"{shared_root(self.spark)}/trained/{tag}")
        self.reports_dir = f"{self.registry.root}/reports"
        self.predictions_dir = f"{self.registry.root}/predictions"
        self._input = run.root.rsplit("-", 1)[1]
        self._models: dict = {}
        self._fitted: tuple[int, ModelSettings] | None = None
        self._lock = threading.RLock()
        self._scores: DataFrame | None = None

    @property
    def spec(self):
        return self.run.spec

    def train(self) -> DataFrame:
        return self.run.labelled().where(F.col("split") == "train")

    def fit(self, name: str):
        """Fit pipeline ``name`` on the training split."""
        with self._lock:
            if self._fitted is None:
                labels = training.count_zone_labels(self.train(), self.spec)
                self._fitted = labels, training.choose_tree_leaf(self.train(), labels, self.settings, self.spec)
            self._models[name] = training.make_pipeline(name, *self._fitted, self.spec).fit(self.train())
            return self._models[name]

    def model(self, name: str):
        """The pipeline ``name`` fitted on these trips: from memory, else from storage, else fitted now."""
        with self._lock:
            if name not in self._models:
                version = self.registry.current(self._input)
                if version is None:
                    return self.fit(name)
                self._models[name] = training.load_model(self.registry.folder(version), name)
            return self._models[name]

    def all_models(self) -> dict:
        return {name: self.model(name) for name in self.settings.models}

    def retrain(self) -> None:
        """Fit every model anew, whatever the registry holds, and put them in use."""
        with self._lock:
            self._publish({name: self.fit(name) for name in self.settings.models})

    def _publish(self, models: dict) -> str:
        version = self.registry.new_version(self._input)
        folder = self.registry.folder(version)
        for name, model in models.items():
            training.save_model(model, folder, name)
        scores = training.score_models(self.spark, self.run.labelled(), models, spec=self.spec)
        scores.coalesce(1).write.parquet(f"{folder}/scores")
        self.registry.publish(version)
        self._scores = self.version_scores(version)
        return version

    def version_scores(self, version: str) -> DataFrame:
        """Metrics per (model, split) that a version had on the trips it was trained for."""
        return self.spark.read.parquet(f"{self.registry.folder(version)}/scores")

    def scores(self) -> DataFrame:
        """Metrics per (model, split) for validation and test, baseline included."""
        with self._lock:
            if self._scores is None:
                self._scores = self.version_scores(self.registry.current(self._input) or self._publish(self.all_models()))
            return self._scores

    def in_use(self) -> tuple[str, str]:
        """The version in use and the name of its deployed model; models are fitted only if there is none."""
        with self._lock:
            version = self.registry.current() or self._publish(self.all_models())
        board = self.version_scores(version).where(F.col("split") == "validation")
        return version, evaluation.select_winner(board).first()["best_ml_model"]

    def board(self, split: str) -> DataFrame:
        return self.scores().where(F.col("split") == split).drop("split")

    def winner(self):
        return evaluation.select_winner(self.board("validation")).first()

    def deployed(self) -> str:
        return self.winner()["best_ml_model"]


_FORECASTS: dict[tuple[str, str], ForecastRun] = {}
_LOCK = threading.Lock()


def forget_forecasts(spark: SparkSession) -> None:
    """Drop this application's fitted-model runs (saved models stay on storage)."""
    app = spark.sparkContext.applicationId
    with _LOCK:
        for key in [k for k in _FORECASTS if k[0] == app]:
            del _FORECASTS[key]


def forecast_run(spark: SparkSession, folder: str) -> ForecastRun:
    run = batch_run(spark, folder)
    key = (spark.sparkContext.applicationId, run.root)
    with _LOCK:
        if key not in _FORECASTS:
            _FORECASTS[key] = ForecastRun(run)
        return _FORECASTS[key]


def _eval_rows(fr: ForecastRun) -> DataFrame:
    return fr.run.labelled().where(F.col("split").isin("validation", "test"))


# -- feature vectors ----------------------------------------------------------------


def zone_index(spark: SparkSession, folder: str) -> DataFrame:
    """Zone index by descending training frequency; L for unseen or NULL zones."""
    fr = forecast_run(spark, folder)
    idx = fx.zone_indexer(fr.spec).fit(fr.train())
    return idx.transform(fr.run.labelled()).select(fr.spec.zone, fr.spec.hour_col, fx.ZONE_IDX)


def zone_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot zone of width L + 1 (last position: unseen or NULL zone)."""
    fr = forecast_run(spark, folder)
    model = Pipeline(stages=[fx.zone_indexer(fr.spec), fx.zone_one_hot()]).fit(fr.train())
    return model.transform(fr.run.labelled()).select(
        fr.spec.zone, fr.spec.hour_col, vector_to_array(F.col(fx.ZONE_OHE)).alias(fx.ZONE_OHE)
    )


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 13-wide tree feature vector and the label, rows with missing values skipped."""
    fr = forecast_run(spark, folder)
    model = Pipeline(stages=[fx.zone_indexer(fr.spec), fx.tree_assembler(fr.spec)]).fit(fr.train())
    return model.transform(fr.run.labelled()).select(
        fr.spec.zone,
        fr.spec.hour_col,
        "split",
        vector_to_array(F.col(fx.TREE_FEATURES)).alias("features"),
        F.col(fr.spec.target).cast("double").alias("label"),
    )


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Linear-family vectors divided by training sample deviations."""
    fr = forecast_run(spark, folder)
    model = Pipeline(
        stages=[fx.zone_indexer(fr.spec), fx.zone_one_hot(), fx.linear_assembler(fr.spec), fx.linear_scaler()]
    ).fit(fr.train())
    return model.transform(fr.run.labelled()).select(
        fr.spec.zone, fr.spec.hour_col, "split", vector_to_array(F.col(fx.TREE_FEATURES)).alias("scaled")
    )


def zscore_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 dense inputs standardised by training means and population deviations."""
    fr = forecast_run(spark, folder)
    stages = [training.zone_number_stage(fr.spec), fx.dense_assembler(fr.spec), fx.ZScaler()]
    model = Pipeline(stages=stages).fit(fr.train())
    return model.transform(fr.run.labelled()).select(
        fr.spec.zone, fr.spec.hour_col, "split", vector_to_array(F.col(fx.ZSCORED)).alias("z")
    )


# -- models ----------------------------------------------------------------------------


def _forecast(spark: SparkSession, folder: str, name: str) -> DataFrame:
    fr = forecast_run(spark, folder)
    return training.predictions(fr.model(name), _eval_rows(fr), fr.spec)


def ridge_regression_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge regression on one-hot zone and 12 scaled numerics; validation and test rows."""
    return _forecast(spark, folder, "linear_regression")


def decision_tree_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-10 regression tree on zone index and 12 numerics."""
    return _forecast(spark, folder, "decision_tree")


def random_forest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest of 60 depth-10 trees."""
    return _forecast(spark, folder, "random_forest")


def boosted_trees_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trees, 60 rounds of depth 6, step 0.1."""
    return _forecast(spark, folder, "gbt")


def kernel_svr_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian-kernel ε-insensitive regression on all training rows."""
    return _forecast(spark, folder, "svr_rbf")


def mlp_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """(64, 32) ReLU network trained data-parallel on all training rows."""
    return _forecast(spark, folder, "mlp_regressor")


# -- leaderboards and selection --------------------------------------------------------


def validation_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every model and the baseline on validation, ranked by rmse; written as CSV."""
    fr = forecast_run(spark, folder)
    board = evaluation.rank_leaderboard(fr.board("validation"))
    tables.write_csv_report(board, f"{fr.reports_dir}/val_leaderboard")
    return board


def test_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every fitted model and the baseline on test, named <model>_TEST; written as CSV."""
    fr = forecast_run(spark, folder)
    named = fr.board("test").withColumn("model", F.concat(F.col("model"), F.lit("_TEST")))
    board = evaluation.rank_leaderboard(named)
    tables.write_csv_report(board, f"{fr.reports_dir}/test_scores")
    return board


def model_training_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and score every model; metrics and rank per (model, split)."""
    fr = forecast_run(spark, folder)
    fr.retrain()
    validation_leaderboard(spark, folder)
    test_leaderboard(spark, folder)
    return evaluation.rank_leaderboard(fr.scores(), partition=["split"])


def fitted_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Winner and deployed candidate over the fitted-model validation leaderboard."""
    return evaluation.select_winner(forecast_run(spark, folder).board("validation"))


def fitted_baseline_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Test-RMSE lift of the deployed model over persistence."""
    fr = forecast_run(spark, folder)
    best = fr.deployed()
    test = {r["model"]: r["rmse"] for r in fr.board("test").collect()}
    return evaluation.baseline_lift(best, test.get(BASELINE_MODEL), test.get(best), spark)


def model_save_load_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: test rows scored by the loaded copy and the largest difference from
    the in-memory model's predictions (0.0 expected)."""
    fr = forecast_run(spark, folder)
    test = fr.run.labelled().where(F.col("split") == "test")
    out = []
    for name, model in fr.all_models().items():
        # A copy of its own, so that the run's stored model isn't touched.
        copies = fresh_folder(spark, "model-copies")
        training.save_model(model, copies, name)
        before = model.transform(test).withColumnRenamed("prediction", "before")
        both = training.load_model(copies, name).transform(before.select(*test.columns, "before"))
        difference = F.coalesce(F.max(F.abs(F.col("prediction") - F.col("before"))), F.lit(0.0))
        out.append(both.agg(F.count("*").alias("rows_scored"), difference.alias("max_abs_diff")).select(F.lit(name).alias("model"), "*"))
    return reduce(DataFrame.unionByName, out)


def latest_day_batch_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score the last day's feature rows with the deployed model loaded from storage;
    the predictions table is replaced and read back."""
    fr = forecast_run(spark, folder)
    spec = fr.spec
    version, name = fr.in_use()
    model = training.load_model(fr.registry.folder(version), name)
    rows = splits.trailing_day(fr.run.features(), spec)
    scored = training.predictions(model, rows, spec).select(
        spec.zone, spec.hour_col, spec.target, F.round("prediction", 2).alias("predicted_pickups")
    )
    tables.write_predictions(scored, fr.predictions_dir)
    return spark.read.parquet(fr.predictions_dir)


def pred_vs_actual_sample(spark: SparkSession, folder: str, size: int = 5_000, seed: int = 42) -> DataFrame:
    """Deployed-model predictions for the fixed-size test sample, with the plot bound."""
    fr = forecast_run(spark, folder)
    spec = fr.spec
    test = fr.run.labelled().where(F.col("split") == "test")
    sample = fixed_size_by_key(test, [spec.zone, spec.hour_col], size, seed)
    scored = training.predictions(fr.model(fr.deployed()), sample, spec)
    top = Window.partitionBy()
    return scored.select(
        spec.zone,
        spec.hour_col,
        F.col(spec.target).alias("actual"),
        "prediction",
        F.max(F.greatest(F.col(spec.target).cast("double"), F.col("prediction"))).over(top).alias("max_value"),
    )


def _importance_frame(spark: SparkSession, pairs: list[tuple[str, float]], k: int = 15) -> DataFrame:
    df = spark.createDataFrame([(n, float(v)) for n, v in pairs], "feature string, imp double")
    top = df.orderBy(F.col("imp").desc(), F.col("feature")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("imp").desc(), F.col("feature"))).cast("int").alias("rank"),
        "feature",
        "imp",
    )


def permutation_importance(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """For each model and input: how much the validation error grows when that input's
    values are dealt out again among the rows at random."""
    fr = forecast_run(spark, folder)
    return _permuted(fr, {**fr.all_models(), BASELINE_MODEL: None}, seed)


def _permuted(fr: ForecastRun, models: dict, seed: int = 42) -> DataFrame:
    """Rows are put in a random circle; each takes the value of the row some steps on."""
    spec = fr.spec
    inputs = [spec.zone, *spec.numeric_features]
    usable = reduce(and_, [F.coalesce(~F.isnan(F.col(c).cast("double")), F.lit(False)) for c in inputs])
    rows = fr.run.labelled().where((F.col("split") == "validation") & usable)
    ranked = random_ranks(rows, [spec.zone, spec.hour_col], seed).persist(StorageLevel.MEMORY_AND_DISK)
    n = ranked.count()
    step = 1 + seed * 7919 % max(n - 1, 1)
    donors = ranked.select(F.pmod(F.col("rank") + step, F.lit(max(n, 1))).alias("rank"), *[F.col(c).alias(f"other_{c}") for c in inputs])
    # Every model scores these rows once for each input.
    dealt = ranked.join(donors, "rank").coalesce(panel.tasks_for(n)).persist(StorageLevel.MEMORY_AND_DISK)
    parts = []
    for name, model in models.items():
        for feature in [None, *inputs]:
            changed = dealt.withColumn(feature, F.col(f"other_{feature}")) if feature else dealt
            frame = changed.select(*rows.columns)
            scored = training.predictions(model, frame, spec) if model else evaluation.persistence_predictions(frame, spec)
            parts.append(scored.select(F.lit(name).alias("model"), F.lit(feature).cast("string").alias("feature"), ((F.col("prediction") - F.col(spec.target)) ** 2).alias("e")))
    errors = {(r["model"], r["feature"]): (r["n"], r["rmse"]) for r in reduce(DataFrame.union, parts).groupBy("model", "feature").agg(F.count("e").alias("n"), F.sqrt(F.avg("e")).alias("rmse")).collect()}
    none = (0, None)
    table = []
    for name in models:
        scored, base = errors.get((name, None), none)
        for feature in inputs:
            permuted = errors.get((name, feature), none)[1]
            table.append((name, feature, scored, base, permuted, permuted - base if scored else None))
    frame = fr.spark.createDataFrame(table, "model string, feature string, n_scored long, base_rmse double, permuted_rmse double, imp double")
    order = Window.partitionBy("model").orderBy(F.col("imp").desc_nulls_last(), "feature")
    return frame.withColumn("rank", F.row_number().over(order).cast("int"))


def feature_importance_top15(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Top-15 named importances of ``model``, by default the deployed one.

    Trees and linear models have a measure of their own; the kernel and neural models get
    that of ``permutation_importance``."""
    fr = forecast_run(spark, folder)
    name = model or fr.deployed()
    fitted = fr.model(name)
    if training.has_importances(fitted):
        pairs = training.importances(fitted, fr.spec)
    else:
        pairs = [(r["feature"], r["imp"] or 0.0) for r in _permuted(fr, {name: fitted}).collect()]
    df = _importance_frame(spark, pairs)
    tables.write_csv_report(df, f"{fr.reports_dir}/feature_importance")
    return df


def forecast_residuals_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Validation error of the deployed model for each hour of the day, beside the baseline's."""
    fr = forecast_run(spark, folder)
    spec, name = fr.spec, fr.deployed()
    rows = fr.run.labelled().where(F.col("split") == "validation")
    scored = fr.model(name).transform(rows.withColumn("clock", F.hour(spec.hour_col))).select("clock", (F.col("prediction") - F.col(spec.target)).alias("e"))
    baseline = F.avg(F.abs(F.col(spec.lag_cols[0]) - F.col(spec.target))).alias("baseline_mae")
    hours = rows.groupBy(F.hour(spec.hour_col).alias("hour")).agg(F.count("*").alias("rows"), baseline)
    errors = scored.groupBy(F.col("clock").alias("hour")).agg(F.count("e").alias("n_scored"), F.avg("e").alias("mean_error"), F.avg(F.abs("e")).alias("mae"), F.sqrt(F.avg(F.col("e") ** 2)).alias("rmse"))
    out = hours.join(errors, "hour", "left")
    return out.select("hour", "rows", "baseline_mae", F.lit(name).alias("model"), F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"), "mean_error", "mae", "rmse")


def ordered_prediction_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first stored latest-day predictions by hour and zone."""
    fr = forecast_run(spark, folder)
    path = fr.predictions_dir
    stored = spark.read.parquet(path) if path_exists(spark, f"{path}/_SUCCESS") else latest_day_batch_scoring(spark, folder)
    order = [F.col(fr.spec.hour_col).asc(), F.col(fr.spec.zone).asc_nulls_first()]
    first = stored.orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("ordinal"), "*")


def run_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row run summary; written as one JSON document with the importances as CSV."""
    fr = forecast_run(spark, folder)
    run = fr.run
    spec = run.spec
    win = fr.winner()
    lift = fitted_baseline_lift(spark, folder).first()
    windows = {
        r["split"]: (r["first_hour"], r["last_hour"])
        for r in splits.split_row_counts(spark, run.labelled(), spec).collect()
    }
    entry = "array<struct<model:string,rmse:double,mae:double,r2:double>>"

    def board_array(split: str, suffix: str = ""):
        b = fr.board(split).withColumn("model", F.concat(F.col("model"), F.lit(suffix)))
        rows = b.orderBy(F.col("rmse").asc_nulls_last(), "model").collect()
        return [(r["model"], r["rmse"], r["mae"], r["r2"]) for r in rows]

    schema = T._parse_datatype_string(
        "overall_winner string, best_ml_model string, ml_beats_persistence boolean, lift_pct double, "
        "train_start timestamp, train_end timestamp, val_start timestamp, val_end timestamp, "
        "test_start timestamp, test_end timestamp, raw_rows long, clean_rows long, feature_rows long, "
        f"validation {entry}, test {entry}"
    )
    row = (
        win["overall_winner"],
        win["best_ml_model"],
        lift["ml_beats_persistence"],
        lift["lift_pct"],
        *windows["train"],
        *windows["validation"],
        *windows["test"],
        run.raw_count(),
        run.clean_count(),
        run.feature_count(),
        board_array("validation"),
        board_array("test", "_TEST"),
    )
    df = spark.createDataFrame([row], schema)
    tables.write_json_report(df, f"{fr.reports_dir}/run_summary")
    feature_importance_top15(spark, folder)
    return df


def end_to_end_forecast_run(spark: SparkSession, landing_dir: str, folder: str) -> DataFrame:
    """The whole batch flow in one call, from a landing folder to the run summary.

    Landed Parquet files, or CSV files if there are none, become the trip table of
    ``folder``; then follow the quality audit, the clean table, features, training and
    selection, saved models, latest-day scores and reports."""
    use_wall_clock(spark)
    conform_trips(scan_landing(spark, landing_dir)).write.mode("overwrite").parquet(table_path(folder, TRIPS_TABLE))
    fr = forecast_run(spark, folder)
    tables.write_csv_report(quality.quality_audit(fr.run.raw(), fr.run.cols), f"{fr.reports_dir}/quality_audit")
    model_training_selection(spark, folder)
    latest_day_batch_scoring(spark, folder)
    return run_summary_report(spark, folder)
