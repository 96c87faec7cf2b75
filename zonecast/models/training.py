"""Model pipelines, the training run, model storage, scoring and importances.

Every model is a ``Pipeline`` holding its own preprocessing, so a saved model scores
raw feature rows on its own, and is saved as ``pipeline_<name>``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.config import BASELINE_MODEL, SPLITS, FeatureSpec, ModelSettings
from zonecast.functions.quantiles import exact_quantiles
from zonecast.models import features as fx
from zonecast.models.neural import KernelSVR, MLPRegressor
from zonecast.operators import evaluation

SPEC = FeatureSpec()
SETTINGS = ModelSettings()

TREE_MODELS = ("decision_tree", "random_forest", "gbt")
LINEAR_MODELS = ("linear_regression",)
DENSE_MODELS = ("svr_rbf", "mlp_regressor")


def count_zone_labels(train: DataFrame, spec: FeatureSpec = SPEC) -> int:
    """Number of distinct non-NULL training zones (L)."""
    return train.where(F.col(spec.zone).isNotNull()).select(spec.zone).distinct().count()


def label_stage(spec: FeatureSpec = SPEC) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, CAST({spec.target} AS DOUBLE) AS label FROM __THIS__")


def zone_number_stage(spec: FeatureSpec = SPEC) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, CAST({spec.zone} AS DOUBLE) AS {spec.zone}_num FROM __THIS__")


def make_pipeline(name: str, labels: int, settings: ModelSettings = SETTINGS, spec: FeatureSpec = SPEC) -> Pipeline:
    """The preprocessing and estimator of model ``name``."""
    bins = max(settings.max_bins, labels + 1)
    s = settings
    if name in TREE_MODELS:
        est = {
            "decision_tree": lambda: DecisionTreeRegressor(
                maxDepth=s.tree_depth, maxBins=bins, seed=s.seed, minInstancesPerNode=s.tree_min_leaf
            ),
            "random_forest": lambda: RandomForestRegressor(
                numTrees=s.forest_trees, maxDepth=s.tree_depth, maxBins=bins, seed=s.seed,
                minInstancesPerNode=s.tree_min_leaf,
            ),
            "gbt": lambda: GBTRegressor(
                maxIter=s.boost_rounds, maxDepth=s.boost_depth, stepSize=s.boost_step, maxBins=bins, seed=s.seed,
                lossType="squared", minInstancesPerNode=s.tree_min_leaf,
            ),
        }[name]()
        stages = [label_stage(spec), fx.zone_indexer(spec), fx.tree_assembler(spec), est]
    elif name in LINEAR_MODELS:
        est = LinearRegression(maxIter=s.ridge_max_iter, regParam=s.ridge_reg, elasticNetParam=0.0, fitIntercept=True)
        stages = [
            label_stage(spec),
            fx.zone_indexer(spec),
            fx.zone_one_hot(),
            fx.linear_assembler(spec),
            fx.linear_scaler(),
            est,
        ]
    elif name in DENSE_MODELS:
        keys = [spec.zone, spec.hour_col]
        if name == "svr_rbf":
            est = KernelSVR(
                featuresCol=fx.ZSCORED, labelCol="label", keyCols=keys, epsilon=s.svr_epsilon, C=s.svr_c,
                components=s.svr_components, seed=s.seed, batchSize=s.batch_size, localEpochs=s.local_epochs,
            )
        else:
            est = MLPRegressor(
                featuresCol=fx.ZSCORED, labelCol="label", keyCols=keys, hiddenLayers=list(s.mlp_layers), l2=s.mlp_l2,
                learningRate=s.mlp_lr, maxEpochs=s.mlp_max_epochs, patience=s.mlp_patience, localEpochs=s.local_epochs,
                batchSize=s.batch_size, holdout=s.holdout_frac, seed=s.seed,
            )
        stages = [label_stage(spec), zone_number_stage(spec), fx.dense_assembler(spec), fx.ZScaler(), est]
    else:
        raise ValueError(f"unknown model {name!r}")
    return Pipeline(stages=stages)


def choose_tree_leaf(train: DataFrame, labels: int, settings: ModelSettings = SETTINGS, spec: FeatureSpec = SPEC) -> ModelSettings:
    """Settle the smallest number of rows a tree leaf may have, from the training rows alone.

    A single tree is fitted on the earlier part of the training hours for each candidate;
    the one with the smallest error on the later part wins, the larger leaf on a tie.  No
    leaf needs more than a tenth of the rows, so that trees can split on any input."""
    most = max(1, train.count() // 10)
    (cut,), _ = exact_quantiles(train.select(F.unix_seconds(spec.hour_col).alias("s")), "s", [settings.leaf_train_frac])
    early, late = (train.where(c) for c in (F.unix_seconds(spec.hour_col) <= cut, F.unix_seconds(spec.hour_col) > cut))

    def attempt(leaf: int) -> tuple[float, int]:
        tried = replace(settings, tree_min_leaf=leaf)
        scored = predictions(make_pipeline("decision_tree", labels, tried, spec).fit(early), late, spec)
        error = scored.agg(F.avg((F.col("prediction") - F.col(spec.target)) ** 2)).first()[0]
        return float("inf") if error is None else error, -leaf

    leaves = sorted({min(leaf, most) for leaf in settings.tree_leaf_candidates})
    with ThreadPoolExecutor(len(leaves)) as pool:
        errors = list(pool.map(inheritable_thread_target(train.sparkSession)(attempt), leaves))
    return replace(settings, tree_min_leaf=-min(errors)[1])


def predictions(model: PipelineModel, rows: DataFrame, spec: FeatureSpec = SPEC) -> DataFrame:
    """Scored rows: zone, hour, split (when present), target and prediction.  Rows the
    model cannot score (a NULL or NaN feature) are absent."""
    out = model.transform(rows)
    keep = [spec.zone, spec.hour_col] + (["split"] if "split" in rows.columns else []) + [spec.target]
    return out.select(*keep, F.col("prediction").cast("double").alias("prediction"))


def model_path(models_dir: str, name: str) -> str:
    return f"{models_dir.rstrip('/')}/pipeline_{name}"


def save_model(model: PipelineModel, models_dir: str, name: str) -> str:
    path = model_path(models_dir, name)
    model.write().overwrite().save(path)
    return path


def load_model(models_dir: str, name: str) -> PipelineModel:
    return PipelineModel.load(model_path(models_dir, name))


def score_models(
    spark: SparkSession,
    labelled: DataFrame,
    models: dict[str, PipelineModel],
    splits: tuple[str, ...] = ("validation", "test"),
    spec: FeatureSpec = SPEC,
) -> DataFrame:
    """rmse, mae, r2, n_scored per (model, split), baseline included, one aggregate."""
    rows = labelled.where(F.col("split").isin(*splits))
    parts = [
        predictions(m, rows, spec).select(F.lit(name).alias("model"), "split", spec.target, "prediction")
        for name, m in models.items()
    ]
    parts.append(
        evaluation.persistence_predictions(rows, spec).select(
            F.lit(BASELINE_MODEL).alias("model"), "split", spec.target, "prediction"
        )
    )
    longform = parts[0]
    for p in parts[1:]:
        longform = longform.unionByName(p)
    metrics = evaluation.regression_metrics(longform, ["model", "split"], actual=spec.target)
    names = [*models, BASELINE_MODEL]
    grid = evaluation.metrics_grid(spark, metrics, {"model": names, "split": list(splits)})
    return grid.persist(StorageLevel.MEMORY_AND_DISK)


def has_importances(model: PipelineModel) -> bool:
    """Whether the fitted model has an importance measure of its own."""
    return hasattr(model.stages[-1], "featureImportances") or hasattr(model.stages[-1], "coefficients")


def importances(model: PipelineModel, spec: FeatureSpec = SPEC) -> list[tuple[str, float]]:
    """Named importances: impurity importance for trees, |coefficient| for linear.

    Names come from the assembled vector's metadata.  A model with neither measure is
    an error."""
    est = model.stages[-1]
    if hasattr(est, "featureImportances"):
        values = est.featureImportances.toArray().tolist()
        names = [fx.ZONE_IDX, *spec.numeric_features]
    elif hasattr(est, "coefficients"):
        values = [abs(v) for v in est.coefficients.toArray().tolist()]
        width = len(values) - len(spec.numeric_features)
        names = [f"{fx.ZONE_OHE}_{i}" for i in range(width)] + list(spec.numeric_features)
    else:
        raise TypeError(f"{type(est).__name__} reports no feature importance")
    return list(zip(names, values))


__all__ = ["SPLITS"]
