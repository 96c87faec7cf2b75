import datetime as dt
import math
import threading
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from zonecast.models import features as fx
from zonecast.models import training
from zonecast.models.neural import KernelSVR, MLPRegressor, _average_blocks, rff_basis, rff_map
from zonecast.operators import evaluation, panel, splits


def test_zone_indexer_order_and_unseen(spark):
    train = spark.createDataFrame([(7,), (7,), (2,), (10,)], "PULocationID int")
    score = spark.createDataFrame([(7,), (10,), (2,), (99,), (None,)], "PULocationID int")
    model = fx.zone_indexer().fit(train)
    got = [r[0] for r in model.transform(score).select(fx.ZONE_IDX).collect()]
    assert got == [0.0, 1.0, 2.0, 3.0, 3.0]


def _planted(spark, noise: float, floor: int):
    """5 zones x 8 weeks of hourly demand: zone level times a strong daily cycle, plus
    seeded noise of standard deviation ``noise``."""
    rng = np.random.default_rng(42)
    start = dt.datetime(2025, 1, 6)
    rows = []
    for z, level in zip((3, 11, 40, 161, 200), (5.0, 12.0, 20.0, 40.0, 8.0)):
        for h in range(8 * 7 * 24):
            hour = h % 24
            cycle = 1.0 + 0.9 * math.sin(2 * math.pi * (hour - 6) / 24)
            count = max(floor, int(round(level * cycle + rng.normal(0, noise))))
            rows.append((z, start + dt.timedelta(hours=h), count, 2.0, 12.0, 14.0))
    df = spark.createDataFrame(
        rows, "PULocationID int, pickup_hour timestamp, pickup_count long, avg_distance double, avg_fare double, avg_duration double"
    )
    feats = panel.drop_warmup(panel.add_rolling_mean(panel.add_lags(panel.add_calendar(df))))
    labelled, _ = splits.split_by_row_quantile(feats)
    return labelled.cache()


@pytest.fixture(scope="module")
def planted(spark):
    return _planted(spark, noise=1.0, floor=1)


def test_mlp_beats_ridge_on_nonlinear_signal(spark):
    """The product of zone level and daily cycle is non-linear in the inputs; with noisy
    history columns the network must learn it from zone and hour to win."""
    labelled = _planted(spark, noise=5.0, floor=0)
    train = labelled.where("split = 'train'")
    models = {n: training.make_pipeline(n, 5).fit(train) for n in ("linear_regression", "mlp_regressor")}
    val = {r["model"]: r for r in training.score_models(spark, labelled, models).where("split = 'validation'").collect()}
    assert val["mlp_regressor"]["rmse"] < val["linear_regression"]["rmse"]
    assert val["mlp_regressor"]["r2"] > 0


def test_models_beat_mean_and_forest_beats_persistence(spark, planted, tmp_dir):
    train = planted.where("split = 'train'")
    settings = training.choose_tree_leaf(train, 5)
    models = {name: training.make_pipeline(name, 5, settings).fit(train) for name in settings.models}
    scores = training.score_models(spark, planted, models)
    val = {r["model"]: r for r in scores.where("split = 'validation'").collect()}
    for name in settings.models:
        assert val[name]["r2"] > 0, (name, val[name])
    assert val["random_forest"]["rmse"] < val["persistence_lag1h"]["rmse"]
    # a tree predicts a mean of training labels, so stays within their range
    train = planted.where("split = 'train'").agg(F.min("pickup_count"), F.max("pickup_count")).first()
    preds = training.predictions(models["decision_tree"], planted.where("split = 'validation'"))
    lo, hi = preds.agg(F.min("prediction"), F.max("prediction")).first()
    assert train[0] <= lo and hi <= train[1]
    # saved models predict exactly as the fitted ones
    test = planted.where("split = 'test'")
    for name, model in models.items():
        training.save_model(model, tmp_dir, name)
        loaded = training.load_model(tmp_dir, name)
        a = sorted(r["prediction"] for r in training.predictions(model, test).collect())
        b = sorted(r["prediction"] for r in training.predictions(loaded, test).collect())
        assert a == b, name
    imps = dict(training.importances(models["random_forest"]))
    assert len(imps) == 13 and abs(sum(imps.values()) - 1.0) < 1e-9 and min(imps.values()) >= 0
    with pytest.raises(TypeError):
        training.importances(models["mlp_regressor"])


def test_trees_split_on_few_rows(spark, planted):
    few = planted.where("split = 'train'").orderBy("pickup_hour", "PULocationID").limit(121)
    settings = training.choose_tree_leaf(few, 5)
    assert training.make_pipeline("decision_tree", 5, settings).fit(few).stages[-1].numNodes > 1


def test_leaf_sizes_are_tried_side_by_side(planted, monkeypatch):
    """Each trial waits for the two others; one after another, they would time out."""
    make, meeting = training.make_pipeline, threading.Barrier(3, timeout=60)

    def meet(*args):
        meeting.wait()
        return make(*args)

    monkeypatch.setattr(training, "make_pipeline", meet)
    assert training.choose_tree_leaf(planted.where("split = 'train'"), 5).tree_min_leaf in (1, 10, 100)


def test_last_round_is_scored_and_all_rows_train(spark, planted):
    """After one round the fitted weights differ from the initial ones, for either learner."""
    train = Pipeline(stages=training.make_pipeline("svr_rbf", 5).getStages()[:-1]).fit(planted).transform(planted.where("split = 'train'"))
    svr = KernelSVR(maxEpochs=5, components=20).fit(train)
    assert any(svr.getOrDefault("weights")[:-1])
    few, more = (MLPRegressor(maxEpochs=n, holdout=0.0).fit(train).getOrDefault("weights") for n in (5, 10))
    assert few != more


def test_unseen_zone_is_scored(spark, planted, tmp_dir):
    model = training.make_pipeline("linear_regression", 5).fit(planted.where("split = 'train'"))
    other = planted.where("split = 'test'").limit(5).withColumn("PULocationID", F.lit(999))
    out = training.predictions(model, other).collect()
    assert len(out) == 5 and all(math.isfinite(r["prediction"]) for r in out)


def test_zscore_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    from pyspark.ml.feature import VectorAssembler

    v = VectorAssembler(inputCols=["a", "b"], outputCol=fx.DENSE_RAW).transform(df)
    z = fx.ZScaler().fit(v).transform(v)
    from pyspark.ml.functions import vector_to_array

    got = sorted(tuple(r[0]) for r in z.select(vector_to_array(fx.ZSCORED)).collect())
    assert got == [(-1.0, 0.0), (1.0, 0.0)]


def test_metrics_of_fitted_models_use_shared_definitions(spark, planted):
    preds = evaluation.persistence_predictions(planted)
    m = evaluation.regression_metrics(preds, ["split"], actual="pickup_count")
    assert m.count() == 3


def test_averages_do_not_depend_on_the_order_of_blocks():
    random = np.random.default_rng(2)
    rows = [{**{k: random.normal(size=50).tolist() for k in "wmv"}, "t": i, "n": i * 37 % 11, "loss": random.random(), "scored": 3, "block": i} for i in range(40)]
    want = None
    for _ in range(5):
        random.shuffle(rows)
        (found,) = _average_blocks(pa.RecordBatch.from_pylist(rows[i : i + 7]) for i in range(0, 40, 7))
        assert want is None or found.equals(want)
        want = found


def test_kernel_features_take_the_memory_of_one_array():
    x = np.random.default_rng(5).normal(size=(5_000, 13))
    w, b = rff_basis(13, 400, 0.1, seed=1)
    tracemalloc.start()
    found = rff_map(x, w, b)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 1.2 * found.nbytes
    assert np.array_equal(found, np.sqrt(2.0 / 400) * np.cos(x @ w + b))
