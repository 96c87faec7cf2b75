"""Kernel SVR and MLP regressors trained data-parallel on all training rows.

MLlib has no kernel or neural regressor, so these are two ``Estimator``/``Model``
pairs sharing one trainer.  Training rows are dealt by key hash into blocks of at most
about ``BLOCK_ROWS`` rows, whatever the size of the table or the number of cores.  Each
round the current weights (a few thousand numbers) are broadcast; every block runs a few
epochs of mini-batch Adam in NumPy inside ``mapInArrow`` and returns its weights and row
count, which are averaged by count (federated averaging).  Only weights cross to the
driver, never rows.  Training stops when the loss no longer falls: that of a hold-out
share of the rows, or of all rows if none is held out.

The kernel model maps rows through random Fourier features, √(2/D)·cos(Wx + b) with
W ~ N(0, 2γ) and b ~ U(0, 2π), which approximate the Gaussian kernel exp(−γ|x−x'|²),
and fits a linear model with the ε-insensitive loss of support-vector regression.
"""

from __future__ import annotations

import json
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext, cloudpickle, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.sampling import hash_uniform

# Training and scoring closures reference this module's helpers; ship them by value so
# executors need NumPy and pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ----------------------------------------------------------------------------- math


def mlp_init(sizes: list[int], rng: np.random.Generator) -> list[np.ndarray]:
    """Glorot-uniform weights and zero biases for layer sizes [in, h1, ..., 1]."""
    params = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        bound = np.sqrt(6.0 / (a + b))
        params += [rng.uniform(-bound, bound, size=(a, b)), np.zeros(b)]
    return params


def mlp_forward(params: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    acts = [x]
    h = x
    n_layers = len(params) // 2
    for i in range(n_layers):
        h = h @ params[2 * i] + params[2 * i + 1]
        if i < n_layers - 1:
            h = np.maximum(h, 0.0)
        acts.append(h)
    return h[:, 0], acts


def mlp_grads(params, x, y, l2):
    """Gradient of ½·mean((f − y)²) + l2/(2n)·Σ|W|² for one mini-batch."""
    out, acts = mlp_forward(params, x)
    n = len(y)
    delta = ((out - y) / n)[:, None]
    grads = [None] * len(params)
    n_layers = len(params) // 2
    for i in reversed(range(n_layers)):
        w = params[2 * i]
        grads[2 * i] = acts[i].T @ delta + (l2 / n) * w
        grads[2 * i + 1] = delta.sum(axis=0)
        if i > 0:
            delta = (delta @ w.T) * (acts[i] > 0)
    return grads


def rff_map(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = x @ w
    # In place, as a block's features are by far its largest array.
    out += b
    np.cos(out, out=out)
    out *= np.sqrt(2.0 / w.shape[1])
    return out


def rff_basis(dim: int, components: int, gamma: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(dim, components))
    b = rng.uniform(0.0, 2.0 * np.pi, size=components)
    return w, b


def svr_grads(params, phi, y, eps, reg):
    """Sub-gradient of mean(max(0, |f − y| − ε)) + reg/2·|w|² for one mini-batch."""
    w, c = params
    f = phi @ w + c
    r = f - y
    s = np.where(r > eps, 1.0, np.where(r < -eps, -1.0, 0.0)) / len(y)
    return [phi.T @ s + reg * w, np.array([s.sum()])]


def adam_step(w, g, m, v, t, lr, b1=0.9, b2=0.999, eps=1e-8):
    """One step of Adam on flat weights ``w`` and their moments, all changed in place."""
    t += 1
    m *= b1
    m += (1 - b1) * g
    v *= b2
    v += (1 - b2) * g * g
    w -= lr * (m / (1 - b1**t)) / (np.sqrt(v / (1 - b2**t)) + eps)
    return t


def _flatten(arrs: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrs])


def _unflatten(flat: np.ndarray, shapes: list[tuple]) -> list[np.ndarray]:
    """The arrays that ``flat`` holds one after another, as views of it."""
    out, pos = [], 0
    for s in shapes:
        size = int(np.prod(s))
        out.append(flat[pos : pos + size].reshape(s))
        pos += size
    return out


def _block_arrays(batches) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Inputs, targets and hold-out flags of a task's rows, taken from the Arrow buffers; None without rows."""
    own = [b for b in batches if b.num_rows]
    if not own:
        return None
    x = [b["x"].flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1) for b in own]
    y, hold = ([b[c].to_numpy(zero_copy_only=False) for b in own] for c in ("y", "holdout"))
    return np.concatenate(x), np.concatenate(y), np.concatenate(hold)


# -------------------------------------------------------------------------- trainer


class _Problem:
    """What the trainer needs to know about a model family."""

    def __init__(self, kind: str, shapes: list[tuple], settings: dict):
        self.kind, self.shapes, self.settings = kind, shapes, settings

    def features(self, x: np.ndarray) -> np.ndarray:
        if self.kind == "svr":
            s = self.settings
            w, b = rff_basis(x.shape[1], s["components"], s["gamma"], s["seed"])
            return rff_map(x, w, b)
        return x

    def predict(self, params, feats):
        if self.kind == "svr":
            return feats @ params[0] + params[1][0]
        out, _ = mlp_forward(params, feats)
        return out

    def losses(self, errors: np.ndarray) -> np.ndarray:
        """The loss of each row, without the penalty on large weights."""
        if self.kind == "svr":
            return np.maximum(np.abs(errors) - self.settings["epsilon"], 0.0)
        return errors**2

    def grads(self, params, feats, y):
        if self.kind == "svr":
            return svr_grads(params, feats, y, self.settings["epsilon"], self.settings["reg"])
        return mlp_grads(params, feats, y, self.settings["l2"])


def train_data_parallel(
    data: DataFrame,
    problem: _Problem,
    init: list[np.ndarray],
    lr: float,
    max_epochs: int,
    patience: int,
    local_epochs: int,
    batch_size: int,
    seed: int,
    y_shift: float = 0.0,
    y_scale: float = 1.0,
    held_out: bool = True,
) -> list[np.ndarray]:
    """Federated-averaging Adam over a DataFrame of (x array<double>, y double, holdout boolean).

    Rounds of ``local_epochs`` epochs run until ``max_epochs`` or until the loss has not
    improved for ``patience`` epochs; the best weights are returned.  Each round scores
    the weights that it starts from, and a last one scores only."""
    spark = data.sparkSession
    sc = spark.sparkContext
    shapes = problem.shapes
    params = [p.copy() for p in init]
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    t = 0
    best, best_loss, stale = [p.copy() for p in params], np.inf, 0
    rounds = max(1, -(-max_epochs // local_epochs))
    for rnd in range(rounds + 1):
        state = sc.broadcast(
            {"w": _flatten(params), "m": _flatten(m), "v": _flatten(v), "t": t}
        )

        epochs = local_epochs if rnd < rounds else 0

        def run(batches, state=state, rnd=rnd, epochs=epochs):
            st = state.value
            pid = TaskContext.get().partitionId()
            found = _block_arrays(batches)
            if found is None:
                return
            x, y, hold = found
            y = (y - y_shift) / y_scale
            feats = problem.features(x)
            w, mm, vv, tt = st["w"].copy(), st["m"].copy(), st["v"].copy(), st["t"]
            p = _unflatten(w, shapes)
            ft, yt = (feats[~hold], y[~hold]) if hold.any() else (feats, y)
            fs, ys = (feats[hold], y[hold]) if held_out else (ft, yt)
            loss = problem.losses(problem.predict(p, fs) - ys)
            rng = np.random.default_rng([seed, rnd, pid])
            n = len(yt)
            for _ in range(epochs if n else 0):
                order = rng.permutation(n)
                for start in range(0, n, batch_size):
                    idx = order[start : start + batch_size]
                    g = _flatten(problem.grads(p, ft[idx], yt[idx]))
                    tt = adam_step(w, g, mm, vv, tt, lr)
            yield pa.RecordBatch.from_pydict(
                {
                    "w": [w.tolist()],
                    "m": [mm.tolist()],
                    "v": [vv.tolist()],
                    "t": [int(tt)],
                    "n": [int(n)],
                    "loss": [float(np.sum(loss))],
                    "scored": [int(len(loss))],
                    "block": [pid],
                },
                schema=pa.schema(
                    [
                        ("w", pa.list_(pa.float64())),
                        ("m", pa.list_(pa.float64())),
                        ("v", pa.list_(pa.float64())),
                        ("t", pa.int64()),
                        ("n", pa.int64()),
                        ("loss", pa.float64()),
                        ("scored", pa.int64()),
                        ("block", pa.int64()),
                    ]
                ),
            )

        schema = "w array<double>, m array<double>, v array<double>, t long, n long, loss double, scored long, block long"
        parts = data.mapInArrow(run, schema).repartition(AVERAGING_TASKS, "block").mapInArrow(_average_blocks, schema).collect()
        state.unpersist()
        total, scored = sum(r["n"] for r in parts), sum(r["scored"] for r in parts)
        if not total:
            break
        loss = sum(r["loss"] for r in parts) / max(scored, 1)
        if loss < best_loss - 1e-12:
            best, best_loss, stale = [p.copy() for p in params], loss, 0
        else:
            stale += local_epochs
            if stale >= patience:
                break
        params, m, v = (_unflatten(sum(r["n"] / total * np.asarray(r[k]) for r in parts if r["n"]), shapes) for k in ("w", "m", "v"))
        t = max(r["t"] for r in parts)
    return best


# Rows that a block holds on average: enough for many optimiser steps a round, few enough
# for one task's memory.
BLOCK_ROWS = 20_000
# Tasks that average the weights of all blocks before they go to the driver.
AVERAGING_TASKS = 8


def _average_blocks(batches):
    """One row for the blocks of a task: weights averaged by row count, the rest summed.

    Blocks are added up by number, so that the sums don't depend on which arrives first."""
    rows = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: r["block"])
    if not rows:
        return
    n = sum(r["n"] for r in rows)
    mean = {k: [sum(r["n"] / max(n, 1) * np.asarray(r[k]) for r in rows).tolist()] for k in ("w", "m", "v")}
    sums = {k: [sum(r[k] for r in rows)] for k in ("loss", "scored")}
    yield pa.RecordBatch.from_pydict({**mean, "t": [max(r["t"] for r in rows)], "n": [n], **sums, "block": [rows[0]["block"]]})


def _training_frame(
    dataset: DataFrame, features_col: str, label_col: str, key_cols: list[str], holdout: float, seed: int
) -> DataFrame:
    """Rows as (x, y, holdout), hash-partitioned by key and sorted within partitions,
    so that every run sees the same rows in the same order."""
    keys = [F.col(c) for c in key_cols]
    df = dataset.select(
        *keys,
        vector_to_array(F.col(features_col)).alias("x"),
        F.col(label_col).cast("double").alias("y"),
        (hash_uniform(*keys, seed=seed + 7) < F.lit(holdout)).alias("holdout"),
    ).where(F.col("y").isNotNull() & ~F.isnan("y"))
    rows = df.count()
    parts = max(1, -(-rows // BLOCK_ROWS))
    return (
        df.repartition(parts, *keys).sortWithinPartitions(*keys).select("x", "y", "holdout")
    ).persist(StorageLevel.MEMORY_AND_DISK)


def _predict_col(features_col: str, kind: str, shapes, flat: list[float], settings: dict):
    problem = _Problem(kind, shapes, settings)
    params = _unflatten(np.asarray(flat), shapes)
    shift, scale = settings.get("y_shift", 0.0), settings.get("y_scale", 1.0)

    @F.pandas_udf("double")
    def predict(xs: pd.Series) -> pd.Series:
        if len(xs) == 0:
            return pd.Series([], dtype="float64")
        x = np.stack(xs.to_numpy()).astype(np.float64)
        return pd.Series(problem.predict(params, problem.features(x)) * scale + shift)

    return predict(vector_to_array(F.col(features_col)))


class _NeuralParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    keyCols = Param(Params._dummy(), "keyCols", "row key columns", TypeConverters.toListString)
    maxEpochs = Param(Params._dummy(), "maxEpochs", "epoch limit", TypeConverters.toInt)
    patience = Param(Params._dummy(), "patience", "epochs without improvement", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "Adam step", TypeConverters.toFloat)
    localEpochs = Param(Params._dummy(), "localEpochs", "epochs per averaging round", TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "mini-batch rows", TypeConverters.toInt)
    holdout = Param(Params._dummy(), "holdout", "hold-out share of train rows", TypeConverters.toFloat)


class _FittedParams(HasFeaturesCol, HasPredictionCol):
    kind = Param(Params._dummy(), "kind", "model family", TypeConverters.toString)
    shapes = Param(Params._dummy(), "shapes", "weight shapes (JSON)", TypeConverters.toString)
    weights = Param(Params._dummy(), "weights", "flattened weights", TypeConverters.toListFloat)
    settings = Param(Params._dummy(), "settings", "fixed settings (JSON)", TypeConverters.toString)


class NeuralModel(Model, _FittedParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted kernel SVR or MLP; scores with an Arrow-batched pandas UDF."""

    @keyword_only
    def __init__(self, featuresCol="z", predictionCol="prediction", kind=None, shapes=None, weights=None, settings=None):
        super().__init__()
        self._setDefault(featuresCol="z")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shapes = [tuple(s) for s in json.loads(self.getOrDefault(self.shapes))]
        settings = json.loads(self.getOrDefault(self.settings))
        col = _predict_col(
            self.getFeaturesCol(), self.getOrDefault(self.kind), shapes, self.getOrDefault(self.weights), settings
        )
        return dataset.withColumn(self.getPredictionCol(), col)


class MLPRegressor(Estimator, _NeuralParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fully connected ReLU network with a linear output, squared loss, L2 penalty and
    Adam; the target is standardised during training."""

    hiddenLayers = Param(Params._dummy(), "hiddenLayers", "hidden sizes", TypeConverters.toListInt)
    l2 = Param(Params._dummy(), "l2", "L2 penalty", TypeConverters.toFloat)

    @keyword_only
    def __init__(
        self, featuresCol="z", labelCol="label", predictionCol="prediction", keyCols=None, hiddenLayers=(64, 32),
        l2=1e-4, learningRate=1e-3, maxEpochs=200, patience=10, localEpochs=5, batchSize=200, holdout=0.1, seed=42,
    ):
        super().__init__()
        self._setDefault(
            featuresCol="z", keyCols=["PULocationID", "pickup_hour"], hiddenLayers=[64, 32], l2=1e-4,
            learningRate=1e-3, maxEpochs=200, patience=10, localEpochs=5, batchSize=200, holdout=0.1, seed=42,
        )
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> NeuralModel:
        g = self.getOrDefault
        seed = int(g(self.seed))
        data = _training_frame(dataset, self.getFeaturesCol(), self.getLabelCol(), g(self.keyCols), g(self.holdout), seed)
        try:
            stats = data.where(~F.col("holdout")).agg(F.avg("y").alias("m"), F.stddev_pop("y").alias("s"),
                                                      F.first(F.size("x")).alias("d")).first()
            if stats["d"] is None:
                raise ValueError("no training rows")
            shift, scale = float(stats["m"]), float(stats["s"] or 1.0) or 1.0
            sizes = [int(stats["d"]), *list(g(self.hiddenLayers)), 1]
            init = mlp_init(sizes, np.random.default_rng(seed))
            shapes = [p.shape for p in init]
            problem = _Problem("mlp", shapes, {"l2": float(g(self.l2))})
            params = train_data_parallel(
                data, problem, init, float(g(self.learningRate)), int(g(self.maxEpochs)), int(g(self.patience)),
                int(g(self.localEpochs)), int(g(self.batchSize)), seed, shift, scale, held_out=g(self.holdout) > 0,
            )
        finally:
            data.unpersist()
        settings = {"l2": float(g(self.l2)), "y_shift": shift, "y_scale": scale}
        return NeuralModel(
            featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(), kind="mlp",
            shapes=json.dumps([list(s) for s in shapes]), weights=_flatten(params).tolist(), settings=json.dumps(settings),
        )


class KernelSVR(Estimator, _NeuralParams, DefaultParamsReadable, DefaultParamsWritable):
    """ε-insensitive regression with a Gaussian kernel approximated by random Fourier
    features; gamma = 1 / (width × variance of all training inputs).  All rows train, and
    training stops on their loss, unless a share is held out."""

    epsilon = Param(Params._dummy(), "epsilon", "insensitive margin", TypeConverters.toFloat)
    C = Param(Params._dummy(), "C", "inverse regularisation", TypeConverters.toFloat)
    components = Param(Params._dummy(), "components", "random features", TypeConverters.toInt)

    @keyword_only
    def __init__(
        self, featuresCol="z", labelCol="label", predictionCol="prediction", keyCols=None, epsilon=0.1, C=1.0,
        components=400, learningRate=0.05, maxEpochs=60, patience=10, localEpochs=5, batchSize=200, holdout=0.0,
        seed=42,
    ):
        super().__init__()
        self._setDefault(
            featuresCol="z", keyCols=["PULocationID", "pickup_hour"], epsilon=0.1, C=1.0, components=400,
            learningRate=0.05, maxEpochs=60, patience=10, localEpochs=5, batchSize=200, holdout=0.0, seed=42,
        )
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> NeuralModel:
        g = self.getOrDefault
        seed = int(g(self.seed))
        data = _training_frame(dataset, self.getFeaturesCol(), self.getLabelCol(), g(self.keyCols), g(self.holdout), seed)
        try:
            cells = data.select("y", F.explode("x").alias("xv"), F.size("x").alias("d"))
            row = cells.agg(F.var_pop("xv").alias("xvar"), F.first("d").alias("d")).first()
            if row["d"] is None:
                raise ValueError("no training rows")
            ystats = data.agg(F.avg("y").alias("m"), F.count(F.lit(1)).alias("n")).first()
            dim, xvar = int(row["d"]), float(row["xvar"] or 1.0)
            gamma = 1.0 / (dim * xvar) if xvar > 0 else 1.0
            d_feat = int(g(self.components))
            n = int(ystats["n"])
            settings = {
                "components": d_feat, "gamma": gamma, "seed": seed, "epsilon": float(g(self.epsilon)),
                "reg": 1.0 / (float(g(self.C)) * max(n, 1)),
            }
            init = [np.zeros(d_feat), np.array([float(ystats["m"])])]
            shapes = [p.shape for p in init]
            problem = _Problem("svr", shapes, settings)
            params = train_data_parallel(
                data, problem, init, float(g(self.learningRate)), int(g(self.maxEpochs)), int(g(self.patience)),
                int(g(self.localEpochs)), int(g(self.batchSize)), seed, held_out=g(self.holdout) > 0,
            )
        finally:
            data.unpersist()
        return NeuralModel(
            featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(), kind="svr",
            shapes=json.dumps([list(s) for s in shapes]), weights=_flatten(params).tolist(), settings=json.dumps(settings),
        )
