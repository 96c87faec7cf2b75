import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from zonecast.llm import quality_classifier, queries


def test_held_out_documents(spark):
    folder = f"{data_dir()}/sf0.1"
    scored = queries.document_quality_scores(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = scored.where("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share"))
    shares = {r["quality"]: r["share"] for r in right.collect()}
    assert shares[0] > 0.95 and shares[1] > 0.99


def test_dual_descent_finds_the_least_loss():
    """Against plain subgradient steps on the same loss, on made-up rows."""
    random = np.random.default_rng(1)
    good = random.random(60) < 0.5
    rows = [np.unique(np.append(random.integers(0, 12, 4), 12 + g if random.random() < 0.7 else 14)) for g in good]
    ratio = random.normal(size=15) + 0.1
    weight, constant = quality_classifier.descend_dual(rows, good, ratio, rounds=500)
    x = np.zeros((60, 16))
    for i, r in enumerate(rows):
        x[i, r] = ratio[r] / np.linalg.norm(ratio[r])
    x[:, 15] = 1
    sign, cost = np.where(good, 1, -1), 60 / (2 * np.where(good, good.sum(), (~good).sum()))

    def loss(w):
        return w @ w / 2 + cost @ np.maximum(0, 1 - sign * (x @ w))

    w, best = np.zeros(16), np.inf
    for step in range(1, 20_000):
        w -= (w - (cost * sign * (sign * (x @ w) < 1)) @ x) / (step + 10)
        best = min(best, loss(w))
    assert loss(np.append(weight, constant)) <= best * 1.001


ROWS = [(i, f"clean words number {i}", 1) for i in range(30)] + [(30 + i, f"spam ### number {i} ###", 0) for i in range(10)]


@pytest.mark.parametrize("labels, expected", [((0, 1), (True, False)), ((1,), (None, None)), ((), (None, None))])
def test_odd_rows(spark, labels, expected):
    frame = spark.createDataFrame(ROWS + [(None, None, 1), (None, "", None), (7, "other", 5)], "doc_id int, text string, quality int")
    model = quality_classifier.fit_quality(frame.where(F.col("quality").isin(*labels, 5) if labels else F.lit(False)))
    texts = [("clean words",), ("spam ###",), (None,), ("",), ("clean words " * 100_000,)]
    rows = spark.createDataFrame(texts, "text string").selectExpr("text", "1 AS quality_score", "2 AS `a``b`")
    scored = quality_classifier.score_quality(rows, model)
    assert scored.columns == ["text", "a`b", "quality_score"]
    scores = [r["quality_score"] for r in scored.collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[2] == scores[3]
    for score, good in zip(scores, expected):
        assert score == 0.5 if good is None else (score > 0.5) == good
    assert quality_classifier.score_quality(rows.limit(0), model).count() == 0
