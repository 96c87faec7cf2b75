"""Language identification: held-out accuracy, mixtures, and odd rows."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from zonecast.llm import languages

# Made-up languages: words of syllables that differ between them.
SYLLABLES = {"aa": ["ka", "to", "mi", "nu"], "bb": ["sch", "ei", "ung", "ü"], "cc": ["ção", "de", "qué", "il"]}


def _text(rng, name, n=60):
    return " ".join("".join(rng.choice(SYLLABLES[name], rng.integers(1, 4))) for _ in range(n))


def _model(spark):
    rng = np.random.default_rng(7)
    rows = [(i, name, _text(rng, name)) for i, name in enumerate(list(SYLLABLES) * 20)]
    return languages.fit_languages(spark.createDataFrame([*rows, (99, None, "x"), (98, "aa", None)], "doc_id long, lang string, text string"))


def test_mixtures_and_odd_rows(spark):
    rng, model = np.random.default_rng(8), _model(spark)
    mixed = f"{_text(rng, 'aa', 240)}\n{_text(rng, 'bb', 80)}"
    texts = [None, "", "12 -- ?", "“”", _text(rng, "cc").upper(), mixed, "x" * 100_000]
    frame = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "i int, text string, score string")
    out = {r.i: r for r in languages.predict_languages(frame, model).collect()}
    assert [out[i].lang_pred for i in range(6)] == ["und"] * 4 + ["cc", "aa"]
    assert out[4].n_languages == 1 and out[5].n_languages == 2 and abs(out[5].score - 0.75) < 0.05
    assert out[6].lang_pred in SYLLABLES and languages.predict_languages(frame.where("false"), model).count() == 0


def test_rare_labels_are_learned_too(spark):
    """300 made-up languages, each with words of its own."""
    rng = np.random.default_rng(3)
    own = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(300)]
    rows = [(i, f"l{i:03}", f"{word} {word[::-1]} " * 20) for i, word in enumerate(own)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = languages.predict_languages(frame.withColumn("a`b", F.lit(1)), languages.fit_languages(frame))
    assert found.columns[3] == "a`b" and found.where("lang != lang_pred").count() == 0
    three = pa.array([" ".join(f"{w} {w[::-1]} " * 60 for w in own[:6])])
    assert languages.identify(three, languages.fit_languages(frame))[2].tolist() == [6]


def test_a_text_is_judged_alone(spark):
    """Neighbours in a batch don't change a result."""
    rng, model = np.random.default_rng(9), _model(spark)
    texts = [_text(rng, name, n) for name in SYLLABLES for n in (1, 3, 9, 40)]
    together = languages.identify(pa.array(texts), model)
    for i, text in enumerate(texts):
        alone = languages.identify(pa.array([text]), model)
        assert together[0][i] == alone[0][0] and np.isclose(together[1][i], alone[1][0])


def test_nothing_learned(spark):
    frame = spark.createDataFrame([(1, None, "some text")], "doc_id long, lang string, text string")
    assert languages.predict_languages(frame, languages.fit_languages(frame)).first().lang_pred == "und"


def test_held_out_accuracy(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    marked = documents.withColumn("held_out", languages.held_out(F.col("doc_id")))
    model = languages.fit_languages(marked.where("not held_out"))
    right = languages.predict_languages(marked.where("held_out"), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.99
