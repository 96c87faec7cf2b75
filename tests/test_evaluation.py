import pytest

from zonecast.operators import evaluation


def test_metrics_worked_example(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("a", 2.0, 2.0), ("a", 3.0, 4.0), ("a", 4.0, 4.0)],
                               "g string, actual double, prediction double")
    r = evaluation.regression_metrics(df, ["g"]).first()
    assert r["rmse"] == pytest.approx(0.5)
    assert r["mae"] == pytest.approx(0.25)
    assert r["r2"] == pytest.approx(0.8)
    assert r["n_scored"] == 4


def test_metrics_skip_null_and_nan_and_constant_actuals(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("a", 1.0, float("nan")), ("a", 1.0, 2.0), ("b", None, 1.0)],
                               "g string, actual double, prediction double")
    m = evaluation.regression_metrics(df, ["g"])
    full = {r["g"]: r for r in evaluation.metrics_grid(spark, m, {"g": ["a", "b"]}).collect()}
    assert full["a"]["n_scored"] == 1 and full["a"]["r2"] is None and full["a"]["rmse"] == 1.0
    assert full["b"]["n_scored"] == 0 and full["b"]["rmse"] is None


def test_selection_and_lift(spark):
    board = spark.createDataFrame([("persistence_lag1h", 1.0), ("A", 1.25), ("B", 2.0), ("C", None)],
                                  "model string, rmse double")
    w = evaluation.select_winner(board).first()
    assert (w["overall_winner"], w["best_ml_model"]) == ("persistence_lag1h", "A")
    lift = evaluation.baseline_lift("A", 1.0, 1.25, spark).first()
    assert lift["ml_beats_persistence"] is False
    assert lift["lift_pct"] == pytest.approx(-25.0)
    zero = evaluation.baseline_lift("A", 0.0, 1.25, spark).first()
    assert zero["lift_pct"] is None


def test_ties_break_by_name(spark):
    board = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("persistence_lag1h", 2.0)], "model string, rmse double")
    w = evaluation.select_winner(board).first()
    assert w["overall_winner"] == "a"
    ranked = {r["model"]: r["rank"] for r in evaluation.rank_leaderboard(board).collect()}
    assert ranked == {"a": 1, "b": 2, "persistence_lag1h": 3}
