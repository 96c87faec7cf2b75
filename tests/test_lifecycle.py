"""The model registry, and the jobs around a model in use."""

import datetime as dt
import math
import random

import pytest
from helpers import panel_df
from zonecast.config import FeatureSpec, ModelSettings
from zonecast.models import training
from zonecast.models.registry import ModelRegistry
from zonecast.operators import panel

FAST = ModelSettings(models=("linear_regression",), forest_trees=3, tree_leaf_candidates=(5,), boost_rounds=2)
SPEC = FeatureSpec()


def test_registry_switches_only_to_complete_versions(spark, tmp_dir):
    registry = ModelRegistry(spark, tmp_dir)
    assert registry.current() is None and registry.published() == []
    first, second = registry.new_version("a"), registry.new_version("b.1")
    with pytest.raises(FileNotFoundError):
        registry.publish(first)
    for version in (first, second):
        spark.range(1).write.parquet(registry.folder(version))
        registry.publish(version)
    assert registry.current() == second and registry.current("a") == first and registry.current("c") is None
    registry.publish(first)
    assert ModelRegistry(spark, tmp_dir).current() == first and registry.published() == [first, second, first]


def _features(spark, days=100):
    """Made-up demand of three zones, one of them unnamed, with a daily cycle."""
    draw, start = random.Random(3), dt.datetime(2025, 1, 1)
    rows = [(z, start + dt.timedelta(hours=h), (z or 2) + 3 * (8 < h % 24 < 20) + draw.randrange(2)) for z in (1, 5, None) for h in range(days * 24)]
    built = panel_df(spark, rows)
    return panel.drop_warmup(panel.add_rolling_mean(panel.add_lags(panel.add_calendar(built))))


def test_coming_hour_needs_only_the_latest_rows(spark):
    draw, start = random.Random(4), dt.datetime(2025, 1, 1)
    rows = [(z, start + dt.timedelta(hours=h), 1 + draw.randrange(9)) for z, n in ((1, 400), (None, 168), (3, 167)) for h in sorted(draw.sample(range(900), n))]
    built = panel_df(spark, rows)
    coming = {r["PULocationID"]: r for r in panel.next_rows(panel.latest_rows(built), dt.datetime(2025, 3, 1)).collect()}
    assert set(coming) == {1, None}
    for zone, r in coming.items():
        counts = [n for z, _, n in rows if z == zone][::-1]
        assert [r[c] for c in SPEC.history_cols] == [counts[0], counts[23], counts[167], sum(counts[:24]) / 24]
    # Kept up to date with late trips, the latest rows equal those of the whole panel.
    late = built.sample(0.3, 1)
    merged = panel.merge_latest(panel.latest_rows(built.join(late.select("PULocationID", "pickup_hour"), ["PULocationID", "pickup_hour"], "left_anti")), late)
    whole = panel.latest_rows(built.where("PULocationID IS NOT NULL"))
    assert {tuple(r) for r in merged.where("PULocationID IS NOT NULL").collect()} == {tuple(r) for r in whole.collect()}
