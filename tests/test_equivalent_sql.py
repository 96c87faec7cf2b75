"""The batch jobs against their SQL statements on the smallest given tables."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from conftest import data_dir
from zonecast.plans import batch, equivalent_sql, landings, streams
from zonecast.streaming import hourly

JOBS = {
    "conform_schema": batch.conform_schema,
    "quality_audit": batch.quality_audit,
    "dedup_trips": batch.dedup_trips,
    "distance_cap_exact": batch.distance_cap_exact,
    "clean_trips": batch.clean_trips,
    "cleaning_funnel": batch.cleaning_funnel,
    "stage_row_counts": batch.stage_row_counts,
    "clean_trips_date_range": batch.clean_trips_date_range,
    "hourly_zone_panel": batch.hourly_zone_panel,
    "rolling_mean_24h": batch.rolling_mean_24h,
    "demand_feature_table": batch.demand_feature_table,
    "warmup_zone_coverage": batch.warmup_zone_coverage,
    "split_cut_points": batch.split_cut_points,
    "split_by_row_quantile": batch.split_by_row_quantile,
    "split_by_time_span": batch.split_by_time_span,
    "split_row_counts": batch.split_row_counts,
    "trailing_day_slice": batch.trailing_day_slice,
    "regression_metrics": batch.regression_metrics,
    "select_winner": batch.select_winner,
    "baseline_lift": batch.baseline_lift,
    "demand_by_day_of_week": batch.demand_by_day_of_week,
    "top_zones_by_pickups": batch.top_zones_by_pickups,
    "rejected_trips": batch.rejected_trips,
    "zone_taxi_balance": batch.zone_taxi_balance,
    "earliest_trips_for_stream": batch.earliest_trips_for_stream,
    "incremental_trip_load": landings.incremental_trip_load,
    "stream_late_rows": streams.stream_late_rows,
    "stream_closed_windows_batch": streams.stream_closed_windows_batch,
    "stream_open_windows": streams.stream_open_windows,
    "stream_hourly_zone_counts": streams.stream_expected_output,
}


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_its_sql(spark, name):
    folder = f"{data_dir()}/sf0.001"
    assert _rows(JOBS[name](spark, folder).collect()) == _stated(folder, equivalent_sql.QUERIES[name])


def _rows(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _stated(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("trip_records", "pickup_arrivals"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return _rows(con.execute(sql).fetchall())


def test_streamed_counts_against_the_panel(spark):
    folder = f"{data_dir()}/sf0.001"
    arrivals = streams.read_arrivals(spark, folder)
    output = hourly.expected_stream_output(arrivals)
    got = hourly.compare_with_panel(output, batch.hourly_zone_panel(spark, folder), hourly.final_watermark_us(arrivals))
    assert _rows(got.collect()) == _stated(folder, equivalent_sql.STREAM_AND_BATCH_SQL)
    assert got.agg({"stream_pickups": "sum"}).first()[0] == output.agg({"pickup_count": "sum"}).first()[0]
    assert hourly.compare_with_panel(output, batch.hourly_zone_panel(spark, folder), None).count() == 0
