"""The batch demand-forecast flow over a folder of trip tables.

``BatchRun`` ties the operators together for one input folder: conformed raw trips,
the distance cap, the stored date-partitioned clean table, the hourly panel, the
feature table and its chronological split.  Each stage is computed once per Spark
application and reused by every report built on it; the clean table is written to
the shared work folder and read back, which cuts the lineage behind the trip-sized
deduplication shuffle.
"""

from __future__ import annotations

import hashlib
import threading
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.config import SPLITS, TRIP_SCHEMA, CleaningRules, FeatureSpec, SplitSpec, TripColumns
from zonecast.operators import evaluation, panel, quality, reports, splits
from zonecast.session import use_wall_clock, work_root
from zonecast.sources import tables
from zonecast.sources.landing import conform_trips, read_trip_table

TRIPS_TABLE = "trip_records"
CSV_LINES_TABLE = "trip_csv_lines"
ARRIVALS_TABLE = "pickup_arrivals"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def input_state(spark: SparkSession, folder: str) -> tuple:
    """The trip table's path and its files' number, bytes and latest change.

    New or replaced files give another state, so that no stage of an earlier input is reused."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, TRIPS_TABLE))
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(path):
        return (folder,)
    total = store.getContentSummary(path)
    changed = max([f.getModificationTime() for f in store.listStatus(path)], default=0)
    return folder, total.getFileCount(), total.getLength(), changed


class BatchRun:
    """Stages of the batch flow for one folder of input tables, computed on demand."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: CleaningRules = CleaningRules(),
        spec: FeatureSpec = FeatureSpec(),
        split: SplitSpec = SplitSpec(),
        cols: TripColumns = TripColumns(),
    ):
        use_wall_clock(spark)
        self.spark = spark
        self.folder = folder
        self.rules, self.spec, self.split_spec, self.cols = rules, spec, split, cols
        tag = hashlib.sha1(repr(input_state(spark, folder)).encode()).hexdigest()[:10]
        self.root = f"{work_root(spark)}/run-{tag}"
        self._memo: dict[str, object] = {}
        self._lock = threading.RLock()

    def _once(self, key: str, make):
        with self._lock:
            if key not in self._memo:
                self._memo[key] = make()
            return self._memo[key]

    # -- raw trips -------------------------------------------------------------
    def raw(self) -> DataFrame:
        """Conformed raw rows (the 18 declared columns), repeats included."""
        return conform_trips(read_trip_table(self.spark, table_path(self.folder, TRIPS_TABLE)))

    def raw_count(self) -> int:
        return self._once("raw_count", lambda: self.raw().count())

    def cap(self) -> tuple[float, int]:
        return self._once("cap", lambda: quality.distance_cap_exact(self.raw(), self.rules, self.cols))

    def clean(self) -> DataFrame:
        """The cleaning chain over the raw rows (lazy)."""
        return quality.clean_trips(self.raw(), self.cap()[0], self.rules, self.cols)

    # -- stored clean table ----------------------------------------------------
    @property
    def clean_table_path(self) -> str:
        return f"{self.root}/clean_trips"

    def write_clean_table(self) -> str:
        """Write the clean table, once."""

        def make():
            tables.write_clean_table(self.clean(), self.clean_table_path, self.cols)
            return self.clean_table_path

        return self._once("clean_table", make)

    def funnel_counts(self) -> dict[str, int]:
        """Rows after each cleaning step: s1 raw, s2 distinct, ..., s7 clean."""
        return self._once("funnel_counts", lambda: quality.funnel_counts(self.raw(), self.cap()[0], self.rules, self.cols))

    def clean_stored(self) -> DataFrame:
        """The stored clean table; one DataFrame per run, so its files are listed once."""
        return self._once(
            "clean_stored", lambda: tables.read_clean_table(self.spark, self.write_clean_table(), c=self.cols)
        )

    def clean_once(self) -> DataFrame:
        """Clean trips for a single pass: from the stored table if there is one, else without storing one."""
        with self._lock:
            return self.clean_stored() if "clean_table" in self._memo else self.clean()

    def clean_count(self) -> int:
        return self._once("clean_count", lambda: self.clean_stored().count())

    # -- panel and features ----------------------------------------------------
    def panel(self) -> DataFrame:
        def make():
            return panel.hourly_panel(self.clean_stored(), self.spec, self.cols).persist(
                StorageLevel.MEMORY_AND_DISK
            )

        return self._once("panel", make)

    def features(self) -> DataFrame:
        def make():
            return panel.drop_warmup(self.with_history(), self.spec).persist(StorageLevel.MEMORY_AND_DISK)

        return self._once("features", make)

    def with_history(self) -> DataFrame:
        """Panel + calendar + lags + rolling mean, before the warm-up drop."""
        return (
            panel.by_zone(self.panel(), self.spec)
            .transform(lambda d: panel.add_calendar(d, self.spec))
            .transform(lambda d: panel.add_lags(d, self.spec))
            .transform(lambda d: panel.add_rolling_mean(d, self.spec))
        )

    def feature_count(self) -> int:
        return self._once("feature_count", lambda: self.features().count())

    # -- splits ----------------------------------------------------------------
    def cut_points(self) -> tuple[int, int, int]:
        return self._once("cuts", lambda: splits.cut_points_exact(self.features(), self.split_spec, self.spec))

    def labelled(self) -> DataFrame:
        def make():
            df, _ = splits.split_by_row_quantile(self.features(), self.split_spec, self.spec)
            return df.persist(StorageLevel.MEMORY_AND_DISK)

        return self._once("labelled", make)


_RUNS: dict[tuple, BatchRun] = {}
_RUNS_LOCK = threading.Lock()


def forget_runs(spark: SparkSession) -> None:
    """Drop the shared runs of this application and release their cached stages."""
    app = spark.sparkContext.applicationId
    with _RUNS_LOCK:
        for key in [k for k in _RUNS if k[0] == app]:
            run = _RUNS.pop(key)
            for value in run._memo.values():
                if isinstance(value, DataFrame) and value.is_cached:
                    value.unpersist()


def batch_run(spark: SparkSession, folder: str) -> BatchRun:
    """The shared ``BatchRun`` of ``folder`` within the current Spark application, for as
    long as the folder's trips stay the same."""
    key = (spark.sparkContext.applicationId, *input_state(spark, folder))
    with _RUNS_LOCK:
        if key not in _RUNS:
            _RUNS[key] = BatchRun(spark, folder)
        return _RUNS[key]


# -- query functions: (spark, folder of tables) -> DataFrame --------------------


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trip rows conformed to the declared 18-column schema."""
    return batch_run(spark, folder).raw()


def quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Six overlapping data-quality checks with counts and percentages."""
    return quality.quality_audit(batch_run(spark, folder).raw())


def dedup_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw trip rows over all 18 declared columns."""
    return quality.dedup_trips(batch_run(spark, folder).raw())


def distance_cap_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 0.995 nearest-rank quantile of raw distances, with n."""
    cap, n = batch_run(spark, folder).cap()
    return quality.cap_frame(spark, cap, n)


def distance_cap_approx(spark: SparkSession, folder: str, rank_error: float = 1e-4) -> DataFrame:
    """Sketch 0.995 quantile of raw distances, with n.

    A 1 % rank error at the 0.995 quantile admits the maximum itself, which would make
    the cap remove nothing; the default sketch is therefore a hundred times tighter,
    which still stays one pass with a small, fixed-size sketch per task."""
    run = batch_run(spark, folder)
    cap, n = quality.distance_cap_approx(run.raw(), rank_error, run.rules, run.cols)
    return quality.cap_frame(spark, cap, n)


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned trips (18 columns + duration + pickup date)."""
    return batch_run(spark, folder).clean()


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left and removed after each successive cleaning rule."""
    return quality.funnel_frame(spark, batch_run(spark, folder).funnel_counts())


def cleaning_funnel_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning funnel of every pickup zone, to see whether dirt gathers in a few."""
    run = batch_run(spark, folder)
    return quality.funnel_by_zone(run.raw(), run.cap()[0], run.rules, run.cols)


def rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table of trips that cleaning discards, with the rules each fails and its first file."""
    run = batch_run(spark, folder)

    def make() -> str:
        landed = read_trip_table(spark, table_path(folder, TRIPS_TABLE))
        trips = conform_trips(landed, T.StructType([*TRIP_SCHEMA.fields, T.StructField("source_file", T.StringType())]))
        path = f"{run.root}/rejected_trips"
        quality.rejected_trips(trips, run.cap()[0], "source_file", run.rules, run.cols).write.mode("overwrite").parquet(path)
        return path

    return spark.read.parquet(run._once("rejected_trips", make))


def zone_taxi_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Taxis that become free against trips that start, per zone and hour."""
    run = batch_run(spark, folder)
    return reports.taxi_balance(run.clean_once(), run.cols)


def zone_clock_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """How often a zone's previous observed hour isn't the previous clock hour."""
    run = batch_run(spark, folder)
    return panel.clock_gaps(run.panel(), run.spec)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of raw, distinct, clean, panel and feature stages."""
    run = batch_run(spark, folder)
    funnel = run.funnel_counts()
    counts = {
        "raw": funnel["s1"],
        "distinct": funnel["s2"],
        "clean": funnel["s7"],
        "panel": run.panel().count(),
        "features": run.feature_count(),
    }
    return quality.stage_counts(spark, counts)


def clean_trips_date_range(spark: SparkSession, folder: str, start: str = "2025-03-01", end: str = "2025-03-31") -> DataFrame:
    """One month of the stored clean table, read through partition pruning."""
    run = batch_run(spark, folder)
    return tables.read_clean_table(spark, run.write_clean_table(), start, end, run.cols)


def hourly_zone_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per (zone, hour) with mean distance, fare and duration."""
    return batch_run(spark, folder).panel()


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows with hour, day of week, weekend flag, month and day."""
    run = batch_run(spark, folder)
    return panel.add_calendar(run.panel(), run.spec)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows with counts 1, 24 and 168 observed rows earlier."""
    run = batch_run(spark, folder)
    return panel.add_lags(panel.add_calendar(run.panel(), run.spec), run.spec)


def rolling_mean_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Lag rows with the mean count of up to 24 preceding observed rows."""
    return batch_run(spark, folder).with_history()


def demand_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table: history complete, warm-up rows dropped."""
    return batch_run(spark, folder).features()


def warmup_zone_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone: panel hours, surviving feature hours, first/last hour, pickups."""
    run = batch_run(spark, folder)
    return panel.warmup_coverage(run.panel(), run.spec)


def time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last hour of the feature table and its rows."""
    return splits.time_bounds(batch_run(spark, folder).features())


def split_cut_points(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 0.70 / 0.85 row-quantile cut hours and n."""
    c1, c2, n = batch_run(spark, folder).cut_points()
    return splits.cut_frame(spark, c1, c2, n)


def split_cut_points_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch cut hours within 0.1 % of n in rank, and n."""
    run = batch_run(spark, folder)
    c1, c2, n = splits.cut_points_approx(run.features(), run.split_spec, run.spec)
    return splits.cut_frame(spark, c1, c2, n)


def split_by_row_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows labelled train / validation / test by the exact cuts."""
    return batch_run(spark, folder).labelled()


def split_by_time_span(spark: SparkSession, folder: str) -> DataFrame:
    """Feature keys labelled by 70 % / 85 % of the elapsed span."""
    run = batch_run(spark, folder)
    return splits.split_by_time_span(run.features(), run.split_spec, run.spec).select(
        run.spec.zone, run.spec.hour_col, "split"
    )


def split_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, first and last hour and zones of each split."""
    run = batch_run(spark, folder)
    return splits.split_row_counts(spark, run.labelled(), run.spec)


def trailing_day_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of the last day (inclusive bound: up to 25 hours)."""
    run = batch_run(spark, folder)
    return splits.trailing_day(run.features(), run.spec)


def persistence_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Persistence baseline predictions for every feature row."""
    run = batch_run(spark, folder)
    return evaluation.persistence_predictions(run.labelled(), run.spec)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MAE, R² per split of each history column used as a forecast."""
    run = batch_run(spark, folder)
    return evaluation.history_metrics(spark, run.labelled(), run.spec)


def history_validation_board(spark: SparkSession, folder: str) -> DataFrame:
    """Validation metrics of the history columns as a leaderboard (lag_1h is the baseline)."""
    m = regression_metrics(spark, folder).where(F.col("split") == "validation")
    return m.select(
        F.when(F.col("predictor") == "lag_1h", F.lit("persistence_lag1h")).otherwise(F.col("predictor")).alias("model"),
        "rmse",
        "mae",
        "r2",
        "n_scored",
    )


def select_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Overall winner and best candidate of the history-column leaderboard."""
    return evaluation.select_winner(history_validation_board(spark, folder))


def baseline_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Test-RMSE lift of the best history candidate over persistence."""
    win = select_winner(spark, folder).first()
    best = win["best_ml_model"]
    test = regression_metrics(spark, folder).where(F.col("split") == "test").collect()
    by_name = {r["predictor"]: r["rmse"] for r in test}
    return evaluation.baseline_lift(best, by_name.get("lag_1h"), by_name.get(best), spark)


def demand_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Mean pickups per zone-hour row for each hour of day."""
    return reports.demand_by_hour(batch_run(spark, folder).features())


def demand_by_day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Mean pickups per zone-hour row for each weekday, Sun..Sat."""
    return reports.demand_by_dow(batch_run(spark, folder).features())


def zone_total_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Total pickups and hours per zone over the feature table."""
    return reports.zone_totals(batch_run(spark, folder).features())


def top_zones_by_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 busiest zones, ranked."""
    return reports.top_zones(reports.zone_totals(batch_run(spark, folder).features()), 15)


def bernoulli_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 10 % Bernoulli sample of raw trips, the same on any partitioning."""
    from zonecast.functions.sampling import bernoulli_rows

    return bernoulli_rows(batch_run(spark, folder).raw(), 0.10, seed=42)


def capped_training_sample(spark: SparkSession, folder: str, cap: int = 30_000, seed: int = 42) -> DataFrame:
    """At most about ``cap`` training rows with the 13 features (as doubles) and the target."""
    from zonecast.functions.sampling import bernoulli_by_key

    run = batch_run(spark, folder)
    spec = run.spec
    train = run.labelled().where(F.col("split") == "train")
    n = train.count()
    frac = min(1.0, cap / max(1, n))
    cols = [F.col(spec.zone)] + [F.col(c).cast("double").alias(c) for c in spec.numeric_features] + [F.col(spec.target)]
    sampled = bernoulli_by_key(train, [spec.zone, spec.hour_col], frac, seed)
    rows = sampled.select(*cols)
    # Rows with a NULL go; NaN is a value.
    return rows.where(reduce(and_, [F.col(c).isNotNull() for c in rows.columns]))


def fixed_size_test_sample(spark: SparkSession, folder: str, size: int = 5_000, seed: int = 42) -> DataFrame:
    """Exactly min(size, n) test rows, chosen by key hash."""
    from zonecast.functions.sampling import fixed_size_by_key

    run = batch_run(spark, folder)
    spec = run.spec
    test = run.labelled().where(F.col("split") == "test").select(spec.zone, spec.hour_col, spec.target, spec.lag_cols[0])
    return fixed_size_by_key(test, [spec.zone, spec.hour_col], size, seed)


def earliest_trips_for_stream(spark: SparkSession, folder: str, n: int = 30_000) -> DataFrame:
    """The first ``n`` clean trips by pickup time, as the four stream columns."""
    run = batch_run(spark, folder)
    c = run.cols
    return (
        run.clean_stored()
        .select(c.pickup, c.zone, c.fare, c.distance)
        .orderBy(
            F.col(c.pickup).asc(), F.col(c.zone).asc_nulls_first(), F.col(c.fare).asc(), F.col(c.distance).asc()
        )
        .limit(n)
    )


__all__ = ["SPLITS", "BatchRun", "batch_run"]
