"""Jobs that follow trip files as they land, each doing only the work that a new file causes."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.config import CleaningRules, FeatureSpec, TripColumns
from zonecast.operators import panel, quality
from zonecast.plans.batch import TRIPS_TABLE, batch_run, table_path
from zonecast.session import fresh_folder, path_exists, use_wall_clock
from zonecast.sources.incremental import add_new_trips, read_trip_store, replace_parts, touched_dates
from zonecast.sources.landing import read_trip_table
from zonecast.sources.tables import CLEAN_SCHEMA

FILE = "source_file"
MONTH = "stored_month"
#: Size of a distance sketch: its error in rank is about 0.2 % of the values.
SKETCH_SIZE = 2_000


def _landed(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """The trips of a folder, and the names of the files that brought them, in order of arrival."""
    use_wall_clock(spark)
    trips = read_trip_table(spark, table_path(folder, TRIPS_TABLE))
    return trips, sorted(r[0] for r in trips.select(FILE).distinct().collect())


def incremental_trip_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed files one by one into a trip table without repeats: what each one added."""
    trips, names = _landed(spark, folder)
    store, total, table = fresh_folder(spark, "trip-store"), 0, []
    date = TripColumns().date
    for name in names:
        rows = trips.where(F.col(FILE) == name)
        new = add_new_trips(rows, store)
        undated = F.coalesce(F.max(F.col(date).isNull().cast("int")), F.lit(0))
        n_new, dates = new.agg(F.count("*"), F.count_distinct(date) + undated).first()
        n_rows, total = rows.count(), total + n_new
        table.append((name, n_rows, n_new, n_rows - n_new, dates, total))
    return spark.createDataFrame(table, f"{FILE} string, input_rows long, new_trips long, repeated_rows long, dates_changed long, stored_trips long")


class FeatureStore:
    """The hourly panel and its feature table, kept up to date in monthly partitions."""

    def __init__(self, spark: SparkSession, root: str, spec: FeatureSpec = FeatureSpec()):
        self.spark, self.spec = spark, spec
        self.panel_path, self.features_path = f"{root}/panel", f"{root}/features"
        none = panel.hourly_panel(spark.createDataFrame([], CLEAN_SCHEMA), spec)
        self._schemas = {self.panel_path: self._by_month(none).schema, self.features_path: self._with_history(self._by_month(none)).schema}

    def _by_month(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(MONTH, F.date_format(self.spec.hour_col, "yyyy-MM"))

    def _with_history(self, rows: DataFrame) -> DataFrame:
        spec = self.spec
        return panel.add_rolling_mean(panel.add_lags(panel.add_calendar(rows, spec), spec), spec)

    def _read(self, path: str) -> DataFrame:
        schema = self._schemas[path]
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _same(self, a: str, b: str) -> Column:
        """Whether two rows are of the same zone and hour; a NULL zone is one zone."""
        keys = (self.spec.zone, self.spec.hour_col)
        return F.col(f"{a}.{keys[0]}").eqNullSafe(F.col(f"{b}.{keys[0]}")) & (F.col(f"{a}.{keys[1]}") == F.col(f"{b}.{keys[1]}"))

    def refresh(self, clean: DataFrame) -> tuple[int, int]:
        """Take in the hours of ``clean``, all clean trips of the dates that may have changed.

        Returns the changed panel rows and feature rows.  A panel row changes the features of its
        own hour and of as many later rows of its zone as the longest lag reaches; only those are
        computed, and only their months are written.  The panel is written last, so a refresh that
        broke off finds the same changes when it is run again."""
        spec = self.spec
        counted = self._by_month(panel.hourly_panel(clean, spec))
        old = self._read(self.panel_path)
        differs = F.col(f"old.{spec.target}").isNull() | (F.col(f"old.{spec.target}") != F.col(f"now.{spec.target}"))
        batch = fresh_folder(self.spark, "changed-hours")
        counted.alias("now").join(old.alias("old"), self._same("now", "old"), "left").where(differs).select("now.*").write.parquet(batch)
        changed = self.spark.read.schema(counted.schema).parquet(batch)
        n_changed = changed.count()
        if not n_changed:
            return 0, 0
        kept = old.alias("old").join(changed.alias("now"), self._same("old", "now"), "left_anti")
        merged = kept.withColumn("changed", F.lit(0)).unionByName(changed.withColumn("changed", F.lit(1)))
        reach = panel.zone_window(spec).rowsBetween(-max(spec.lags), 0)
        rows = self._with_history(merged).withColumn("changed", F.max("changed").over(reach)).where("changed = 1")
        rows = panel.drop_warmup(rows, spec).select(self._schemas[self.features_path].names)
        n_features = self._replace(rows, self.features_path, [spec.target, *spec.history_cols])
        self._replace(changed, self.panel_path, [spec.target])
        return n_changed, n_features

    def _replace(self, rows: DataFrame, path: str, compared: list[str]) -> int:
        """Put rows in place of those with the same zone and hour; returns how many differ in the columns compared."""
        old = self._read(path)
        months = [r[0] for r in rows.select(MONTH).distinct().collect()]
        old = old.where(F.col(MONTH).isin(months))
        equal = rows.alias("now").join(old.alias("old"), self._same("now", "old"), "left")
        differs = F.col(f"old.{self.spec.hour_col}").isNull() | reduce(or_, [~F.col(f"old.{c}").eqNullSafe(F.col(f"now.{c}")) for c in compared])
        marked = equal.select("now.*", differs.alias("differs"))
        others = old.alias("old").join(rows.alias("now"), self._same("old", "now"), "left_anti").withColumn("differs", F.lit(False))
        written = replace_parts(marked.unionByName(others), path, MONTH, rows.columns)
        return written.where("differs").count()

    def read_panel(self) -> DataFrame:
        return self._read(self.panel_path).drop(MONTH)

    def read_features(self) -> DataFrame:
        return self._read(self.features_path).drop(MONTH)


def incremental_feature_refresh(spark: SparkSession, folder: str, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Keep panel and features up to date as the landed files come in: what each one changed."""
    trips, names = _landed(spark, folder)
    cap = batch_run(spark, folder).cap()[0]
    root, table, sizes = fresh_folder(spark, "feature-store"), [], [0, 0]
    features = FeatureStore(spark, root)
    for name in names:
        rows = trips.where(F.col(FILE) == name)
        n_new = quality.clean_distinct_trips(add_new_trips(rows, f"{root}/trips"), cap, rules).count()
        stored = read_trip_store(spark, f"{root}/trips", touched_dates(rows))
        changed = features.refresh(quality.clean_distinct_trips(stored, cap, rules))
        if changed[0]:
            sizes = [features.read_panel().count(), features.read_features().count()]
        table.append((name, n_new, changed[0], sizes[0], changed[1], sizes[1]))
    return spark.createDataFrame(table, f"{FILE} string, new_trips long, panel_changed long, panel_rows long, features_changed long, feature_rows long")


def sketch_new_files(trips: DataFrame, path: str, c: TripColumns = TripColumns()) -> None:
    """Add a summary of the distances of each landed file that has none at ``path`` yet."""
    spark = trips.sparkSession
    if path_exists(spark, path):
        done = [r[0] for r in spark.read.parquet(path).select(FILE).collect()]
        trips = trips.where(~F.col(FILE).isin(done))
    distance = F.col(c.distance)
    # A sketch takes no NaN; as the greatest value, it is counted as infinity.
    ordered = F.when(F.isnan(distance), float("inf")).otherwise(distance)
    sketches = trips.groupBy(FILE).agg(
        F.count(distance).alias("file_values"), F.count_if(F.isnan(distance)).alias("nans"), F.kll_sketch_agg_double(ordered, F.lit(SKETCH_SIZE)).alias("sketch")
    )
    sketches.coalesce(1).write.mode("append").parquet(path)


def _cap(sketch: str, nans: str, values: str, q: float) -> Column:
    found = F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q))
    beyond = (found == float("inf")) & (F.lit(q) * F.col(values) > F.col(values) - F.col(nans))
    return F.when(F.col(values) > 0, F.when(beyond, float("nan")).otherwise(found))


def caps_by_file(spark: SparkSession, path: str, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """The distance cap of each file alone and of all files up to it, from their summaries."""
    so_far = Window.orderBy(FILE).rowsBetween(Window.unboundedPreceding, 0)
    files = spark.read.parquet(path).withColumns({
        "total_values": F.sum("file_values").over(so_far), "total_nans": F.sum("nans").over(so_far),
        "merged": F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).over(so_far),
    })
    own = _cap("sketch", "nans", "file_values", rules.cap_quantile)
    both = _cap("merged", "total_nans", "total_values", rules.cap_quantile)
    return files.select(FILE, "file_values", "total_values", own.alias("file_cap"), both.alias("distance_cap"))


def running_distance_cap(spark: SparkSession, folder: str) -> DataFrame:
    """The distance cap after each landed file, every file read once."""
    trips, names = _landed(spark, folder)
    path = fresh_folder(spark, "distance-sketches")
    for name in names:
        sketch_new_files(trips.where(F.col(FILE) == name), path)
    return caps_by_file(spark, path)
