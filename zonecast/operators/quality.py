"""Quality audit, deduplication, validity rules and the cleaning chain of raw trips.

Each rule is a ``DataFrame -> DataFrame`` step so that the chain reads as a sequence
of ``transform`` calls and Catalyst merges the filters into one scan-side predicate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.config import TRIP_COLUMNS, CleaningRules, TripColumns
from zonecast.functions.quantiles import approx_quantiles, exact_quantiles
from zonecast.functions.timecols import epoch_seconds

C = TripColumns()
RULES = CleaningRules()

AUDIT_CHECKS = [
    "null_passenger",
    "null_distance",
    "null_fare",
    "nonpositive_fare",
    "nonpositive_distance",
    "bad_timestamps",
]


def audit_predicates(c: TripColumns = C) -> dict[str, Column]:
    """The six overlapping checks.  A comparison with a NULL operand is not a match,
    and NaN is not <= 0."""
    return {
        "null_passenger": F.col(c.passengers).isNull(),
        "null_distance": F.col(c.distance).isNull(),
        "null_fare": F.col(c.fare).isNull(),
        "nonpositive_fare": F.col(c.fare) <= 0,
        "nonpositive_distance": F.col(c.distance) <= 0,
        "bad_timestamps": F.col(c.dropoff) <= F.col(c.pickup),
    }


def audit_metrics(c: TripColumns = C) -> list[Column]:
    """The total and the six check counts, for use in ``agg``."""
    preds = audit_predicates(c)
    return [
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in preds.items()],
    ]


def quality_audit(raw: DataFrame, c: TripColumns = C) -> DataFrame:
    """One row per check: ``check``, ``count`` (0 when none) and ``pct`` of all rows,
    rounded to 3 decimals.  All checks are counted in a single pass."""
    return _audit_long(raw.agg(*audit_metrics(c)))


def _audit_long(counts: DataFrame) -> DataFrame:
    stack = ", ".join(f"'{n}', `{n}`" for n in AUDIT_CHECKS)
    long_form = counts.selectExpr("__total", f"stack({len(AUDIT_CHECKS)}, {stack}) as (check, count)")
    return long_form.select(
        F.col("check"),
        F.col("count").cast("long").alias("count"),
        F.round(F.try_divide(F.col("count") * F.lit(100.0), F.col("__total")), 3).alias("pct"),
    )


def dedup_trips(raw: DataFrame) -> DataFrame:
    """Distinct rows over all columns; NULLs equal NULLs and NaN equals NaN."""
    return raw.dropDuplicates()


def keep_positive_fare_distance(df: DataFrame, c: TripColumns = C) -> DataFrame:
    return df.where((F.col(c.fare) > 0) & (F.col(c.distance) > 0))


def keep_distance_at_most(df: DataFrame, cap: float, c: TripColumns = C) -> DataFrame:
    """Drop trips longer than ``cap``; a NaN distance fails, as NaN sorts above all numbers."""
    return df.where(F.col(c.distance) <= F.lit(cap).cast("double"))


def keep_dropoff_after_pickup(df: DataFrame, c: TripColumns = C) -> DataFrame:
    return df.where(F.col(c.dropoff) > F.col(c.pickup))


def keep_years(df: DataFrame, rules: CleaningRules = RULES, c: TripColumns = C) -> DataFrame:
    """Keep pickups in the inclusive year range, written as a timestamp range so that
    the predicate reaches the Parquet scan."""
    lo = F.make_timestamp(F.lit(rules.min_year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp(F.lit(rules.max_year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return df.where((F.col(c.pickup) >= lo) & (F.col(c.pickup) < hi))


def impute_passengers(df: DataFrame, rules: CleaningRules = RULES, c: TripColumns = C) -> DataFrame:
    return df.withColumn(c.passengers, F.coalesce(F.col(c.passengers), F.lit(rules.passenger_fill)))


def add_duration(df: DataFrame, c: TripColumns = C) -> DataFrame:
    """Minutes between whole epoch seconds of drop-off and pickup."""
    return df.withColumn(
        c.duration, (epoch_seconds(F.col(c.dropoff)) - epoch_seconds(F.col(c.pickup))).cast("double") / 60.0
    )


def keep_duration(df: DataFrame, rules: CleaningRules = RULES, c: TripColumns = C) -> DataFrame:
    return df.where(F.col(c.duration).between(rules.min_duration_min, rules.max_duration_min))


def add_pickup_date(df: DataFrame, c: TripColumns = C) -> DataFrame:
    return df.withColumn(c.date, F.to_date(F.col(c.pickup)))


def distance_cap_exact(raw: DataFrame, rules: CleaningRules = RULES, c: TripColumns = C) -> tuple[float, int]:
    """Exact nearest-rank quantile of all raw distances (NULLs out, NaN on top)."""
    (cap,), n = exact_quantiles(raw.select(c.distance), c.distance, [rules.cap_quantile])
    return cap, n


def distance_cap_approx(
    raw: DataFrame, rank_error: float = 0.01, rules: CleaningRules = RULES, c: TripColumns = C
) -> tuple[float, int]:
    """Sketch-based quantile of all raw distances, within ``rank_error`` · n in rank."""
    (cap,), n = approx_quantiles(raw.select(c.distance), c.distance, [rules.cap_quantile], rank_error)
    return cap, n


def cap_frame(spark: SparkSession, cap: float | None, n: int) -> DataFrame:
    return spark.createDataFrame(
        [(None if cap is None else float(cap), int(n))], "distance_cap double, n long"
    )


def clean_trips(
    raw: DataFrame, cap: float, rules: CleaningRules = RULES, c: TripColumns = C
) -> DataFrame:
    """The cleaning chain: dedup, validity filters, passenger imputation, duration
    bounds and the partition date.  Output: 18 trip columns + duration + date."""
    return clean_distinct_trips(dedup_trips(raw), cap, rules, c)


def clean_distinct_trips(
    trips: DataFrame, cap: float, rules: CleaningRules = RULES, c: TripColumns = C
) -> DataFrame:
    """The cleaning chain after deduplication, for trips that have no repeats."""
    return (
        trips.transform(lambda d: keep_positive_fare_distance(d, c))
        .transform(lambda d: keep_distance_at_most(d, cap, c))
        .transform(lambda d: keep_dropoff_after_pickup(d, c))
        .transform(lambda d: keep_years(d, rules, c))
        .transform(lambda d: impute_passengers(d, rules, c))
        .transform(lambda d: add_duration(d, c))
        .transform(lambda d: keep_duration(d, rules, c))
        .transform(lambda d: add_pickup_date(d, c))
    )


@dataclass(frozen=True)
class FunnelStep:
    step_no: int
    step: str


FUNNEL_STEPS = [
    FunnelStep(1, "raw"),
    FunnelStep(2, "dedup"),
    FunnelStep(3, "positive_fare_distance"),
    FunnelStep(4, "distance_cap"),
    FunnelStep(5, "dropoff_after_pickup"),
    FunnelStep(6, "year_2009_2030"),
    FunnelStep(7, "duration_1_180"),
]


def rule_tests(cap: float | None, rules: CleaningRules = RULES, c: TripColumns = C) -> dict[str, Column]:
    """Whether a trip passes each cleaning rule, by the rule's name in the funnel.

    A rule that needs a missing value isn't passed; nothing passes a distance cap of NULL."""
    fare_ok = (F.col(c.fare) > 0) & (F.col(c.distance) > 0)
    cap_ok = F.col(c.distance) <= F.lit(cap).cast("double")
    order_ok = F.col(c.dropoff) > F.col(c.pickup)
    lo = F.make_timestamp(F.lit(rules.min_year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp(F.lit(rules.max_year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    year_ok = (F.col(c.pickup) >= lo) & (F.col(c.pickup) < hi)
    minutes = (epoch_seconds(F.col(c.dropoff)) - epoch_seconds(F.col(c.pickup))).cast("double") / 60.0
    dur_ok = minutes.between(rules.min_duration_min, rules.max_duration_min)
    names = [s.step for s in FUNNEL_STEPS[2:]]
    return {n: F.coalesce(ok, F.lit(False)) for n, ok in zip(names, [fare_ok, cap_ok, order_ok, year_ok, dur_ok])}


def rejected_trips(
    raw: DataFrame, cap: float | None, file_col: str, rules: CleaningRules = RULES, c: TripColumns = C
) -> DataFrame:
    """Each distinct trip that cleaning discards, once: its columns as they came, every rule that it
    fails (``failed_rules``) and the first file that holds it (``first_file``).

    Valid trips are left out before repeats are brought together, so only faulty rows are shuffled."""
    trip = [F.col(n) for n in raw.columns if n != file_col]
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in rule_tests(cap, rules, c).items()]))
    faulty = raw.where(F.size(failed) > 0).groupBy(*trip).agg(F.min(file_col).alias("first_file"))
    return faulty.select(*trip, failed.alias("failed_rules"), "first_file")


def funnel_metrics(cap: float, rules: CleaningRules = RULES, c: TripColumns = C) -> list[Column]:
    """Counts over distinct rows: all of them (s2), then the survivors of each successive
    rule (s3..s7)."""
    conds = []
    acc = F.lit(True)
    for p in rule_tests(cap, rules, c).values():
        acc = acc & p
        conds.append(acc)
    return [F.count(F.lit(1)).alias("s2"), *[F.count_if(cond).alias(f"s{i + 3}") for i, cond in enumerate(conds)]]


def cleaning_funnel(
    spark: SparkSession, raw: DataFrame, cap: float, rules: CleaningRules = RULES, c: TripColumns = C
) -> DataFrame:
    """Rows left after each successive rule, and rows each rule removed.

    Deduplication is one aggregate; the later rules are nested conditions counted in a
    single pass over the distinct rows, so the funnel costs one shuffle in total.
    """
    return funnel_frame(spark, funnel_counts(raw, cap, rules, c))


def funnel_counts(raw: DataFrame, cap: float | None, rules: CleaningRules = RULES, c: TripColumns = C) -> dict[str, int]:
    """Rows after each cleaning step, s1 (raw) to s7 (clean)."""
    row = dedup_trips(raw).agg(*funnel_metrics(cap, rules, c)).first()
    return {"s1": raw.count(), **row.asDict()}


def funnel_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The funnel table from step counts s1 (raw) .. s7 (clean)."""
    left = [int(counts[f"s{i}"]) for i in range(1, 8)]
    rows = []
    for i, st in enumerate(FUNNEL_STEPS):
        removed = 0 if i == 0 else left[i - 1] - left[i]
        rows.append((st.step_no, st.step, left[i], removed))
    return spark.createDataFrame(rows, "step_no int, step string, rows_left long, rows_removed long")


def funnel_by_zone(raw: DataFrame, cap: float | None, rules: CleaningRules = RULES, c: TripColumns = C) -> DataFrame:
    """The funnel for each pickup zone (NULL is one): rows left and removed at every step."""
    counts = raw.groupBy(F.col(c.zone).alias("zone")).agg(F.count("*").alias("s1"))
    later = dedup_trips(raw).groupBy(c.zone).agg(*funnel_metrics(cap, rules, c))
    steps = counts.join(later, F.col("zone").eqNullSafe(F.col(c.zone)))
    left = F.array(*[F.col(f"s{s.step_no}") for s in FUNNEL_STEPS])
    names = F.array(*[F.lit(s.step) for s in FUNNEL_STEPS])
    rows = steps.select(c.zone, F.col("s1"), left.alias("left"), F.posexplode(names).alias("i", "step"))
    before = F.when(F.col("i") == 0, F.col("s1")).otherwise(F.get("left", F.col("i") - 1))
    out = rows.select(c.zone, "s1", (F.col("i") + 1).cast("int").alias("step_no"), "step", F.get("left", F.col("i")).alias("rows_left"), before.alias("before"))
    removed = F.col("before") - F.col("rows_left")
    return out.select(c.zone, "step_no", "step", "rows_left", removed.alias("rows_removed"), (removed / F.col("s1") * 100).alias("pct_removed"))


def stage_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """Row counts per stage with the share of raw rows, rounded to 2 decimals."""
    order = ["raw", "distinct", "clean", "panel", "features"]
    raw = counts["raw"]
    rows = [(s, int(counts[s])) for s in order if s in counts]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("stage", T.StringType()), T.StructField("rows", T.LongType())]))
    return df.withColumn(
        "pct_of_raw", F.round(F.try_divide(F.col("rows") * F.lit(100.0), F.lit(raw).cast("double")), 2)
    )


__all__ = [
    "AUDIT_CHECKS",
    "TRIP_COLUMNS",
    "add_duration",
    "add_pickup_date",
    "cap_frame",
    "clean_trips",
    "cleaning_funnel",
    "dedup_trips",
    "distance_cap_approx",
    "distance_cap_exact",
    "impute_passengers",
    "keep_distance_at_most",
    "keep_dropoff_after_pickup",
    "keep_duration",
    "keep_positive_fare_distance",
    "keep_years",
    "quality_audit",
    "rejected_trips",
    "stage_counts",
]
