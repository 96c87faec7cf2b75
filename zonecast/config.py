"""Schemas, column roles and default settings of the demand-forecast jobs.

Every operator takes its thresholds and names from these frozen dataclasses, so a
caller can change one setting without touching code.  The defaults are the values
the taxi demand jobs use.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The declared 18-column trip schema, in declared order.  Landed files may store some
# columns with other physical types; conform_trips casts them to these.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
    ]
)
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# The four columns of the trip stream.
STREAM_SCHEMA = T.StructType(
    [
        T.StructField("tpep_pickup_datetime", T.TimestampType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
    ]
)
STREAM_COLUMNS = [f.name for f in STREAM_SCHEMA.fields]


@dataclass(frozen=True)
class TripColumns:
    """Names of the trip columns the cleaning and panel steps read."""

    pickup: str = "tpep_pickup_datetime"
    dropoff: str = "tpep_dropoff_datetime"
    zone: str = "PULocationID"
    dropoff_zone: str = "DOLocationID"
    fare: str = "fare_amount"
    distance: str = "trip_distance"
    passengers: str = "passenger_count"
    duration: str = "trip_duration_min"
    date: str = "pickup_date"


@dataclass(frozen=True)
class CleaningRules:
    """Validity rules of the cleaning chain."""

    cap_quantile: float = 0.995
    min_year: int = 2009
    max_year: int = 2030
    min_duration_min: float = 1.0
    max_duration_min: float = 180.0
    passenger_fill: float = 1.0


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles of the hourly demand panel and its history features."""

    zone: str = "PULocationID"
    hour_col: str = "pickup_hour"
    target: str = "pickup_count"
    lags: tuple[int, ...] = (1, 24, 168)
    rolling_rows: int = 24
    # Means over the trips of the hour itself, known only once it is over; leave them out
    # to forecast an hour that is still to come.
    trip_means: tuple[str, ...] = ("avg_distance", "avg_fare", "avg_duration")

    @property
    def lag_cols(self) -> list[str]:
        return [f"lag_{n}h" for n in self.lags]

    @property
    def rolling_col(self) -> str:
        return f"roll_mean_{self.rolling_rows}h"

    @property
    def history_cols(self) -> list[str]:
        return self.lag_cols + [self.rolling_col]

    @property
    def numeric_features(self) -> list[str]:
        return [
            "hour",
            "dow",
            "is_weekend",
            "month",
            "day",
            *self.trip_means,
            *self.lag_cols,
            self.rolling_col,
        ]


@dataclass(frozen=True)
class SplitSpec:
    """Chronological split: row-quantile (default) or elapsed-time-span cut points."""

    train_frac: float = 0.70
    val_frac: float = 0.85
    approx_error: float = 0.001


@dataclass(frozen=True)
class ModelSettings:
    """Hyper-parameters of the regressors compared against persistence."""

    seed: int = 42
    ridge_max_iter: int = 50
    ridge_reg: float = 0.1
    tree_depth: int = 10
    max_bins: int = 256
    # Fewest training rows in a tree leaf.  Sparse zone-hour series are mostly single
    # pickups, and one-row leaves fit that noise; so the number is chosen among the
    # candidates on the last part of the training hours.
    tree_min_leaf: int = 1
    tree_leaf_candidates: tuple[int, ...] = (1, 10, 100)
    leaf_train_frac: float = 0.8
    forest_trees: int = 60
    boost_rounds: int = 60
    boost_depth: int = 6
    boost_step: float = 0.1
    svr_epsilon: float = 0.1
    svr_c: float = 1.0
    svr_components: int = 400
    mlp_layers: tuple[int, ...] = (64, 32)
    mlp_l2: float = 1e-4
    mlp_lr: float = 1e-3
    mlp_max_epochs: int = 200
    mlp_patience: int = 10
    holdout_frac: float = 0.10
    batch_size: int = 200
    local_epochs: int = 5
    models: tuple[str, ...] = field(
        default=(
            "linear_regression",
            "decision_tree",
            "random_forest",
            "gbt",
            "svr_rbf",
            "mlp_regressor",
        )
    )


BASELINE_MODEL = "persistence_lag1h"
SPLITS = ("train", "validation", "test")
