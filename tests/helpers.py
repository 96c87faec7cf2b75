"""Small frames for hand-made cases."""

from __future__ import annotations

import datetime as dt

from zonecast.config import TRIP_SCHEMA

BASE = dt.datetime(2025, 3, 4, 10, 0, 0)


def trip(**kw):
    """One valid trip with the declared 18 columns, overridden by ``kw``."""
    row = {
        "VendorID": 1,
        "tpep_pickup_datetime": BASE,
        "tpep_dropoff_datetime": BASE + dt.timedelta(minutes=10),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "RatecodeID": 1.0,
        "store_and_fwd_flag": "N",
        "PULocationID": 5,
        "DOLocationID": 6,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 1.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 12.5,
        "congestion_surcharge": 2.5,
    }
    row.update(kw)
    return tuple(row[f.name] for f in TRIP_SCHEMA.fields)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def panel_df(spark, rows):
    """rows of (zone, hour datetime, pickup_count)."""
    df = spark.createDataFrame(rows, "PULocationID int, pickup_hour timestamp, pickup_count long")
    from pyspark.sql import functions as F

    return df.withColumns(
        {"avg_distance": F.lit(1.0), "avg_fare": F.lit(10.0), "avg_duration": F.lit(12.0)}
    ).select("PULocationID", "pickup_hour", "pickup_count", "avg_distance", "avg_fare", "avg_duration")
