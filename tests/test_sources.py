import csv
import datetime as dt
import io
import os
import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import trip, trips_df
from zonecast.config import TRIP_SCHEMA
from zonecast.operators import quality
from zonecast.sources import landing, tables

HEADER = ",".join(f.name for f in TRIP_SCHEMA.fields)
GOOD = "2,2025-01-01 15:34:43,2025-01-01 15:42:18,1.0,0.58,1.0,N,45,65,1,8.50,0.00,0.50,0.00,0.00,1.00,12.50,2.50"
# Made-up dirty lines of the kind landed CSV files carry.
LINES = [
    HEADER,
    GOOD,
    "",
    "N/A,2025-01-02 17:49:05,2025-01-02 18:06:08,0.0,abc,1.0, N,67,197,2,NaN,2.50,0.50,0.00,0.00,1.00,21.13",
    '1,2025-01-03 07:43:09,-,,"1,5",,,91,202,0,12.63,0.00,0.50,0.00,0.00,1.00,14.13,,extra',
    "# operator note: " + "x" * 2100,
    "7,2025-01-03 17:54:23,null,NaN?,1.55",
    '+3,2025-13-03 17:54:23,2025-01-03 18:09:08,2.0,1.55,1.0,"n",143,221,1,15.96,2.50,0.50,4.79,0.00,1.00,27.25,""',
]


def _brute(lines):
    """Parse the lines the way the declared-schema reader is meant to."""
    out = []
    for line in lines[1:]:
        if line == "":
            continue
        fields = next(csv.reader(io.StringIO(line)))
        fields = (fields + [""] * 18)[:18]
        row = []
        for f, field in zip(TRIP_SCHEMA.fields, fields):
            t = f.dataType.simpleString()
            if field == "":
                row.append(None)
            elif t == "int":
                row.append(int(field) if re.fullmatch(r"[+-]?\d+", field) else None)
            elif t == "double":
                ok = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN", field)
                row.append(float(field) if ok else None)
            elif t == "timestamp":
                try:
                    row.append(dt.datetime.strptime(field, "%Y-%m-%d %H:%M:%S"))
                except ValueError:
                    row.append(None)
            else:
                row.append(field)
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _nan_safe(rows):
    return sorted((tuple("NaN" if v != v else v for v in r) for r in rows), key=_key)


def test_csv_reader_matches_brute_force(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "landing_2025-01_0000_000.csv"), "w") as fh:
        fh.write("\n".join(LINES) + "\n")
    with open(os.path.join(tmp_dir, "landing_2025-01_0000_001.csv"), "w") as fh:
        fh.write("\n".join([HEADER, GOOD]) + "\n")
    got = [tuple(r) for r in landing.read_trip_csv(spark, tmp_dir).collect()]
    exp = _brute(LINES) + _brute([HEADER, GOOD])
    assert _nan_safe(got) == _nan_safe(exp)


def test_empty_folders_are_errors(spark, tmp_dir):
    with pytest.raises(landing.EmptyLandingFolder):
        landing.read_trip_csv(spark, tmp_dir)
    with open(os.path.join(tmp_dir, "notes.txt"), "w") as fh:
        fh.write("not a trip file\n")
    with pytest.raises(landing.EmptyLandingFolder):
        landing.scan_landing_parquet(spark, tmp_dir)


def test_landing_scan_names_files_and_keeps_types(spark, tmp_dir):
    t = pa.table({"VendorID": pa.array([1, 2], pa.int32()), "passenger_count": pa.array([1, None], pa.int64())})
    pq.write_table(t, os.path.join(tmp_dir, "trips_2025-01.parquet"))
    pq.write_table(t.slice(0, 1), os.path.join(tmp_dir, "trips_2025-02.parquet"))
    with open(os.path.join(tmp_dir, "README.txt"), "w") as fh:
        fh.write("ignored\n")
    df = landing.scan_landing_parquet(spark, tmp_dir)
    assert df.schema["passenger_count"].dataType.simpleString() == "bigint"
    got = sorted((r["source_file"], r["VendorID"]) for r in df.collect())
    assert got == [("trips_2025-01.parquet", 1), ("trips_2025-01.parquet", 2), ("trips_2025-02.parquet", 1)]


def test_conform_casts_by_name_and_drops_extras(spark):
    df = spark.createDataFrame([(1, 2, 3.5, "x")], "payment_type long, passenger_count long, fare_amount double, junk string")
    for f in TRIP_SCHEMA.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    out = landing.conform_trips(df)
    assert out.columns == [f.name for f in TRIP_SCHEMA.fields]
    r = out.first()
    assert (r["payment_type"], r["passenger_count"], r["fare_amount"]) == (1, 2.0, 3.5)


def test_clean_table_round_trip_replaces_and_prunes(spark, tmp_dir):
    base = dt.datetime(2025, 2, 27, 12)
    rows = [trip(tpep_pickup_datetime=base + dt.timedelta(days=d), tpep_dropoff_datetime=base + dt.timedelta(days=d, minutes=9))
            for d in range(5)]
    clean = quality.clean_trips(trips_df(spark, rows), 100.0)
    path = os.path.join(tmp_dir, "clean")
    tables.write_clean_table(clean, path)
    tables.write_clean_table(clean.where(F.col("pickup_date") >= "2025-03-01"), path)
    back = tables.read_clean_table(spark, path)
    assert back.schema["pickup_date"].dataType.simpleString() == "date"
    assert sorted(str(r[0]) for r in back.select("pickup_date").collect()) == ["2025-03-01", "2025-03-02", "2025-03-03"]
    march = tables.read_clean_table(spark, path, "2025-03-01", "2025-03-02")
    # Of the three dates stored, the scan lists two.
    march.collect()
    scan = march._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 2
    assert march.count() == 2


def test_ingest_writes_audit_and_table(spark, tmp_dir):
    from zonecast.plans.ingest import landing_to_clean_table

    base = dt.datetime(2025, 3, 4, 10)
    rows = [trip(), trip(), trip(fare_amount=None), trip(passenger_count=None, VendorID=2),
            trip(tpep_dropoff_datetime=base - dt.timedelta(minutes=1))]
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    trips_df(spark, rows).coalesce(1).write.parquet(os.path.join(tmp_dir, "staged"))
    part = [f for f in os.listdir(os.path.join(tmp_dir, "staged")) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(tmp_dir, "staged", part), os.path.join(landing, "trips_2025-03.parquet"))
    table, audit = os.path.join(tmp_dir, "clean"), os.path.join(tmp_dir, "audit")
    back = landing_to_clean_table(spark, landing, table, audit)
    assert back.count() == 2
    written = spark.read.option("header", True).csv(audit).collect()
    got = {r["check"]: int(r["count"]) for r in written}
    exp = {r["check"]: r["count"] for r in quality.quality_audit(trips_df(spark, rows)).collect()}
    assert got == exp and got["null_fare"] == 1 and got["bad_timestamps"] == 1


def test_csv_fields_are_read_strictly(spark, tmp_dir):
    """Invented lines with numbers that casts accept but CSV files must not hold, and quotes."""
    names = [f.name for f in TRIP_SCHEMA.fields]
    at = names.index("trip_distance")
    fields = {"1.5d": None, "2f": None, " 1.5": None, "Infinity": None, "0x1p3": None, "NaN": "nan", "1.5e1": 15.0, ".5": 0.5, '"2.5"': 2.5, "99999999999": 99999999999.0}
    lines = [",".join(names)] + [",".join(["99999999999" if i == 0 else f if i == at else 'a"b' if n == "store_and_fwd_flag" else "" for i, n in enumerate(names)]) for f in fields]
    lines.append(",".join('"x""y\\"' if n == "store_and_fwd_flag" else "7" if i == 0 else "" for i, n in enumerate(names)))
    with open(f"{tmp_dir}/a.csv", "w") as f:
        f.write("\n".join(lines))
    rows = landing.read_trip_csv(spark, tmp_dir).collect()
    assert [str(r.trip_distance) if r.trip_distance != r.trip_distance else r.trip_distance for r in rows[:-1]] == list(fields.values())
    assert {r.VendorID for r in rows[:-1]} == {None}
    assert (rows[-1].VendorID, rows[-1].store_and_fwd_flag) == (7, 'x"y\\')


def test_files_of_differing_types_load_together(spark, tmp_dir):
    """Two files of made-up trips: one as declared, one with other types, another order and a column more."""
    rows = [trip(VendorID=i, passenger_count=p, store_and_fwd_flag=f) for i, (p, f) in enumerate([(1.0, " N"), (None, None), (float("nan"), "")])]
    declared = trips_df(spark, rows)
    other = declared.where("VendorID < 2").selectExpr("1.5 AS airport_fee", *[f"CAST({c} AS {'BIGINT' if c in ('VendorID', 'passenger_count') else 'STRING' if c == 'fare_amount' else declared.schema[c].dataType.simpleString()}) AS {c}" for c in reversed(declared.columns)])
    os.makedirs(os.path.join(tmp_dir, "landing"))
    for name, frame in (("b.parquet", declared), ("a.parquet", other)):
        frame.coalesce(1).write.parquet(os.path.join(tmp_dir, name))
        (part,) = [f for f in os.listdir(os.path.join(tmp_dir, name)) if f.endswith(".parquet")]
        shutil.copy(os.path.join(tmp_dir, name, part), os.path.join(tmp_dir, "landing", name))
    found = landing.read_landed_trips(spark, os.path.join(tmp_dir, "landing"))
    assert found.schema[:-1] == declared.schema
    want = [(*r, "b.parquet") for r in rows] + [(*r, "a.parquet") for r in rows[:2]]
    assert _nan_safe([tuple(r) for r in found.collect()]) == _nan_safe(want)
    with pytest.raises(landing.EmptyLandingFolder):
        landing.read_landed_trips(spark, os.path.join(tmp_dir, "none"))
