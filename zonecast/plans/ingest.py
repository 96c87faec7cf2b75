"""Batch ingest: landing folder of trip files -> audited, cleaned, date-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.config import TRIP_SCHEMA, CleaningRules, TripColumns
from zonecast.operators import quality
from zonecast.session import use_wall_clock
from zonecast.sources import tables
from zonecast.sources.landing import conform_trips, csv_value, scan_landing


def landing_to_clean_table(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    audit_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
    cols: TripColumns = TripColumns(),
) -> DataFrame:
    """Scan every landed file, conform, audit, clean and replace the clean table.

    Steps: scan the Parquet files of ``landing_dir``, or its CSV files if it has none,
    failing on an empty folder; conform to the declared schema; write the quality audit
    as CSV to ``audit_dir``; compute the exact distance cap over the raw rows; write the
    cleaned trips to ``table_dir`` partitioned by pickup date, replacing the old table;
    read the table back.
    """
    use_wall_clock(spark)
    raw = conform_trips(scan_landing(spark, landing_dir))
    if audit_dir is not None:
        tables.write_csv_report(quality.quality_audit(raw, cols), audit_dir)
    cap, _ = quality.distance_cap_exact(raw, rules, cols)
    tables.write_clean_table(quality.clean_trips(raw, cap, rules, cols), table_dir, cols)
    return tables.read_clean_table(spark, table_dir, c=cols)


def rejected_csv_fields(lines: DataFrame, schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Every field of landed CSV lines that isn't empty but no valid value of its column.

    ``lines`` has line_id, file_name, line_no and line; headers (line 1) and blank lines
    are left out.  The fields are split and read by the rules of the CSV scan."""
    names = [f.name for f in schema.fields]
    as_text = ", ".join(f"`{n}` string" for n in names)
    fields = F.from_csv("line", as_text, {"escape": '"', "mode": "PERMISSIVE"})
    rows = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select("line_id", "file_name", "line_no", fields.alias("f"))
    checked = [f for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"f.{f.name}").alias("field_text"), csv_value(F.col(f"f.{f.name}"), f.dataType).isNull().alias("bad")) for f in checked])
    out = rows.select("line_id", "file_name", "line_no", F.explode(pairs).alias("p")).where("p.bad and p.field_text != ''")
    return out.select("line_id", "file_name", "line_no", "p.column_name", "p.field_text")
