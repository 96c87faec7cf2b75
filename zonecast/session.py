"""Session helpers: wall-clock time zone, the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_wall_clock(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Trip timestamps are wall-clock values without a zone.  With a UTC session, casting
    them to TIMESTAMP keeps the wall clock, calendar fields read the wall clock, and
    epoch-second differences are free of daylight-saving jumps.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, models and stream state of this application.

    The folder is taken from ``spark.checkpoint.dir`` (the cluster's shared storage).
    Without that setting, a session on one machine gets a temporary folder; on a
    cluster that is an error, as its machines would each write to a disk of their own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        base = tempfile.mkdtemp(prefix="zonecast-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    app = spark.sparkContext.applicationId
    return f"{base.rstrip('/')}/zonecast/{app}"


def shared_root(spark: SparkSession) -> str:
    """The part of the shared folder that outlives this application."""
    return work_root(spark).rsplit("/", 1)[0]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any store that Spark can read."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
