"""Tables between the steps of a job, in the folder that all machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.session import fresh_folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to a new folder and read back, so that no later step computes it again."""
    path = fresh_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
