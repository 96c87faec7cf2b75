"""Columns computed in Arrow batches, next to rows whose own columns may have any name."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def add_columns(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], added: str, without: str | None = None) -> DataFrame:
    """The rows that function makes of batches of rows: all their columns (but one, if without names it), then the added ones.

    Spark can't hand over columns with a dot or backtick in their name, so they go by number on the way."""
    names, more = rows.columns, T._parse_datatype_string(added)
    fields = [T.StructField(f"c{i}", f.dataType) for i, f in enumerate(rows.schema)]
    kept = [(n, f) for n, f in zip(names, fields, strict=True) if n != without]
    passed = [f.name for _, f in kept] + more.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = (pa.RecordBatch.from_arrays(b.columns, names) for b in batches)
        return (pa.RecordBatch.from_arrays(b.columns, passed) for b in function(named))

    plain = rows.toDF(*[f.name for f in fields])
    return plain.mapInArrow(run, T.StructType([*(f for _, f in kept), *more.fields])).toDF(*(n for n, _ in kept), *more.names)
