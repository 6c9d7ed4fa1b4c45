"""Adding columns computed from texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Words are the runs between these bytes: the blank and the control blanks 9 to 13.
BLANKS = r"\x20\x09-\x0D"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def add_columns(df: DataFrame, fields: str, make: Callable[[], Callable[[list], list[list]]], text: str = "text", drop: tuple = ()) -> DataFrame:
    """``df`` with new columns (``fields``, a DDL list) that depend on the column ``text``.

    ``make()`` runs once per task and returns the function that turns a batch's
    texts (nulls as None) into one list per new column.  All other columns pass
    through as they are, except those in ``drop``.
    """
    new = T.StructType.fromDDL(fields)
    kept = [f for f in df.schema.fields if f.name not in drop]
    schema = T.StructType(kept + new.fields)
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        types = [f.type for f in to_arrow_schema(new)]
        for batch in batches:
            made = compute(batch.column(text).to_pylist())
            arrays = [batch.column(n) for n in names] + [pa.array(v, type=t) for v, t in zip(made, types)]
            yield pa.RecordBatch.from_arrays(arrays, names=names + new.names)

    return df.mapInArrow(run, schema)


def by_size(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts in ``column`` have about ``most`` bytes, a longer text being alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One list of numbers per row."""
    ends = np.cumsum([0] + [len(v) for v in values], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *values]), type=kind))


def unlist(column: pa.ListArray) -> list[np.ndarray]:
    """The numbers of each row's list; a null list has none."""
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
