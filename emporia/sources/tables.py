"""Loading the raw tables as DataFrames, checked against their fixed schemas."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A raw table lacks a column of the fixed schema or stores it with another type."""


class Tables:
    """The seven raw tables of one export, as lazy DataFrames.

    Built either from the seven DataFrames or from a function that reads one
    table by name.  With a reader, a table is opened (its footer read and its
    schema checked) the first time an analysis asks for it, so a job that needs
    two tables does not touch the other five.
    """

    def __init__(self, reader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        unknown = set(frames) - set(RAW_SCHEMAS)
        if unknown:
            raise TypeError(f"unknown tables {sorted(unknown)}")
        if reader is None and set(frames) != set(RAW_SCHEMAS):
            raise TypeError(f"missing tables {sorted(set(RAW_SCHEMAS) - set(frames))}")
        self._reader = reader
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self._reader(name)
        return self._frames[name]

    def items(self):
        return [(name, getattr(self, name)) for name in RAW_SCHEMAS]


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Return ``df`` reduced to the fixed columns of table ``name``, in fixed order.

    A missing column or a column stored with another type raises
    :class:`SchemaMismatch`; nothing is cast or filled with nulls.
    """
    expected = RAW_SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[field.name for field in expected.fields])


# How CSV exports are written and read: quotes inside a value are doubled, blanks belong to it,
# and an empty value stands for null while one in quotes is an empty text.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Raw table ``name`` from CSV, its columns matched by header name and in any order.

    A value in quotes may hold line breaks.  A missing column raises
    :class:`SchemaMismatch` at once.  A value that does not fit its column's type, a row
    that does not parse and a file whose header differs from the first one's stop
    the job that reads them.
    """
    # The reader takes every text equal to its null value for null, so it is given one that no text has.
    options = {**CSV_FORMAT, "multiLine": True, "mode": "FAILFAST", "nullValue": "\uffff"}
    header = spark.read.options(**options).option("inferSchema", False).csv(location).columns
    missing = [c for c in RAW_SCHEMAS[name].fieldNames() if c not in header]
    if missing:
        raise SchemaMismatch(f"table {name}: " + "; ".join(f"missing column {c}" for c in missing))
    texts = T.StructType([T.StructField(c, T.StringType()) for c in header])
    df = spark.read.options(**options).schema(texts).option("enforceSchema", False).csv(location)

    def typed(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if field.dataType == T.StringType():
            return value
        made = value.try_cast(field.dataType)
        message = F.concat(F.lit(f"table {name}, column {field.name}: not of type {field.dataType.simpleString()}: "), value)
        return F.when(value.isNotNull() & made.isNull(), F.raise_error(message).cast(field.dataType)).otherwise(made).alias(field.name)

    return df.select(*[typed(f) for f in RAW_SCHEMAS[name].fields])


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``name`` stored as ``<path>/<name>.<fmt>``, in the fixed schema.

    Parquet carries its own schema in the file footer, which is checked against
    the fixed schema; for CSV see :func:`read_csv`.
    """
    location = f"{path.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return check_schema(name, spark.read.parquet(location))
    if fmt == "csv":
        return read_csv(spark, location, name)
    raise ValueError(f"unsupported format {fmt}")


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> Tables:
    """The seven raw tables of the export in folder ``path``, each opened on first use."""
    return Tables(reader=lambda name: read_table(spark, path, name, fmt))


def tables_from(spark: SparkSession, source) -> Tables:
    """Accept either a folder of raw tables or tables already loaded."""
    if isinstance(source, Tables):
        return source
    return load_tables(spark, source)


def register_views(tables: Tables) -> None:
    """Make the raw tables addressable by name in ``spark.sql`` (session temp views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
