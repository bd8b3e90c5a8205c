"""Reading the raw inputs with declared schemas, and adapting other
in-memory representations into DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopframe.sources.schemas import SCHEMAS, TIMESTAMP_FORMAT


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def input_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def _same_type(declared: T.DataType, found: T.DataType) -> bool:
    # Nullability is a property of the data, not of the type: compare the
    # shapes with every nullable flag ignored.
    def strip(dt: T.DataType):
        if isinstance(dt, T.ArrayType):
            return ("array", strip(dt.elementType))
        if isinstance(dt, T.MapType):
            return ("map", strip(dt.keyType), strip(dt.valueType))
        if isinstance(dt, T.StructType):
            return ("struct", tuple((f.name, strip(f.dataType)) for f in dt.fields))
        if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
            return "timestamp"
        return dt.simpleString()

    return strip(declared) == strip(found)


def check_schema(name: str, declared: T.StructType, found: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is present with
    its declared type.  Extra columns are allowed and ignored."""
    present = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name}")
        elif not _same_type(field.dataType, present[field.name]):
            problems.append(
                f"{field.name}: declared {field.dataType.simpleString()}, "
                f"found {present[field.name].simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_input(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read input ``name`` under ``root`` with its declared schema.

    Parquet sources carry their own schema in the footer, which is checked
    first (a metadata read, no data scanned).  CSV sources have their header
    checked.  JSON and CSV values are parsed in FAILFAST mode, so a value
    that does not fit its type fails the job.  (JSON lines carry no schema:
    a field absent from every object cannot be told from one that is always
    null, and reads as null.)
    """
    schema = schema or SCHEMAS[name]
    path = input_path(root, name, fmt)
    if fmt == "parquet":
        check_schema(name, schema, spark.read.parquet(path).schema)
        return spark.read.schema(schema).parquet(path)
    if fmt == "json":
        return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    if fmt == "csv":
        return _read_csv(spark, path, schema)
    raise ValueError(f"unsupported input format {fmt!r}")


#: CSV layout: a header, values kept verbatim (no trimming), ``\N`` for
#: null so that a quoted empty string stays an empty string, and quoted
#: values may span lines.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def _nested(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ArrayType, T.MapType, T.StructType))


def _read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header; nested columns are held as JSON text.

    Flat columns are parsed by the CSV reader with their declared types and
    nested ones by ``from_json``, both in FAILFAST mode, so a value that does
    not fit its type fails the job.  Header names are checked first.
    """
    carrier = T.StructType([
        T.StructField(f.name, T.StringType() if _nested(f.dataType) else f.dataType)
        for f in schema.fields
    ])
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise SchemaMismatch(f"{path}: missing columns {missing}")
    raw = (spark.read.schema(carrier).options(**CSV_OPTIONS).option("mode", "FAILFAST")
           .option("enforceSchema", "false").csv(path))
    return raw.select(*[
        F.from_json(F.col(f.name), f.dataType, {"mode": "FAILFAST"}).alias(f.name)
        if _nested(f.dataType) else F.col(f.name)
        for f in schema.fields
    ])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, nested columns as JSON text (the
    layout ``read_input(..., fmt="csv")`` reads)."""
    df.select(*[
        F.to_json(F.col(f.name), {"timestampFormat": TIMESTAMP_FORMAT}).alias(f.name)
        if _nested(f.dataType) else F.col(f.name)
        for f in df.schema.fields
    ]).write.options(**CSV_OPTIONS).option("timestampFormat", TIMESTAMP_FORMAT).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines, nulls written out and timestamps with
    microseconds (the layout ``read_input(..., fmt="json")`` reads)."""
    (df.write.option("ignoreNullFields", "false")
     .option("timestampFormat", TIMESTAMP_FORMAT).json(path))


def load_inputs(spark: SparkSession, root: str,
                names: list[str] | None = None, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All named inputs (default: the five) keyed by name."""
    return {n: read_input(spark, root, n, fmt=fmt) for n in (names or list(SCHEMAS))}


def register_views(spark: SparkSession, root: str, fmt: str = "parquet",
                   prefix: str = "") -> list[str]:
    """Register the five inputs (declared schemas, checked) as temporary
    views named ``<prefix><name>`` so they can be queried with
    ``spark.sql``; returns the view names."""
    names = []
    for name, df in load_inputs(spark, root, fmt=fmt).items():
        df.createOrReplaceTempView(f"{prefix}{name}")
        names.append(f"{prefix}{name}")
    return names


# --- other representations -------------------------------------------------

def _entries_type(mt: T.MapType) -> T.ArrayType:
    return T.ArrayType(
        T.StructType([T.StructField("key", mt.keyType, False),
                      T.StructField("value", mt.valueType)])
    )


def _map_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.MapType)]


def _entries_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField(f.name, _entries_type(f.dataType), f.nullable)
        if isinstance(f.dataType, T.MapType) else f
        for f in schema.fields
    ])


def _as_entries(value):
    if value is None:
        return None
    if isinstance(value, Mapping):
        return list(value.items())
    return [tuple(kv) for kv in value]


def _plain(value):
    """Nested numpy arrays (as produced by Arrow-to-pandas) to lists."""
    import numpy as np

    if isinstance(value, np.ndarray):
        return [_plain(v) for v in value.tolist()]
    if isinstance(value, (list, tuple)):
        return type(value)(_plain(v) for v in value)
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    return value


def _missing(value) -> bool:
    """pandas stores a missing value as NaN, NaT or NA; it is a null in the
    table."""
    import math

    import pandas as pd

    if value is None or value is pd.NA or value is pd.NaT:
        return True
    return isinstance(value, float) and math.isnan(value)


def _rebuild_maps(df: DataFrame, schema: T.StructType) -> DataFrame:
    maps = set(_map_columns(schema))
    return df.select(*[
        F.map_from_entries(F.col(f.name)).cast(f.dataType).alias(f.name)
        if f.name in maps else F.col(f.name)
        for f in schema.fields
    ])


def adapt_input(spark: SparkSession, data, schema: T.StructType) -> DataFrame:
    """Return ``data`` as a DataFrame with ``schema``.

    Accepted: a DataFrame (checked and projected), an RDD of row tuples or
    ``Row`` objects (converted on the executors), a pandas-on-Spark frame
    (already distributed), or a local pandas frame (which by nature lives on
    the driver).  Map values may be dicts or lists of (key, value) pairs;
    they travel as entry lists and are rebuilt with ``map_from_entries`` so
    the delivered entry order survives.  In a pandas frame a missing number
    is NaN, so top-level NaN values from pandas become nulls.
    """
    from pyspark import RDD

    if isinstance(data, DataFrame):
        check_schema("input", schema, data.schema)
        return data.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    maps = _map_columns(schema)
    positions = [i for i, f in enumerate(schema.fields) if f.name in maps]
    carrier = _entries_schema(schema)

    if isinstance(data, RDD):
        def to_entries(row):
            # Self-contained so executors need nothing beyond the standard
            # library to run it.
            values = list(row)
            for i in positions:
                v = values[i]
                if v is not None:
                    v = list(v.items()) if hasattr(v, "items") else [tuple(kv) for kv in v]
                values[i] = v
            return tuple(values)

        return _rebuild_maps(spark.createDataFrame(data.map(to_entries), carrier), schema)

    try:
        import pyspark.pandas as ps

        if isinstance(data, ps.DataFrame):
            return adapt_input(spark, data.to_spark(), schema)
    except ImportError:
        pass

    import pandas as pd

    if isinstance(data, pd.DataFrame):
        missing = [f.name for f in schema.fields if f.name not in data.columns]
        if missing:
            raise SchemaMismatch(f"input: missing columns {missing}")
        local = data[[f.name for f in schema.fields]].copy()
        for name in local.columns:
            if local[name].dtype == object:
                local[name] = local[name].map(_plain)
        for name in maps:
            local[name] = local[name].map(_as_entries)
        integral = [isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
                    for f in schema.fields]
        rows = [tuple(None if _missing(v) else int(v) if whole and isinstance(v, float) else v
                      for v, whole in zip(r, integral))
                for r in local.itertuples(index=False, name=None)]
        return _rebuild_maps(spark.createDataFrame(rows, carrier), schema)

    raise TypeError(f"cannot adapt {type(data).__name__} into a DataFrame")
