"""Order-insensitive comparison of a DataFrame with reference SQL rows."""

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T


def _norm(v, digits=9):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.timestamp()
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df):
    """Collect with maps as entry lists, which keep their stored order."""
    df = df.select(*[
        F.map_entries(f.name).alias(f.name) if isinstance(f.dataType, T.MapType) else F.col(f.name)
        for f in df.schema.fields
    ])
    return [tuple(r) for r in df.collect()]


def same_rows(got, want, digits=9):
    a = sorted((_norm(tuple(r), digits) for r in got), key=repr)
    b = sorted((_norm(tuple(r), digits) for r in want), key=repr)
    return a == b, a, b


def assert_matches_sql(df, con, sql, digits=9):
    ok, a, b = same_rows(rows_of(df), con.execute(sql).fetchall(), digits)
    if not ok:
        diff = [(x, y) for x, y in zip(a, b) if x != y][:3]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; first differences: {diff}")
