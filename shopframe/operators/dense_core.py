"""The part of a table of pairs in which nobody is rare."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.operators.skew import hot_keys, salted_join
from shopframe.sources.storage import delete_own, write_parquet


def dense_core(pairs: DataFrame, keys: tuple[str, str], least: int, path: str) -> DataFrame:
    """The largest subset of ``pairs`` in which every value of both ``keys``
    that occurs has at least ``least`` rows.

    Rare values of one key go, then those of the other that this made rare,
    until a round removes nothing.  Each round reads what the last one left,
    written below ``path``, so a lost executor costs part of one round; only the
    last round's rows are kept there.  Rows with a null key never go.
    """
    left = f"{path}/round-0"
    rows = write_parquet(pairs, left)
    size = rows.count()
    hot = {key: hot_keys(rows, key) for key in keys}
    for number in count(1):
        fewer = rows
        for key in keys:
            rare = fewer.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") < least).select(key)
            fewer = salted_join(fewer, rare, key, "left_anti", hot=hot[key])
        rows = write_parquet(fewer.select(*pairs.columns), f"{path}/round-{number}")
        delete_own(rows.sparkSession, left)
        left, before, size = f"{path}/round-{number}", size, rows.count()
        if size == before:
            return rows
