"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task.  When a single key
(the hot product, say) carries a third of the rows, that task does a third
of the work.  ``salted_join`` spreads such keys over many tasks:

1. ``hot_keys`` estimates from a row sample which keys hold more rows than a
   shuffle partition's even share.  There can be no more such keys than there
   are partitions, so that many values reach the driver at most.
2. Each hot key gets as many salt buckets as it holds partition shares.  A hot
   row's salt is a hash of its own columns (deterministic, so a recomputed
   partition salts identically); all other rows get salt 0.
3. The lookup rows of the hot keys are replicated once per bucket (in all, at
   most two extra rows per partition); the others keep salt 0.
4. One ordinary shuffle join on ``(key, salt)``.

Every row still takes part: the sample only decides which keys are salted.
Each row meets exactly one copy of its lookup match, so inner, left, semi
and anti joins keep their meaning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALT = "_salt"


def hot_keys(df: DataFrame, key: str, sample_fraction: float = 0.01,
             min_sample_count: int = 100, seed: int = 17) -> dict:
    """Keys that hold more than one shuffle partition's even share of the
    rows, with that number of shares.

    A key seen fewer than ``min_sample_count`` times in the sample is never
    hot: its share would be a guess, and it has few rows for one task.
    """
    sample = df.select(key).sample(fraction=sample_fraction, seed=seed)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    rows = (counts.join(F.broadcast(counts.agg(F.sum("_c").alias("_all"))))
            .withColumn("_shares", F.col("_c") * partitions / F.col("_all"))
            .where(F.col(key).isNotNull() & (F.col("_c") >= min_sample_count) & (F.col("_shares") > 1))
            .collect())
    return {r[key]: r["_shares"] for r in rows}


def salted_join(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner",
                hot: Sequence | Mapping | None = None, buckets: int = 32,
                salt_columns: Sequence[str] | None = None, **hot_options) -> DataFrame:
    """``rows.join(lookup, key, how)`` with the heavy keys of ``rows`` salted.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``: joins in
    which each row of ``rows`` is matched on its own.  ``hot`` gives the keys
    to salt, either as a mapping from key to partition shares (as many
    buckets each) or as a plain list (``buckets`` each); by default they are
    detected with ``hot_keys``.  A hot row's salt hashes ``salt_columns``
    (default: all columns of ``rows`` except maps).
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"salted_join does not support how={how!r}")
    if hot is None:
        hot = hot_keys(rows, key, **hot_options)
    if isinstance(hot, Mapping):
        sizes = {k: max(2, -int(-shares // 1)) for k, shares in hot.items()}
    else:
        sizes = {k: buckets for k in hot}
    if not sizes:
        return rows.join(lookup, key, how)
    count_of = F.create_map(*[x for k, b in sizes.items() for x in (F.lit(k), F.lit(b))])
    n = F.coalesce(F.element_at(count_of, F.col(key)), F.lit(1))
    # Maps cannot be hashed; every other column helps spread a hot key.
    hashable = [f.name for f in rows.schema.fields if not isinstance(f.dataType, T.MapType)]
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in (salt_columns or hashable)]), n)
    salted_rows = rows.withColumn(SALT, spread.cast("int"))
    salted_lookup = lookup.withColumn(SALT, F.explode(F.sequence(F.lit(0), (n - 1).cast("int"))))
    return salted_rows.join(salted_lookup, [key, SALT], how).drop(SALT)
