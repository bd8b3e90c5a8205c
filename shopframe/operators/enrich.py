"""Per-product aggregates and the joins that attach them to the catalogue.

Aggregation always happens before a join: reviews are reduced to one row
per product on the map side (partial aggregation), so the hot product
contributes one row per partition to the shuffle instead of all its reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.operators.skew import salted_join


def group_mean_count(df: DataFrame, key: str, value: str,
                     mean_name: str, count_name: str) -> DataFrame:
    """Per key: mean and count of the non-null values (an all-null group
    gives mean null and count 0)."""
    return df.groupBy(key).agg(
        F.avg(value).alias(mean_name), F.count(value).alias(count_name)
    )


def left_enrich(entities: DataFrame, stats: DataFrame, key: str) -> DataFrame:
    """Attach per-key statistics to every entity; entities without a match
    get nulls and statistics for unknown keys are dropped."""
    return entities.join(stats, key, "left")


def reference_edges(df: DataFrame, key: str, refs: Column,
                    ref_name: str = "related_asin") -> DataFrame:
    """One ``(key, ref_name)`` row per element of ``refs``; null and empty
    lists give no rows.  Repeats and self references are kept."""
    return df.select(F.col(key), F.explode(refs).alias(ref_name))


def related_mean(entities: DataFrame, key: str, refs: Column,
                 lookup: DataFrame, lookup_key: str, value: str,
                 mean_name: str, count_name: str | None = None,
                 **hot_options) -> DataFrame:
    """Mean of ``value`` over each entity's references, one term per
    occurrence (repeats weigh, self references count).

    References that resolve to no lookup row, or to a null value, are
    skipped; the mean is null when none resolves.  ``lookup_key`` must be
    unique in ``lookup``.  Returns the entity columns plus ``mean_name``
    and, if requested, ``count_name`` (resolved occurrences, 0 when none).

    The reference edges are joined to the lookup with ``salted_join``
    because popular products appear in a large share of all lists.
    """
    edges = reference_edges(entities, key, refs, "_ref")
    values = lookup.select(
        F.col(lookup_key).alias("_ref"), F.col(value).alias("_val")
    ).where(F.col("_val").isNotNull())
    resolved = salted_join(edges, values, "_ref", "inner", **hot_options)
    aggs = [F.avg("_val").alias(mean_name)]
    if count_name:
        aggs.append(F.count("_val").alias(count_name))
    means = resolved.groupBy(key).agg(*aggs)
    out = entities.join(means, key, "left")
    if count_name:
        out = out.withColumn(count_name, F.coalesce(F.col(count_name), F.lit(0)))
    return out
