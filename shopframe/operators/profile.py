"""Column profiles and order statistics, each computed in as few passes as
possible.

A report asks for many statistics of a table; computing each with its own
action rescans the input every time.  ``profile_aggs`` returns aggregate
expressions so a whole report is one ``agg`` (one scan, partial aggregation
on every partition, one tiny final merge).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_aggs(name: str, column: Column | None = None) -> list[Column]:
    """``mean_<name>``, ``variance_<name>`` (sample, n-1) and
    ``numNulls_<name>`` of a column, as aggregate expressions."""
    c = F.col(name) if column is None else column
    return [
        F.avg(c).alias(f"mean_{name}"),
        F.var_samp(c).alias(f"variance_{name}"),
        F.count_if(c.isNull()).alias(f"numNulls_{name}"),
    ]


def row_count(alias: str = "count_total") -> Column:
    return F.count(F.lit(1)).alias(alias)


def comparable(column: Column, dtype: T.DataType) -> Column:
    """A value that compares like ``column`` but can be grouped and counted.

    Maps cannot be compared in Spark; their entry arrays can, and keep the
    stored entry order, so two maps are equal only with equal entries in the
    same order.
    """
    if isinstance(dtype, T.MapType):
        return F.map_entries(column)
    return column


def distinct_count(column: Column, dtype: T.DataType) -> Column:
    """Exact number of distinct non-null values, as an aggregate.

    Strings are counted by their SHA-256 digest (32 bytes), so counting the
    distinct review texts shuffles digests, not the texts.
    """
    if isinstance(dtype, T.StringType):
        return F.count_distinct(F.unhex(F.sha2(column, 256)))
    return F.count_distinct(comparable(column, dtype))


def column_profile(df: DataFrame, columns: Sequence[str],
                   numeric: Sequence[str] = ()) -> DataFrame:
    """One row per column: ``column_name, row_count, null_count,
    distinct_count, mean, variance``.

    All statistics come from a single aggregation.  Exact distinct counts are
    planned by Spark as one expanded aggregation whose map-side partial step
    removes repeated values before the shuffle, so a hot value costs one row
    per partition, not one row per occurrence.  Strings travel as
    digests (see ``distinct_count``).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(columns):
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        aggs.append(distinct_count(c, types[name]).alias(f"_d{i}"))
        if name in numeric:
            x = c.cast("double")
            aggs.append(F.avg(x).alias(f"_m{i}"))
            aggs.append(F.var_samp(x).alias(f"_v{i}"))
    stats = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("_rows").alias("row_count"),
            F.col(f"_n{i}").alias("null_count"),
            F.col(f"_d{i}").alias("distinct_count"),
            (F.col(f"_m{i}") if name in numeric else F.lit(None).cast("double")).alias("mean"),
            (F.col(f"_v{i}") if name in numeric else F.lit(None).cast("double")).alias("variance"),
        )
        for i, name in enumerate(columns)
    ]
    return stats.select(F.inline(F.array(*rows)))


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float],
                     relative_error: float = 0.01) -> DataFrame:
    """One row: ``n`` and ``quantiles`` (array aligned with
    ``probabilities``) of the non-null, non-NaN values of ``column``.

    Uses Spark's mergeable quantile sketch: each partition summarises its
    values and only the summaries are combined, so the cost is one scan.
    Each returned value is observed and its rank is within
    ``relative_error * n`` of the requested rank.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    v = _clean(column)
    return df.agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, list(probabilities), accuracy).alias("quantiles"),
    )


def _clean(column: str) -> Column:
    c = F.col(column).cast("double")
    return F.when(~F.isnan(c), c)


def exact_lower_quantile(df: DataFrame, column: str, p: float = 0.5,
                         bracket_accuracy: int = 10_000) -> DataFrame:
    """One row: ``n`` and ``value`` = the smallest observed value ``v`` with
    at least ``p * n`` values ``<= v`` (no interpolation; for 1, 2, 3, 4
    and ``p = 0.5`` it is 2).  Nulls and NaN are excluded.

    The exact answer needs a global order, but not a global sort: a sketch
    pass brackets the target rank between two observed values, and only the
    values inside that narrow bracket (about ``6 / bracket_accuracy`` of
    the data) are counted by value and ranked.  The bracket is verified with
    exact counts; if the check fails, the full value range is used, so the
    result is always exact.
    """
    spark = df.sparkSession
    v = _clean(column)
    values = df.select(v.alias("v")).where(F.col("v").isNotNull())
    eps = 1.0 / bracket_accuracy
    lo_p, hi_p = max(0.0, p - 3 * eps), min(1.0, p + 3 * eps)
    head = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [lo_p, hi_p], bracket_accuracy).alias("b"),
    ).first()
    n = int(head["n"])
    schema = "n BIGINT, value DOUBLE"
    if n == 0:
        return spark.createDataFrame([(0, None)], schema)
    k = max(1, int(-(-p * n // 1)))  # ceil(p * n), at least the first value

    def select_in(lo: float | None, hi: float | None) -> tuple[int, float | None]:
        inside = F.lit(True)
        if lo is not None:
            inside = inside & (F.col("v") >= F.lit(lo))
        if hi is not None:
            inside = inside & (F.col("v") <= F.lit(hi))
        below = values.where(F.col("v") < F.lit(lo)).count() if lo is not None else 0
        counted = values.where(inside).groupBy("v").agg(F.count(F.lit(1)).alias("c"))
        ranked = counted.withColumn(
            "cum", F.sum("c").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
        )
        hit = ranked.where(F.col("cum") + F.lit(int(below)) >= F.lit(k)).agg(F.min("v")).first()[0]
        return int(below), hit

    lo, hi = head["b"]
    below, hit = select_in(lo, hi)
    widen = 10
    while hit is None or below >= k:
        # The sketch's guarantee makes this rare; widen the bracket tenfold
        # and only rank everything when the bracket already covers most ranks.
        if widen * 6 * eps >= 0.5:
            below, hit = select_in(None, None)
            break
        lo_w, hi_w = values.agg(F.percentile_approx(
            "v", [max(0.0, p - 3 * eps * widen), min(1.0, p + 3 * eps * widen)],
            bracket_accuracy)).first()[0]
        below, hit = select_in(lo_w, hi_w)
        widen *= 10
    return spark.createDataFrame([(n, float(hit))], schema)


def vector_mean(df: DataFrame, column: str) -> DataFrame:
    """One row, ``mean``: the element-wise mean of a vector or
    ``array<double>`` column, as one distributed aggregation."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    c = F.col(column)
    if isinstance(df.schema[column].dataType, T.ArrayType):
        c = array_to_vector(c)
    return df.select(Summarizer.mean(c).alias("_m")).select(vector_to_array("_m").alias("mean"))


def column_profile_sql(table: str, columns: Sequence[str], numeric: Sequence[str] = (),
                       maps: Sequence[str] = ()) -> str:
    """Reference SQL (DuckDB dialect) for ``column_profile`` of ``table``."""
    parts = []
    for name in columns:
        value = f"map_entries({name})" if name in maps else name
        stats = (f"avg({name}), var_samp({name})" if name in numeric
                 else "NULL::DOUBLE, NULL::DOUBLE")
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS null_count, "
            f"count(DISTINCT {value}) AS distinct_count, {stats} FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)
