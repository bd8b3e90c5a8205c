"""Dense numbers for rows and values, without ranking them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.sources.storage import write_parquet

#: Values are numbered in this many parts; a count of each comes to the driver.
PARTS = 1024


def _numbered_parts(dealt: DataFrame, order: list[Column]) -> DataFrame:
    """``dealt`` with ``number``: rows are numbered by ``order`` within their
    ``_part``; the parts' sizes, summed up, say where each one's numbers begin."""
    starts, at = [], 0
    for part, size in sorted(dealt.groupBy("_part").count().collect()):
        starts.append((part, at))
        at += size
    offsets = dealt.sparkSession.createDataFrame(starts, "_part long, _start long")
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return (dealt.join(F.broadcast(offsets), "_part")
            .withColumn("number", F.col("_start") + place).drop("_part", "_start"))


def ranked(rows: DataFrame, order: list[Column], path: str) -> DataFrame:
    """``rows`` with ``number``, their place (from 0) in ``order``, which must
    not leave ties.  The rows are sorted into ranges, which are written to
    ``path`` and then numbered one by one."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id().cast("long"))
    return _numbered_parts(write_parquet(dealt, path), order)


def numbered(values: DataFrame, column: str, path: str) -> DataFrame:
    """``column`` and ``number`` (0, 1, ...) for each distinct non-null value.

    Values are dealt out by hash and numbered within each part.  The table is
    written to ``path``, so the numbers stay the same whatever is recomputed.
    """
    part = F.pmod(F.xxhash64(column), F.lit(PARTS)).alias("_part")
    dealt = values.select(column, part).where(F.col(column).isNotNull()).distinct()
    return write_parquet(_numbered_parts(dealt, [F.col(column)]), path)
