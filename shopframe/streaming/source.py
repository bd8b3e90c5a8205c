"""The review feed as a streaming DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.sources.schemas import REVIEW
from shopframe.sources.storage import is_dir
from shopframe.sources.tables import input_path


def review_stream(spark: SparkSession, folder: str, glob: str = "review*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Review files landing in ``folder`` (matching ``glob``), read with the
    declared review schema.  Files are picked up in arrival order; each
    micro-batch takes up to ``max_files_per_trigger`` new files."""
    reader = spark.readStream.schema(REVIEW).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def review_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``review`` table of an input folder as a stream, be it one file or
    a folder of part files."""
    path = input_path(data_dir, "review")
    if is_dir(spark, path):
        return review_stream(spark, path, "*.parquet")
    folder, _, name = path.rpartition("/")
    return review_stream(spark, folder, name)
