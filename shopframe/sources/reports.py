"""Writing one-row reports as JSON objects under an output root.

A report is written to a staging folder and renamed into ``<root>/<name>``
only once Spark has committed it, so ``<root>/<name>`` is either absent or
complete; a stopped run never leaves a half-written report under that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.session import run_id
from shopframe.sources import storage


def report_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def report_exists(spark: SparkSession, root: str, name: str) -> bool:
    return storage.is_complete(spark, report_path(root, name))


def save_report(report: DataFrame, root: str, name: str) -> DataFrame:
    """Write a (one-row) report as JSON named ``name`` under ``root``.

    Null fields are written as JSON nulls, so every field appears in the
    object.  Returns the report read back from the written file with the
    report's own schema.
    """
    spark = report.sparkSession
    final = report_path(root, name)
    staging = f"{root.rstrip('/')}/_staging/{name}-{run_id()}"
    try:
        report.coalesce(1).write.option("ignoreNullFields", "false").json(staging)
        if not storage.rename(spark, staging, final):
            raise FileExistsError(f"report {final} already exists")
    except BaseException:
        storage.delete_own(spark, staging)
        raise
    return read_report(spark, root, name, report.schema)


def read_report(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(report_path(root, name))
