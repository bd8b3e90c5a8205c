"""Batch entry points over all inputs: curating the raw tables, adapting
other in-memory representations, and running the eight reports with
resume."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe import __version__

from shopframe.plans.reports import REPORTS, TASKS
from shopframe.session import output_root as session_output_root
from shopframe.session import run_id
from shopframe.sources import storage
from shopframe.sources.reports import report_exists, report_path
from shopframe.sources.schemas import PRODUCT, SCHEMAS
from shopframe.sources.tables import adapt_input, input_path, read_input


def curate(spark: SparkSession, data_dir: str, curated_root: str,
           fmt: str = "parquet") -> DataFrame:
    """Read the five inputs with their declared schemas and write each as a
    curated parquet table; ``table_name, rows_read, rows_written``.

    A schema mismatch fails before anything is written.  A run writes into a
    staging folder, which becomes ``<curated_root>/<run id>`` only when all five
    tables are complete, so readers never see part of a run.  A run that fails
    removes its staging folder; what a killed one leaves there is never read,
    and the next run starts afresh.  A finished folder holds
    ``<table>.parquet`` for each input, the layout the jobs read, so
    ``latest_curated_dir`` can be passed to any job as its ``data_dir``.
    """
    from concurrent.futures import ThreadPoolExecutor

    inputs = {name: read_input(spark, data_dir, name, fmt=fmt) for name in SCHEMAS}
    root, run = curated_root.rstrip("/"), run_id()
    staging = f"{root}/_staging/{run}"

    def curate_one(name: str) -> tuple[str, int, int]:
        df = inputs[name]
        target = input_path(staging, name)
        df.write.parquet(target)
        written = spark.read.schema(df.schema).parquet(target).count()
        return name, df.count(), written

    try:
        # The five tables are independent: write them as concurrent jobs.
        with ThreadPoolExecutor(max_workers=len(inputs)) as pool:
            rows = list(pool.map(curate_one, inputs))
        if not storage.rename(spark, staging, f"{root}/{run}"):
            raise FileExistsError(f"curated run {run} already exists")
    except BaseException:
        storage.delete_own(spark, staging)
        raise
    return spark.createDataFrame(rows, "table_name STRING, rows_read BIGINT, rows_written BIGINT")


def latest_curated_dir(spark: SparkSession, curated_root: str) -> str:
    """The newest curated run folder in which all five tables are complete."""
    root = curated_root.rstrip("/")
    for run in reversed(storage.list_dirs(spark, root)):
        folder = f"{root}/{run}"
        if all(storage.is_complete(spark, input_path(folder, n)) for n in SCHEMAS):
            return folder
    raise FileNotFoundError(f"no complete curated run under {curated_root}")


def latest_curated(spark: SparkSession, curated_root: str, name: str) -> DataFrame:
    """Table ``name`` from the newest complete curated run."""
    return read_input(spark, latest_curated_dir(spark, curated_root), name)


def load_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the five inputs under the session's output root."""
    return curate(spark, data_dir, f"{session_output_root(spark)}/curated")


def adapt_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue handed over as a distributed collection of row tuples
    and adapted back into a DataFrame with the product schema.  The tuples
    are built and converted on the executors; nothing passes the driver."""
    product = read_input(spark, data_dir, "product")
    # Map values travel as (key, value) lists: converting a Spark map into a
    # Python dict does not keep the stored entry order.
    carried = product.select(*[
        F.map_entries(f.name).alias(f.name) if f.name in ("salesRank", "related") else F.col(f.name)
        for f in PRODUCT.fields
    ])
    rows = carried.rdd.map(tuple)
    return adapt_input(spark, rows, PRODUCT)


def run_reports(spark: SparkSession, data_dir: str, root: str,
                words: tuple[str | None, str | None, str | None] = (None, None, None),
                parallelism: int = 4) -> DataFrame:
    """Run the eight reports into ``root``, skipping those already complete.

    The reports are independent, so up to ``parallelism`` of them run as
    concurrent Spark jobs.  Every report is renamed into place only after
    Spark commits it, so a stop leaves finished reports and no partial one;
    the next run writes just the missing reports.  Returns ``task, report,
    field_count`` with the number of fields in each written JSON object.
    """
    from concurrent.futures import ThreadPoolExecutor

    def run(name: str) -> None:
        job = REPORTS[name]
        if name == "title_embedding_report":
            job(spark, data_dir, *words, output_root=root)
        else:
            job(spark, data_dir, output_root=root)

    missing = [n for n in REPORTS if not report_exists(spark, root, TASKS[n])]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for future in [pool.submit(run, n) for n in missing]:
            future.result()
    frames = [
        spark.read.text(report_path(root, TASKS[name])).select(
            F.lit(TASKS[name]).alias("task"), F.lit(name).alias("report"),
            F.size(F.json_object_keys("value")).cast("bigint").alias("field_count"))
        for name in REPORTS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def suite_tag(spark: SparkSession, data_dir: str) -> str:
    """Identity of one suite run: the input files and the library version.
    Changed data or code starts a new folder instead of resuming."""
    h = hashlib.sha1(f"{data_dir.rstrip('/')}|{__version__}".encode())
    for name in SCHEMAS:
        h.update(storage.fingerprint(spark, input_path(data_dir, name)).encode())
    return h.hexdigest()[:16]


def report_suite(spark: SparkSession, data_dir: str, output_root: str | None = None,
                 words: tuple[str | None, str | None, str | None] = (None, None, None)) -> DataFrame:
    """The eight reports, with the ten nearest title words of ``words``.

    They go to a folder under ``output_root`` (by default the session's) that
    is fixed per input version and words, so a repeated call resumes instead
    of recomputing."""
    tag = suite_tag(spark, data_dir)
    if any(word is not None for word in words):
        tag += "-" + hashlib.sha1(repr(tuple(words)).encode()).hexdigest()[:8]
    return run_reports(spark, data_dir, f"{output_root or session_output_root(spark)}/report_suite/{tag}", words)


ADAPT_INPUT_SQL = "SELECT * FROM product"

LOAD_DATASETS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM {name}"
    for name in SCHEMAS
)

#: Fields per report JSON object, in task order.
REPORT_FIELDS = {"task_1": 7, "task_2": 7, "task_3": 7, "task_4": 8,
                 "task_5": 5, "task_6": 3, "task_7": 1, "task_8": 5}

REPORT_SUITE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{TASKS[name]}' AS task, '{name}' AS report, "
    f"CAST({REPORT_FIELDS[TASKS[name]]} AS BIGINT) AS field_count"
    for name in REPORTS
)
