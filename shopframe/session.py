"""Session defaults and the shared folder that jobs write into.

Jobs never invent a machine-local scratch path.  Everything they persist
(reports, feature tables, stream checkpoints) goes under the shared folder
the cluster names in ``spark.checkpoint.dir``, or under
``shopframe.output.root`` when that is set.
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "shopframe.output.root"
#: Where a local session remembers the folder it made for itself.
LOCAL_CONF = "shopframe.local.dir"

#: Settings the jobs are tuned for.  Adaptive execution coalesces small
#: shuffle partitions, splits skewed join partitions and switches a join to
#: broadcast only after measuring the side at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shopframe", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    A local session (``local[...]`` master, one process) without the setting
    gets a fresh folder of its own; a cluster session must name one that
    every executor can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path and re.match(r"local($|\[)", spark.sparkContext.master):
        path = spark.conf.get(LOCAL_CONF, None) or tempfile.mkdtemp(prefix="shopframe-")
        spark.conf.set(LOCAL_CONF, path)
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach, or set shopframe.output.root"
        )
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root for job outputs: ``shopframe.output.root`` or a subfolder of the
    shared checkpoint folder."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    return (root or f"{shared_dir(spark)}/shopframe").rstrip("/")


def run_id() -> str:
    """Sortable, unique id for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the output root for one run of a job."""
    return "/".join([output_root(spark), *parts, run_id()])


def tune_for_input(spark: SparkSession, data_dir: str, names=None,
                   target_partition_bytes: int = 256 << 20, expansion: float = 3.0) -> int:
    """Size shuffles for the inputs under ``data_dir``.

    Sets ``spark.sql.shuffle.partitions`` so that a shuffle of the whole
    (decompressed, ``expansion`` times the files) input gives partitions of
    about ``target_partition_bytes``, never fewer than the cluster's default
    parallelism, and tells adaptive execution the same target so it
    coalesces smaller shuffles.  Returns the partition count.
    """
    from shopframe.sources.schemas import SCHEMAS
    from shopframe.sources.storage import size_of
    from shopframe.sources.tables import input_path

    total = sum(size_of(spark, input_path(data_dir, n)) for n in (names or SCHEMAS))
    parts = max(spark.sparkContext.defaultParallelism,
                int(-(-total * expansion // target_partition_bytes)))
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_partition_bytes))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(min(target_partition_bytes, 512 << 20)))
    return parts
