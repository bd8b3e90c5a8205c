"""Idempotent per-batch output for ``foreachBatch`` sinks.

This is the foreachBatch pattern from the Structured Streaming guide (write
each micro-batch keyed by its batch id so a replay is harmless) applied to
plain parquet folders.  Where a table format with MERGE (Delta Lake, Iceberg)
is available, its upsert would take this place; the jobs need only
``write`` and ``current``.

Structured Streaming may run a micro-batch again after a failure, with the
same batch id.  ``EpochLog`` writes each batch to
``<root>/batches/epoch=<id>`` through a staging folder and an atomic
rename, and skips a batch whose folder is already complete, so a replay
changes nothing.

For keyed results (running aggregates, upserted rows) the current table is
the newest version of every key.  ``EpochLog.current`` resolves it with one
aggregation over the log: ``max`` of a struct whose first field is the
ordering (by default the batch id).  The batches are read as one table
partitioned by ``epoch``, so a read only lists and prunes folders.  Every
``compact_every`` batches the current table is written as
``<root>/snapshots/snapshot=<id>``, and reads combine the newest snapshot
with the batches after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopframe.session import run_id
from shopframe.sources import storage


class EpochLog:
    def __init__(self, root: str, schema: T.StructType, keys: list[str],
                 order: Callable[[], Column] | None = None, compact_every: int = 20):
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.order = order
        self.compact_every = compact_every

    @property
    def _batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def _snapshots(self) -> str:
        return f"{self.root}/snapshots"

    # -- writing ---------------------------------------------------------------

    def _commit(self, df: DataFrame, folder: str, name: str) -> None:
        spark = df.sparkSession
        final = f"{folder}/{name}"
        if storage.exists(spark, final):
            return
        staging = f"{self.root}/_staging/{name}-{run_id()}"
        try:
            df.write.parquet(staging)
            if not storage.rename(spark, staging, final) and not storage.exists(spark, final):
                raise OSError(f"could not move {staging} to {final}")
        finally:
            storage.delete_own(spark, staging)

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        """Persist one micro-batch (use as the ``foreachBatch`` function)."""
        cols = [f.name for f in self.schema.fields]
        self._commit(batch.select(*cols), self._batches, f"epoch={epoch_id}")
        if self.compact_every and epoch_id > 0 and epoch_id % self.compact_every == 0:
            spark = batch.sparkSession
            self._commit(self.current(spark, upto=epoch_id), self._snapshots,
                         f"snapshot={epoch_id}")

    # -- reading ---------------------------------------------------------------

    def _snapshot_ids(self, spark: SparkSession) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in storage.list_dirs(spark, self._snapshots)
                      if n.startswith("snapshot="))

    def batches(self, spark: SparkSession, after: int = -1, upto: int | None = None) -> DataFrame:
        """Committed batches with id in ``(after, upto]``, tagged ``_epoch``."""
        if not storage.list_dirs(spark, self._batches):
            return spark.createDataFrame([], self.schema).withColumn("_epoch", F.lit(0).cast("long"))
        schema = T.StructType(self.schema.fields + [T.StructField("epoch", T.LongType())])
        rows = spark.read.schema(schema).option("basePath", self._batches).parquet(self._batches)
        keep = F.col("epoch") > F.lit(after)
        if upto is not None:
            keep = keep & (F.col("epoch") <= F.lit(upto))
        return rows.where(keep).withColumnRenamed("epoch", "_epoch")

    def current(self, spark: SparkSession, upto: int | None = None,
                only: DataFrame | None = None) -> DataFrame:
        """Newest version of every key, from the newest snapshot plus the
        batches after it.

        ``only`` (a DataFrame of key columns, or a subset of them) restricts
        the result to the matching keys; the restriction is applied before
        the rows are grouped, so just those keys' rows are shuffled.
        """
        snaps = [s for s in self._snapshot_ids(spark) if upto is None or s <= upto]
        recent = self.batches(spark, after=snaps[-1] if snaps else -1, upto=upto)
        rows = recent
        if snaps:
            base = (spark.read.schema(self.schema).parquet(f"{self._snapshots}/snapshot={snaps[-1]}")
                    .withColumn("_epoch", F.lit(-1).cast("long")))
            rows = base.unionByName(recent)
        if only is not None:
            rows = rows.join(only, list(only.columns), "left_semi")
        cols = [f.name for f in self.schema.fields]
        rest = [c for c in cols if c not in self.keys]
        first = self.order() if self.order else F.col("_epoch")
        best = rows.groupBy(*self.keys).agg(
            F.max(F.struct(first.alias("_o"), *rest)).alias("_w"))
        return best.select(*self.keys, *[F.col(f"_w.{c}").alias(c) for c in rest]).select(*cols)
