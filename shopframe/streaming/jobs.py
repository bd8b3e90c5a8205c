"""Streaming jobs over the review feed.

Every job takes the folder the review files land in, a checkpoint folder
and an output folder.  ``run_*`` functions start the query; with
``available_now=True`` (the default) they process everything that has
arrived, in as many micro-batches as the trigger allows, and stop, so they
can be scheduled like batch jobs and resumed from the checkpoint later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopframe.operators.reviews import (
    KEY,
    REVIEW_COLUMNS,
    latest_order,
    latest_per_key,
    row_digest,
)
from shopframe.sources.schemas import REVIEW
from shopframe.streaming.epochlog import EpochLog

RATING_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("reviews", T.LongType()),
    T.StructField("countRating", T.LongType()),
    T.StructField("meanRating", T.DoubleType()),
])

DAILY_SCHEMA = T.StructType([
    T.StructField("review_date", T.DateType()),
    T.StructField("reviews", T.LongType()),
])


def _start(df: DataFrame, checkpoint: str, mode: str, batch_fn=None, path: str | None = None,
           available_now: bool = True):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").start(path)


def _finish(query, available_now: bool):
    if available_now:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


# --- running rating aggregates ---------------------------------------------------

def rating_log(output: str) -> EpochLog:
    return EpochLog(output, RATING_SCHEMA, ["asin"])


def run_rating_aggregation(stream: DataFrame, checkpoint: str, output: str,
                           available_now: bool = True):
    """Running ``reviews, countRating, meanRating`` per product.

    A stateful aggregation in update mode: each micro-batch emits only the
    products whose aggregates changed, and they are appended to the
    per-batch log.  The state store (not the log) holds the totals, so a
    restart continues from the checkpointed state.
    """
    agg = stream.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("overall").alias("countRating"),
        F.avg("overall").alias("meanRating"))
    return _finish(_start(agg, checkpoint, "update", rating_log(output).write,
                          available_now=available_now), available_now)


# --- reviews per day ---------------------------------------------------------------

def daily_log(output: str) -> EpochLog:
    return EpochLog(output, DAILY_SCHEMA, ["review_date"])


def run_daily_counts(stream: DataFrame, checkpoint: str, output: str,
                     lateness: str = "30 days", available_now: bool = True):
    """Reviews per UTC review day with an event-time watermark.

    Rows whose review time is older than the watermark (the newest review
    time seen minus ``lateness``) are dropped by Spark and a day's state is
    released once the watermark passes its end, so state stays bounded by
    the lateness window.  Update mode emits every changed day each batch; a
    day's count is final once the watermark has passed its end.  (Append
    mode would emit only closed days, leaving the newest ``lateness`` worth
    of days out of the table until later data arrives.)
    """
    events = stream.withColumn("_t", F.timestamp_seconds("unixReviewTime")).withWatermark("_t", lateness)
    counts = events.groupBy(F.window("_t", "1 day")).agg(F.count(F.lit(1)).alias("reviews"))
    out = counts.select(
        F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
        .alias("review_date"),
        "reviews")
    return _finish(_start(out, checkpoint, "update", daily_log(output).write,
                          available_now=available_now), available_now)


# --- exact-copy removal ----------------------------------------------------------

def run_review_dedup(stream: DataFrame, checkpoint: str, output: str,
                     available_now: bool = True):
    """Emit each distinct review row once, at its first arrival.

    Files may arrive in any order, so there is no watermark: it would drop
    rows older than those already seen.  The state thus keeps every distinct
    row, by its digest (32 bytes) rather than by the row itself, whose text
    can run to many kilobytes.  The parquet sink commits each batch exactly once through
    its metadata log.
    """
    deduped = (stream.withColumn("_digest", row_digest(REVIEW_COLUMNS))
               .dropDuplicates(["_digest"])
               .select(*REVIEW_COLUMNS))
    return _finish(_start(deduped, checkpoint, "append", path=output,
                          available_now=available_now), available_now)


# --- upsert of the latest review per reviewer and product -------------------------

def merged_log(output: str) -> EpochLog:
    return EpochLog(output, REVIEW, KEY, order=latest_order)


#: Running per-product totals kept by the incremental feature job.
TOTALS_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("reviews", T.LongType()),
    T.StructField("countRating", T.LongType()),
    T.StructField("sumRating", T.DoubleType()),
])


def feature_log(output: str) -> EpochLog:
    return EpochLog(output, TOTALS_SCHEMA, ["asin"])


def rating_features(totals: DataFrame) -> DataFrame:
    """``asin, reviews, countRating, meanRating`` from running totals."""
    return totals.select(
        "asin", "reviews", "countRating",
        (F.col("sumRating") / F.nullif(F.col("countRating"), F.lit(0))).alias("meanRating"))


def merge_batch(batch: DataFrame, epoch_id: int, merged: EpochLog) -> DataFrame:
    """Reduce a batch to one winning row per key and add it to the log.

    The winner order is a total order on rows, so merging is associative,
    commutative and idempotent: batch sizes and replays do not matter.
    """
    reduced = latest_per_key(batch)
    merged.write(reduced, epoch_id)
    return reduced


def run_upsert_merge(stream: DataFrame, checkpoint: str, output: str,
                     available_now: bool = True):
    """Keep ``output`` holding each reviewer's latest review of each product."""
    merged = merged_log(output)
    return _finish(_start(stream, checkpoint, "append",
                          lambda b, e: merge_batch(b, e, merged),
                          available_now=available_now), available_now)


def rating_features_from(merged: DataFrame) -> DataFrame:
    """Batch computation of the same features over a merged table."""
    return merged.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("overall").alias("countRating"),
        F.avg("overall").alias("meanRating"))


def _totals(rows: DataFrame, sign: int) -> DataFrame:
    return rows.groupBy("asin").agg(
        (F.count(F.lit(1)) * sign).alias("reviews"),
        (F.count("overall") * sign).alias("countRating"),
        (F.coalesce(F.sum("overall"), F.lit(0.0)) * sign).alias("sumRating"))


def update_totals(batch: DataFrame, epoch_id: int, merged: EpochLog, totals: EpochLog) -> None:
    """Merge one batch and add its effect to the per-product totals.

    For the keys in the batch, the previous winners (as of the batch before)
    are compared with the winners after it; their difference per product is
    added to the stored totals, so a re-submission replaces the earlier
    rating.  The work is proportional to the batch, not to the table: a
    popular product touched by every batch costs only its new rows.  Reading
    state "as of the batch before" makes a replay recompute the same result.
    """
    spark = batch.sparkSession
    reduced = latest_per_key(batch)
    before = merged.current(spark, upto=epoch_id - 1, only=reduced.select(*KEY))
    merged.write(reduced, epoch_id)
    after = latest_per_key(before.unionByName(reduced))
    delta = _totals(after, 1).unionByName(_totals(before, -1))
    previous = totals.current(spark, upto=epoch_id - 1, only=delta.select("asin").distinct())
    updated = previous.unionByName(delta).groupBy("asin").agg(
        F.sum("reviews").alias("reviews"), F.sum("countRating").alias("countRating"),
        F.sum("sumRating").alias("sumRating"))
    totals.write(updated, epoch_id)


def run_incremental_features(stream: DataFrame, checkpoint: str, merged_output: str,
                             feature_output: str, available_now: bool = True):
    """Per-product rating features kept current as merged reviews arrive.

    Each batch is upserted into the merged table and its effect on the
    per-product totals is applied as a difference (``update_totals``); read
    the features with ``rating_features(feature_log(out).current(spark))``.
    """
    merged = merged_log(merged_output)
    totals = feature_log(feature_output)
    return _finish(_start(stream, checkpoint, "append",
                          lambda b, e: update_totals(b, e, merged, totals),
                          available_now=available_now), available_now)
