"""Aggregates that know only the past, and splits of rows by time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds that are summed up before they are summed over; about twelve days.
TIME_RANGE = 1 << 20


def prior_totals(rows: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """``key``, ``time``, ``prior_count`` and ``prior_sum``: the rows of the
    same key with a strictly smaller time, and the sum of their values.

    Rows are first reduced per key and time.  The running sums then go over
    time ranges of a key, and within each range over its times, so that no task
    has to hold the whole history of a busy key.
    """
    span = F.floor(F.col(time) / TIME_RANGE).alias("_range")
    moments = rows.groupBy(key, span, time).agg(F.count(value).alias("_n"), F.sum(value).alias("_s"))
    ranges = moments.groupBy(key, "_range").agg(F.sum("_n").alias("_rn"), F.sum("_s").alias("_rs"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    past_ranges = before.partitionBy(key).orderBy("_range")
    carried = ranges.select(key, "_range", F.sum("_rn").over(past_ranges).alias("_cn"),
                            F.sum("_rs").over(past_ranges).alias("_cs"))
    within = before.partitionBy(key, "_range").orderBy(time)

    def total(column: str, carry: str):
        return F.coalesce(F.sum(column).over(within), F.lit(0)) + F.coalesce(F.col(carry), F.lit(0))

    return moments.join(carried, [key, "_range"]).select(
        key, time, total("_n", "_cn").alias("prior_count"), total("_s", "_cs").alias("prior_sum"))


def rating_history(review: DataFrame) -> DataFrame:
    """``asin``, ``day``, ``countRating`` and ``meanRating``: what a product
    showed at the end of every UTC day on which reviews of it arrived.

    A reviewer counts with the latest row that had arrived by then.  So each
    reviewer's rows are reduced to one per day, and that to what it changes in
    the product's count and sum; running totals of the changes give every day's
    state.  Only these daily changes of a product meet in one task, never its
    reviews.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingestedAt") / 86400).cast("int")).alias("day")
    newest = F.max(F.struct("ingestedAt", "unixReviewTime", "overall"))["overall"].alias("now")
    last = F.lag("now").over(Window.partitionBy("asin", "reviewerID").orderBy("day"))
    shown = review.groupBy("asin", "reviewerID", day).agg(newest).withColumn("last", last)

    def change(value):
        return F.sum(value("now") - value("last"))

    changes = shown.groupBy("asin", "day").agg(
        change(lambda column: F.col(column).isNotNull().cast("long")).alias("_n"),
        change(lambda column: F.coalesce(column, F.lit(0.0))).alias("_s"))
    so_far = Window.partitionBy("asin").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (changes.select("asin", "day", F.sum("_n").over(so_far).alias("countRating"), F.sum("_s").over(so_far).alias("_s"))
            .select("asin", "day", "countRating",
                    F.when(F.col("countRating") > 0, F.col("_s") / F.col("countRating")).alias("meanRating")))


def time_at_share(rows: DataFrame, time: str, percent: int) -> int | None:
    """The smallest time with at least ``percent`` of the rows at or before it.

    Counts come to the driver per day, then per second of one day.  None
    without rows.
    """
    def first_to_reach(counts: DataFrame, reached: int) -> tuple[int | None, int]:
        for row in sorted(counts.collect()):
            if 100 * (reached + row[1]) >= percent * total:
                return row[0], reached
            reached += row[1]
        return None, reached

    day = F.floor(F.col(time) / 86400)
    total = rows.count()
    if not total:
        return None
    chosen, before = first_to_reach(rows.groupBy(day.alias("day")).count(), 0)
    return first_to_reach(rows.where(day == chosen).groupBy(time).count(), before)[0]
