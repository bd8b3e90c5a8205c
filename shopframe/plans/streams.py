"""The streaming jobs run over an input folder until caught up.

Each call reads the review files in ``data_dir`` as a stream, processes
everything that has arrived with an ``availableNow`` trigger, and returns
the resulting table.  Checkpoints and outputs go to the ``state`` folder, from
which a later call goes on where the last one stopped; by default that is a
fresh folder under the session's output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.session import new_run_dir
from shopframe.streaming import jobs
from shopframe.streaming.source import review_table_stream


def _dirs(spark: SparkSession, name: str, state: str | None) -> tuple[str, str]:
    root = state or new_run_dir(spark, "streams", name)
    return f"{root}/checkpoint", f"{root}/output"


def streaming_rating_aggregation(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Running rating count and mean per product over the review stream."""
    checkpoint, output = _dirs(spark, "streaming_rating_aggregation", state)
    jobs.run_rating_aggregation(review_table_stream(spark, data_dir), checkpoint, output)
    return jobs.rating_log(output).current(spark)


def streaming_daily_review_counts(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Reviews per review day with a 30-day lateness allowance."""
    checkpoint, output = _dirs(spark, "streaming_daily_review_counts", state)
    jobs.run_daily_counts(review_table_stream(spark, data_dir), checkpoint, output)
    return jobs.daily_log(output).current(spark)


def streaming_review_dedup(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Each distinct review row emitted once."""
    checkpoint, output = _dirs(spark, "streaming_review_dedup", state)
    jobs.run_review_dedup(review_table_stream(spark, data_dir), checkpoint, output)
    return spark.read.parquet(output)


def review_upsert_merge(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """The latest review of every reviewer and product, merged from the
    stream."""
    checkpoint, output = _dirs(spark, "review_upsert_merge", state)
    jobs.run_upsert_merge(review_table_stream(spark, data_dir), checkpoint, output)
    return jobs.merged_log(output).current(spark)


def incremental_rating_features(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Per-product rating features over the merged reviews, maintained per
    batch."""
    checkpoint, output = _dirs(spark, "incremental_rating_features", state)
    jobs.run_incremental_features(review_table_stream(spark, data_dir), checkpoint,
                                  f"{output}/merged", f"{output}/features")
    return jobs.rating_features(jobs.feature_log(f"{output}/features").current(spark))


# --- reference SQL (DuckDB dialect) ------------------------------------------------

STREAMING_RATING_AGGREGATION_SQL = """
SELECT asin, count(*) AS reviews, count(overall) AS countRating, avg(overall) AS meanRating
FROM review GROUP BY asin
"""

#: The input folder is read as one micro-batch, and nothing is late in the
#: first batch, so every row is counted.
STREAMING_DAILY_REVIEW_COUNTS_SQL = """
SELECT CAST(make_timestamp(unixReviewTime * 1000000) AS DATE) AS review_date, count(*) AS reviews
FROM review GROUP BY 1
"""

STREAMING_REVIEW_DEDUP_SQL = """
SELECT DISTINCT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary,
       unixReviewTime, reviewTime, ingestedAt
FROM review
"""

_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reviewerID, asin
        ORDER BY ingestedAt DESC, unixReviewTime DESC, reviewerName DESC NULLS LAST,
                 helpful DESC NULLS LAST, reviewText DESC NULLS LAST, overall DESC NULLS LAST,
                 summary DESC NULLS LAST, reviewTime DESC NULLS LAST) AS rn
    FROM review
) WHERE rn = 1
"""

#: The merged table: ties on arrival and review time are broken by the
#: remaining columns, the same total order the merge uses.
REVIEW_UPSERT_MERGE_SQL = _LATEST_SQL

INCREMENTAL_RATING_FEATURES_SQL = f"""
SELECT asin, count(*) AS reviews, count(overall) AS countRating, avg(overall) AS meanRating
FROM ({_LATEST_SQL}) GROUP BY asin
"""
