"""Review audits: per-product and per-reviewer activity, rating
histograms, monthly trends, late arrivals and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.columns import date_of_epoch, month_of_epoch
from shopframe.operators.profile import column_profile, column_profile_sql
from shopframe.operators.reviews import REVIEW_COLUMNS, copy_groups, distinct_reviews, row_digest
from shopframe.operators.skew import hot_keys, salted_join
from shopframe.session import new_run_dir
from shopframe.sources.storage import write_parquet
from shopframe.sources.tables import read_input

LATE_SECONDS = 30 * 86400


def _review(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "review")


def review_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, review_rows, countRating, meanRating`` per reviewed id."""
    return _review(spark, data_dir).groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_rows"), F.count("overall").alias("countRating"),
        F.avg("overall").alias("meanRating"))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, overall, reviews``: histogram of ratings per product."""
    return _review(spark, data_dir).groupBy("asin", "overall").agg(
        F.count(F.lit(1)).alias("reviews"))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, ratings, distinct products and date range per reviewer.

    Distinct products are counted in two aggregations (per reviewer and
    product, then per reviewer), both partially aggregated, so a prolific
    reviewer does not pin one task with all of their rows.
    """
    per_pair = _review(spark, data_dir).groupBy("reviewerID", "asin").agg(
        F.count(F.lit(1)).alias("n"), F.count("overall").alias("r"),
        F.sum("overall").alias("s"), F.min("unixReviewTime").alias("t0"),
        F.max("unixReviewTime").alias("t1"))
    return per_pair.groupBy("reviewerID").agg(
        F.sum("n").alias("reviews"), F.sum("r").alias("rated"),
        (F.sum("s") / F.nullif(F.sum("r"), F.lit(0))).alias("mean_rating"),
        F.count(F.lit(1)).alias("products"),
        F.min("t0").alias("first_review_time"), F.max("t1").alias("last_review_time"))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, month, reviews, countRating, meanRating`` per product and
    UTC review month."""
    review = _review(spark, data_dir)
    return review.groupBy("asin", month_of_epoch("unixReviewTime").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("overall").alias("countRating"),
        F.avg("overall").alias("meanRating"))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """``month, reviews, late, max_delay_days``: rows ingested more than 30
    days after their review date, per UTC review month."""
    review = _review(spark, data_dir)
    delay_us = F.unix_micros("ingestedAt") - F.col("unixReviewTime") * F.lit(1_000_000)
    return (review.select(month_of_epoch("unixReviewTime").alias("month"), delay_us.alias("d"))
            .groupBy("month").agg(
                F.count(F.lit(1)).alias("reviews"),
                F.count_if(F.col("d") > F.lit(LATE_SECONDS * 1_000_000)).alias("late"),
                F.floor(F.max("d") / F.lit(86_400_000_000)).cast("bigint").alias("max_delay_days")))


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows delivered two or more times, with ``copies``."""
    return copy_groups(_review(spark, data_dir)).where(F.col("copies") >= 2)


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the review table with exact copies removed."""
    out = distinct_reviews(_review(spark, data_dir))
    return write_parquet(out, new_run_dir(spark, "tables", "dedup_reviews"))


def resubmitted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer-product pairs with two or more distinct rows: versions,
    first and last arrival, and whether the rating changed.

    Distinct rows are told apart by their digest, so the shuffles carry the
    key, two small columns and 32 bytes per row instead of the review text.
    """
    review = _review(spark, data_dir)
    rows = (review.select("reviewerID", "asin", "ingestedAt", "overall",
                          row_digest().alias("_digest"))
            .groupBy("reviewerID", "asin", "_digest")
            .agg(F.first("ingestedAt").alias("ingestedAt"), F.first("overall").alias("overall")))
    return (rows.groupBy("reviewerID", "asin").agg(
                F.count(F.lit(1)).alias("versions"),
                F.min("ingestedAt").alias("first_ingested_at"),
                F.max("ingestedAt").alias("last_ingested_at"),
                (F.min("overall") != F.max("overall")).alias("_changed"))
            .where(F.col("versions") >= 2)
            .select("reviewerID", "asin", "versions", "first_ingested_at", "last_ingested_at",
                    F.coalesce(F.col("_changed"), F.lit(False)).alias("rating_changed")))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str,
                              rsd: float | None = None) -> DataFrame:
    """``asin, reviews, reviewers`` per reviewed product.

    By default the reviewer count is computed exactly, which meets any error
    allowance: reviews are first reduced per (product, reviewer) and then
    counted per product.  Both steps are partially aggregated, so the hot
    product's rows are spread over all tasks by reviewer; the shuffle
    carries at most one (product, reviewer) pair per partition, which for
    long-tail products is smaller than a per-product sketch would be.  With
    ``rsd`` the count is a HyperLogLog++ estimate with that relative
    standard deviation instead (one aggregation, fixed-size sketches).
    """
    review = _review(spark, data_dir)
    if rsd is not None:
        return review.groupBy("asin").agg(
            F.count(F.lit(1)).alias("reviews"),
            F.approx_count_distinct("reviewerID", float(rsd)).alias("reviewers"))
    per_pair = review.groupBy("asin", "reviewerID").agg(
        F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("asin").agg(
        F.sum("n").alias("reviews"), F.count("reviewerID").alias("reviewers"))


def helpful_vote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, reviews, voted_reviews, helpful_votes, total_votes,
    helpful_share`` per reviewed product.

    ``helpful`` holds ``[helpful votes, total votes]``; the share is the
    helpful votes over all votes of the product's reviews, null when no
    review received a vote.  Repeated rows count each time.
    """
    review = _review(spark, data_dir)
    helpful = F.get(F.col("helpful"), 0).cast("bigint")
    total = F.get(F.col("helpful"), 1).cast("bigint")
    return review.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(total > 0).alias("voted_reviews"),
        F.coalesce(F.sum(helpful), F.lit(0)).alias("helpful_votes"),
        F.coalesce(F.sum(total), F.lit(0)).alias("total_votes"),
    ).withColumn("helpful_share",
                 F.col("helpful_votes") / F.nullif(F.col("total_votes"), F.lit(0)))


def review_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, reviews, empty_texts, mean_length, max_length`` per reviewed
    product: review text length in characters; a null or empty text counts
    as empty and has no length."""
    review = _review(spark, data_dir)
    text = F.col("reviewText")
    length = F.when(text != F.lit(""), F.length(text))
    return review.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(text.isNull() | (text == F.lit(""))).alias("empty_texts"),
        F.avg(length).alias("mean_length"),
        F.max(length).alias("max_length"),
    )


def reviewer_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """``reviewerID, rated, mean_rating, mean_product_rating, bias`` per
    reviewer with at least one rating.

    ``mean_product_rating`` averages, over the reviewer's rated reviews, the
    mean rating of the reviewed product (all its non-null ratings);
    ``bias`` is ``mean_rating - mean_product_rating``, how much more
    generous than average the reviewer is.  Ratings are first reduced per
    (reviewer, product), and the product means are attached with a salted
    join because a popular product has a large share of all reviewers.
    """
    rated = _review(spark, data_dir).where(F.col("overall").isNotNull())
    product_mean = rated.groupBy("asin").agg(F.avg("overall").alias("product_mean"))
    per_pair = rated.groupBy("reviewerID", "asin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s"))
    with_means = salted_join(per_pair, product_mean, "asin", "inner",
                             hot=hot_keys(rated, "asin"))
    return (with_means.groupBy("reviewerID").agg(
                F.sum("n").alias("rated"),
                (F.sum("s") / F.sum("n")).alias("mean_rating"),
                (F.sum(F.col("product_mean") * F.col("n")) / F.sum("n")).alias("mean_product_rating"))
            .withColumn("bias", F.col("mean_rating") - F.col("mean_product_rating")))


def product_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, first_year, last_year, first_year_mean, last_year_mean,
    drift`` per reviewed product.

    Years are UTC review years; the means are over non-null ratings of the
    first and the last year with reviews (null when that year has none);
    ``drift = last_year_mean - first_year_mean``, null when either is null
    or all reviews fall in one year.  Reviews are reduced per (product,
    year) first, so each product reaches the final step as a handful of
    rows.
    """
    review = _review(spark, data_dir)
    per_year = review.groupBy("asin", F.year(date_of_epoch("unixReviewTime")).alias("year")).agg(
        F.avg("overall").alias("mean"))
    first_last = per_year.groupBy("asin").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("mean", "year").alias("first_year_mean"),
        F.max_by("mean", "year").alias("last_year_mean"))
    drift = F.when(F.col("last_year") > F.col("first_year"),
                   F.col("last_year_mean") - F.col("first_year_mean"))
    return first_last.withColumn("drift", drift)


def review_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, distinct values, and mean/variance of ``overall`` and
    ``unixReviewTime``, per review column."""
    return column_profile(_review(spark, data_dir), REVIEW_COLUMNS,
                          numeric=["overall", "unixReviewTime"])


# --- reference SQL (DuckDB dialect) ----------------------------------------------

_MONTH_SQL = "strftime(make_timestamp(unixReviewTime * 1000000), '%Y-%m')"

REVIEW_RATING_STATS_SQL = """
SELECT asin, count(*) AS review_rows, count(overall) AS countRating, avg(overall) AS meanRating
FROM review GROUP BY asin
"""

RATING_DISTRIBUTION_SQL = """
SELECT asin, overall, count(*) AS reviews FROM review GROUP BY asin, overall
"""

REVIEWER_ACTIVITY_SQL = """
SELECT reviewerID, count(*) AS reviews, count(overall) AS rated, avg(overall) AS mean_rating,
       count(DISTINCT asin) AS products, min(unixReviewTime) AS first_review_time,
       max(unixReviewTime) AS last_review_time
FROM review GROUP BY reviewerID
"""

MONTHLY_RATING_TREND_SQL = f"""
SELECT asin, {_MONTH_SQL} AS month, count(*) AS reviews, count(overall) AS countRating,
       avg(overall) AS meanRating
FROM review GROUP BY 1, 2
"""

LATE_ARRIVAL_AUDIT_SQL = f"""
WITH d AS (
    SELECT {_MONTH_SQL} AS month,
           epoch_us(ingestedAt) - unixReviewTime * 1000000 AS d
    FROM review
)
SELECT month, count(*) AS reviews, count(*) FILTER (WHERE d > CAST({LATE_SECONDS} AS BIGINT) * 1000000) AS late,
       CAST(floor(max(d) / 86400000000.0) AS BIGINT) AS max_delay_days
FROM d GROUP BY month
"""

_ALL = ", ".join(REVIEW_COLUMNS)

DUPLICATE_REVIEWS_SQL = f"""
SELECT {_ALL}, count(*) AS copies FROM review GROUP BY ALL HAVING count(*) >= 2
"""

DEDUP_REVIEWS_SQL = f"SELECT DISTINCT {_ALL} FROM review"

RESUBMITTED_REVIEWS_SQL = f"""
SELECT reviewerID, asin, count(*) AS versions, min(ingestedAt) AS first_ingested_at,
       max(ingestedAt) AS last_ingested_at,
       coalesce(min(overall) <> max(overall), false) AS rating_changed
FROM (SELECT DISTINCT {_ALL} FROM review)
GROUP BY reviewerID, asin HAVING count(*) >= 2
"""

APPROX_DISTINCT_REVIEWERS_SQL = """
SELECT asin, count(*) AS reviews, count(DISTINCT reviewerID) AS reviewers
FROM review GROUP BY asin
"""

REVIEW_COLUMN_PROFILE_SQL = column_profile_sql(
    "review", REVIEW_COLUMNS, numeric=["overall", "unixReviewTime"])

HELPFUL_VOTE_SHARES_SQL = """
SELECT asin, count(*) AS reviews, count(*) FILTER (WHERE helpful[2] > 0) AS voted_reviews,
       coalesce(sum(helpful[1]), 0)::BIGINT AS helpful_votes,
       coalesce(sum(helpful[2]), 0)::BIGINT AS total_votes,
       sum(helpful[1]) / NULLIF(sum(helpful[2]), 0) AS helpful_share
FROM review GROUP BY asin
"""

REVIEW_TEXT_PROFILE_SQL = """
SELECT asin, count(*) AS reviews,
       count(*) FILTER (WHERE reviewText IS NULL OR reviewText = '') AS empty_texts,
       avg(CASE WHEN reviewText <> '' THEN length(reviewText) END) AS mean_length,
       max(CASE WHEN reviewText <> '' THEN length(reviewText) END) AS max_length
FROM review GROUP BY asin
"""

REVIEWER_RATING_BIAS_SQL = """
WITH r AS (SELECT reviewerID, asin, overall FROM review WHERE overall IS NOT NULL),
pm AS (SELECT asin, avg(overall) AS product_mean FROM r GROUP BY asin)
SELECT reviewerID, count(*) AS rated, avg(overall) AS mean_rating,
       avg(product_mean) AS mean_product_rating, avg(overall) - avg(product_mean) AS bias
FROM r JOIN pm USING (asin) GROUP BY reviewerID
"""

PRODUCT_RATING_DRIFT_SQL = """
WITH y AS (
    SELECT asin, year(make_timestamp(unixReviewTime * 1000000)) AS year, avg(overall) AS mean
    FROM review GROUP BY 1, 2
)
SELECT asin, CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
       arg_min_null(mean, year) AS first_year_mean, arg_max_null(mean, year) AS last_year_mean,
       CASE WHEN max(year) > min(year) THEN arg_max_null(mean, year) - arg_min_null(mean, year) END AS drift
FROM y GROUP BY asin
"""
