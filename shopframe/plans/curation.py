"""Tables that other jobs build on: sound reviews, ratings as they stood, and
the ratings dense enough to train recommenders on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators.dense_core import dense_core
from shopframe.operators.history import rating_history
from shopframe.operators.review_checks import with_reasons
from shopframe.operators.reviews import KEY
from shopframe.session import new_run_dir
from shopframe.sources.storage import write_parquet
from shopframe.sources.tables import read_input

#: Reviews that a reviewer or product needs to belong to the dense core.
CORE_REVIEWS = 5


def split_reviews(review: DataFrame, product: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Sound reviews and failing ones, the latter with their ``reasons``,
    written to ``<path>/review.parquet`` and ``<path>/quarantine.parquet``.

    ``path`` can be passed to the jobs on reviews as their ``data_dir``.  Every
    row of ``review`` is in exactly one of the two tables.
    """
    checked = with_reasons(review, product, f"{path}/unknown_products")
    failing = F.size("reasons") > 0
    return (write_parquet(checked.where(~failing).drop("reasons"), f"{path}/review.parquet"),
            write_parquet(checked.where(failing), f"{path}/quarantine.parquet"))


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set reviews aside that break their table's promises, each with its
    reasons, and write the sound ones as a clean table."""
    return split_reviews(read_input(spark, data_dir, "review"), read_input(spark, data_dir, "product"),
                         new_run_dir(spark, "tables", "checked_reviews"))[1]


def product_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating each product showed at the end of every day, written as a
    table, so that past states can be looked up without hindsight."""
    return write_parquet(rating_history(read_input(spark, data_dir, "review")),
                         new_run_dir(spark, "tables", "product_rating_history"))


def dense_core_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest reviews among reviewers and products that all have at least
    five of them: the usual training set for recommenders."""
    newest = F.max(F.struct("ingestedAt", "unixReviewTime", "overall")).alias("newest")
    latest = (read_input(spark, data_dir, "review").groupBy(*KEY).agg(newest)
              .select(*KEY, "newest.overall", "newest.unixReviewTime"))
    return dense_core(latest, ("reviewerID", "asin"), CORE_REVIEWS, new_run_dir(spark, "dense_core_reviews"))


# --- reference SQL (DuckDB dialect) -----------------------------------------------------

REVIEW_QUARANTINE_SQL = """
WITH checked AS (
    SELECT *, make_timestamp(unixReviewTime * 1000000) AS written, list_filter([
        CASE WHEN overall NOT IN (1, 2, 3, 4, 5) THEN 'rating' END,
        CASE WHEN NOT coalesce(len(helpful) = 2 AND 0 <= helpful[1] AND helpful[1] <= helpful[2], false) THEN 'helpful' END,
        CASE WHEN unixReviewTime % 86400 <> 0 OR reviewTime <> strftime(written, '%m %-d, %Y') THEN 'date' END,
        CASE WHEN epoch_us(ingestedAt) < unixReviewTime * 1000000 THEN 'arrival' END,
        CASE WHEN asin NOT IN (SELECT asin FROM product) THEN 'product' END], lambda reason: reason IS NOT NULL) AS reasons
    FROM review
)
SELECT * EXCLUDE (written) FROM checked WHERE len(reasons) > 0
"""

PRODUCT_RATING_HISTORY_SQL = """
WITH arrived AS (SELECT *, CAST(ingestedAt AT TIME ZONE 'UTC' AS DATE) AS day FROM review),
days AS (SELECT DISTINCT asin, day FROM arrived),
known AS (
    SELECT d.asin, d.day, a.overall, row_number() OVER (
        PARTITION BY d.asin, d.day, a.reviewerID
        ORDER BY a.ingestedAt DESC, a.unixReviewTime DESC, a.overall DESC NULLS LAST) AS place
    FROM days d JOIN arrived a ON a.asin = d.asin AND a.day <= d.day
)
SELECT asin, day, count(overall) AS countRating, avg(overall) AS meanRating FROM known WHERE place = 1 GROUP BY asin, day
"""
