"""Review hygiene: exact copies, distinct rows and the latest review per
reviewer and product.

Grouping by the whole row gives copies null-safe, element-wise equality
(Spark groups nulls together and compares arrays element by element).  All
of these are aggregations with a map-side partial step, so a row delivered
a million times reaches the shuffle once per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.sources.schemas import REVIEW, TIMESTAMP_FORMAT

REVIEW_COLUMNS = [f.name for f in REVIEW.fields]
KEY = ["reviewerID", "asin"]


def copy_groups(review: DataFrame) -> DataFrame:
    """Every distinct review row with ``copies`` = its number of copies."""
    return review.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def row_digest(columns: list[str] | None = None) -> Column:
    """SHA-256 of a row's values, nulls included, as 32 bytes.  Two rows
    have the same digest exactly when they are copies (SHA-256 collisions
    are not a practical concern)."""
    as_json = F.to_json(F.struct(*(columns or REVIEW_COLUMNS)), {
        "ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT})
    return F.unhex(F.sha2(as_json, 256))


def distinct_reviews(review: DataFrame) -> DataFrame:
    """One row per group of exact copies, columns unchanged."""
    return review.dropDuplicates(REVIEW_COLUMNS)


def latest_order(columns: list[str] | None = None) -> Column:
    """Total order used to pick the winning row of a key: greatest
    ``ingestedAt``, then greatest ``unixReviewTime``, then the remaining
    columns as a deterministic tie-break between differing rows."""
    rest = [c for c in (columns or REVIEW_COLUMNS)
            if c not in ("ingestedAt", "unixReviewTime", *KEY)]
    return F.struct("ingestedAt", "unixReviewTime", *rest, *KEY)


def latest_per_key(review: DataFrame) -> DataFrame:
    """The winning row of every (reviewerID, asin), all columns unchanged.

    ``max`` over a struct whose first fields are the ordering keys is an
    ordinary aggregate, so it combines partially on every partition and is
    associative: merging batches in any grouping gives the same winner.
    """
    won = review.groupBy(*KEY).agg(F.max(latest_order()).alias("_w"))
    return won.select(*[F.col(f"_w.{c}").alias(c) for c in REVIEW_COLUMNS])
