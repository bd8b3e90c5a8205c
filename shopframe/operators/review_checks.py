"""Checks of raw reviews against what their table promises."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.operators.skew import salted_join
from shopframe.sources.storage import write_parquet

#: What is wrong with a row, by reason, in the order in which reasons are
#: listed.  A condition that is null counts as met: the value is missing.
_WRONG = {
    "rating": "overall is not null and overall not in (1, 2, 3, 4, 5)",
    "helpful": "not (size(helpful) = 2 and get(helpful, 0) >= 0 and get(helpful, 0) <= get(helpful, 1))",
    "date": """not (unixReviewTime % 86400 = 0 and reviewTime = format_string('%02d %d, %04d',
        month(_day), day(_day), year(_day)))""",
    "arrival": "unix_seconds(ingestedAt) < unixReviewTime",
    "product": "asin is null or _unknown is not null",
}


def _reasons() -> Column:
    found = [F.when(F.coalesce(F.expr(wrong), F.lit(True)), F.lit(reason)) for reason, wrong in _WRONG.items()]
    return F.array_compact(F.array(*found))


def with_reasons(review: DataFrame, product: DataFrame, path: str) -> DataFrame:
    """``review`` with ``reasons``, empty for sound rows.

    * ``rating``: not 1 to 5 stars; a review without a rating is sound.
    * ``helpful``: not two numbers of which the first is within the second.
    * ``date``: the time is not midnight UTC, or the written date is another.
    * ``arrival``: it arrived before it was written.
    * ``product``: no product has exactly this ``asin``.

    No value stops the job: times beyond the calendar fail as dates.  Reviews are
    not joined with the catalogue itself but with the ids that it lacks, written
    to ``path``: as long as these are few, no review text is shuffled.
    """
    lacking = review.select("asin").distinct().join(product.select("asin"), "asin", "left_anti")
    unknown = write_parquet(lacking.withColumn("_unknown", F.lit(True)), path)
    looked_up = salted_join(review, unknown, "asin", "left", salt_columns=["reviewerID", "unixReviewTime"])
    day = F.expr("date_from_unix_date(try_cast(floor(unixReviewTime / 86400) as int))")
    return looked_up.withColumn("_day", day).select(*review.columns, _reasons().alias("reasons"))
