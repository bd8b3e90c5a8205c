"""Review hygiene on hand-built rows: copies, re-submissions, winners."""

import datetime as dt

from pyspark.sql import functions as F

from shopframe.operators.reviews import copy_groups, distinct_reviews, latest_per_key, row_digest
from shopframe.sources.schemas import REVIEW

T0 = dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc)


def row(reviewer, asin, rating, text, ingested_days, review_time=1388534400, helpful=(0, 0),
        name="n"):
    # made-up review rows for the test
    return (reviewer, asin, name, list(helpful), text, rating, "s", review_time, "01 1, 2014",
            T0 + dt.timedelta(days=ingested_days))


def frame(spark, rows):
    return spark.createDataFrame(rows, REVIEW)


def test_copies_compare_nulls_and_lists(spark):
    rows = [row("R1", "A", 5.0, None, 0), row("R1", "A", 5.0, None, 0),
            row("R1", "A", 5.0, "", 0), row("R1", "A", 5.0, None, 0, helpful=(1, 2)),
            row("R1", "A", None, None, 0), row("R1", "A", None, None, 0)]
    df = frame(spark, rows)
    groups = sorted(r["copies"] for r in copy_groups(df).collect())
    assert groups == [1, 1, 2, 2]
    assert distinct_reviews(df).count() == 4
    assert df.select(row_digest().alias("d")).distinct().count() == 4


def test_latest_per_key(spark):
    rows = [row("R1", "A", 2.0, "first", 0), row("R1", "A", 4.0, "edit", 3),
            row("R1", "A", 4.0, "edit", 3),
            row("R2", "A", 1.0, "old date", 5, review_time=1388534400),
            row("R2", "A", 3.0, "new date", 5, review_time=1388620800),
            row("R3", "B", None, "only", 1)]
    got = {(r["reviewerID"], r["asin"]): r for r in latest_per_key(frame(spark, rows)).collect()}
    assert len(got) == 3
    assert got[("R1", "A")]["reviewText"] == "edit"
    # tied arrival: the later review date wins
    assert got[("R2", "A")]["overall"] == 3.0
    assert got[("R3", "B")]["overall"] is None


def test_latest_per_key_is_order_free(spark):
    rows = [row(f"R{i % 7}", f"A{i % 3}", float(i % 5 + 1), f"t{i}", i % 11) for i in range(200)]
    df = frame(spark, rows)
    whole = sorted(map(tuple, latest_per_key(df).collect()), key=repr)
    halves = df.randomSplit([0.5, 0.5], seed=1)
    merged = latest_per_key(latest_per_key(halves[0]).unionByName(latest_per_key(halves[1])))
    assert sorted(map(tuple, merged.collect()), key=repr) == whole
    assert latest_per_key(df.where(F.lit(False))).count() == 0


def test_rows_a_microsecond_apart_are_two_versions(spark, small_dir):
    from pyspark.sql import functions as F

    from shopframe.operators.reviews import row_digest

    row = spark.read.parquet(f"{small_dir}/review.parquet").limit(1)
    later = row.withColumn("ingestedAt", F.col("ingestedAt") + F.expr("interval 1 microsecond"))
    assert row.union(later).select(row_digest()).distinct().count() == 2
