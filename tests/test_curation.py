"""Curated review tables and recommendations, against brute force and the laws
their results must keep.  All rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from shopframe.operators.dense_core import dense_core
from shopframe.operators.history import rating_history
from shopframe.operators.keywords import keywords
from shopframe.plans.curation import split_reviews
from shopframe.sources.schemas import PRODUCT, REVIEW

DAY = 86400


def reviews_of(spark, rows):
    """Reviews from dicts; what they leave out is sound."""
    sound = dict(reviewerID="r", asin="A", reviewerName=None, helpful=[1, 2], reviewText=None, overall=5.0, summary=None,
                 unixReviewTime=1296518400, reviewTime="02 1, 2011", ingestedAt=dt.datetime(2011, 2, 1, tzinfo=dt.timezone.utc))
    return spark.createDataFrame([tuple({**sound, **row}.values()) for row in rows], REVIEW)


# --- sound and failing reviews ---------------------------------------------------------

CHECKS = [
    ({}, []), ({"overall": None}, []), ({"overall": 0.0}, ["rating"]), ({"overall": 4.5}, ["rating"]),
    ({"overall": float("nan")}, ["rating"]), ({"helpful": [0, 0]}, []), ({"helpful": [3, 2]}, ["helpful"]),
    ({"helpful": [-1, 2]}, ["helpful"]), ({"helpful": [1]}, ["helpful"]), ({"helpful": [1, 2, 3]}, ["helpful"]),
    ({"helpful": [None, 2]}, ["helpful"]), ({"helpful": [1, None]}, ["helpful"]), ({"helpful": []}, ["helpful"]),
    ({"helpful": None}, ["helpful"]), ({"reviewTime": "02 01, 2011"}, ["date"]), ({"reviewTime": "2 1, 2011"}, ["date"]),
    ({"reviewTime": ""}, ["date"]), ({"unixReviewTime": 1296518399}, ["date"]),
    ({"unixReviewTime": 1296518401}, ["date", "arrival"]), ({"unixReviewTime": 2**62}, ["date", "arrival"]),
    ({"unixReviewTime": -2**62}, ["date"]), ({"unixReviewTime": -DAY, "reviewTime": "12 31, 1969"}, []),
    ({"ingestedAt": dt.datetime(2011, 1, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)}, ["arrival"]),
    ({"asin": "a"}, ["product"]), ({"asin": "A "}, ["product"]),
    ({"asin": "", "overall": 9.0, "helpful": None, "reviewTime": "x"}, ["rating", "helpful", "date", "product"]),
]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_every_review_is_sound_or_has_its_reasons(spark, scratch, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [{**row, "reviewerID": str(i)} for i, (row, _) in enumerate(CHECKS)]
        review = reviews_of(spark, rows + rows)
        product = spark.createDataFrame([("A", *[None] * 8), ("B", *[None] * 8)], PRODUCT)
        sound, failing = split_reviews(review, product, scratch + "/w")
        assert sound.columns == review.columns and failing.columns == [*review.columns, "reasons"]
        found = sorted((int(r["reviewerID"]), r["reasons"]) for r in failing.collect())
        assert found == sorted([(i, reasons) for i, (_, reasons) in enumerate(CHECKS) if reasons] * 2)
        kept = Counter(int(r["reviewerID"]) for r in sound.collect())
        assert kept == {i: 2 for i, (_, reasons) in enumerate(CHECKS) if not reasons}
        assert split_reviews(review.where("false"), product, scratch + "/none")[0].count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# --- ratings as they stood ----------------------------------------------------------------

def test_history_equals_brute_force_and_has_no_hindsight(spark):
    made = random.Random(1)
    start = dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc)
    rows = [dict(reviewerID=f"r{made.randrange(12)}", asin=made.choice("AAAB"), overall=made.choice([None, 1.0, 2.0, 5.0]),
                 unixReviewTime=made.randrange(3), ingestedAt=start + dt.timedelta(hours=6 * made.randrange(80)))
            for _ in range(300)]

    def want(asin, day):
        newest = {}
        for row in rows:
            if row["asin"] == asin and row["ingestedAt"].date() <= day:
                order = (row["ingestedAt"], row["unixReviewTime"], row["overall"] or 0.0)
                newest[row["reviewerID"]] = max(newest.get(row["reviewerID"], order), order)
        stars = [order[2] for order in newest.values() if order[2]]
        return asin, day, len(stars), round(sum(stars) / len(stars), 9) if stars else None

    def history(some):
        return sorted((r["asin"], r["day"], r["countRating"], r["meanRating"] and round(r["meanRating"], 9))
                      for r in rating_history(reviews_of(spark, some)).collect())

    full = history(rows + rows[:50])
    assert full == sorted(want(*key) for key in {(row["asin"], row["ingestedAt"].date()) for row in rows})
    early = [row for row in rows if row["ingestedAt"] < start + dt.timedelta(days=9)]
    assert history(early) == [row for row in full if row[1] < dt.date(2014, 1, 10)]


def test_a_withdrawn_rating_leaves_the_mean(spark):
    at = [dt.datetime(2014, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2, 3)]
    rows = [dict(overall=overall, ingestedAt=time) for overall, time in zip([4.0, None, 2.0], at)]
    assert [tuple(r)[2:] for r in rating_history(reviews_of(spark, rows)).orderBy("day").collect()] == [(1, 4.0), (0, None), (1, 2.0)]


# --- the dense core ------------------------------------------------------------------------

def core_of(pairs, least):
    while True:
        who, what = Counter(a for a, _ in pairs), Counter(b for _, b in pairs)
        kept = {(a, b) for a, b in pairs if who[a] >= least and what[b] >= least}
        if kept == pairs:
            return kept
        pairs = kept


def test_dense_core_equals_brute_force(spark, scratch):
    made = random.Random(2)
    pairs = {(f"r{int(made.expovariate(0.05))}", f"p{int(made.expovariate(0.05))}") for _ in range(900)}
    # a chain in which every removal makes the next one rare
    pairs |= {(f"c{i}", f"d{j}") for i in range(8) for j in (i, i + 1)}
    table = spark.createDataFrame(sorted(pairs), "who string, what string")
    for least in (2, 5):
        found = dense_core(table, ("who", "what"), least, f"{scratch}/{least}")
        want = core_of(pairs, least)
        assert 0 < len(want) < len(pairs)
        assert sorted(map(tuple, found.collect())) == sorted(want)
        assert dense_core(found, ("who", "what"), least, f"{scratch}/again{least}").count() == len(want)
    assert dense_core(table, ("who", "what"), 500, scratch + "/none").count() == 0


# --- keywords ------------------------------------------------------------------------------

def test_keywords(spark, scratch):
    texts = spark.createDataFrame([
        ("A", "Loud, LOUD (loud)!", "don't the"), ("A", None, "loud the"), ("B", "the", "quiet\tfan  ... the"), ("C", None, None),
        ("D", "", " -- ")], "asin string, summary string, body string")
    found = keywords(texts, "asin", ["summary", "body"], 2, scratch + "/w").orderBy("asin", "rank").collect()
    log = {n: np.log(5 / (n + 1)) for n in (1, 2)}
    assert [tuple(r) for r in found] == [
        ("A", 1, "loud", 2, round(2 * log[1], 6)), ("A", 2, "the", 2, round(2 * log[2], 6)),
        ("B", 1, "quiet\tfan", 1, round(log[1], 6)), ("B", 2, "the", 1, round(log[2], 6))]


def test_keywords_read_the_texts_once(spark, scratch):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    texts = spark.createDataFrame([("A", "one two"), ("B", "two")], "asin string, body string")
    texts = texts.select(counted.asNondeterministic()("asin").alias("asin"), "body")
    assert keywords(texts, "asin", ["body"], 2, scratch + "/w").count() == 3
    assert reads.value == 2


# --- recommendations -----------------------------------------------------------------------
