"""Streaming jobs fed file by file, stopped and resumed, compared with the
same computation in batch."""

import datetime as dt
import math
import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from compare import rows_of, same_rows
from pyspark.sql import functions as F

from shopframe.operators.reviews import REVIEW_COLUMNS, latest_per_key
from shopframe.sources.schemas import REVIEW
from shopframe.streaming import jobs
from shopframe.streaming.source import review_stream


def feed(src_dir, odd_dir, parts=4, first=None):
    """Write the review rows, in arrival order, as ``parts`` files; only the
    first ``first`` of them now.  Returns a function writing the rest."""
    table = pq.read_table(f"{odd_dir}/review.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("ingestedAt", "ascending")]))
    size = math.ceil(table.num_rows / parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]

    def write(lo, hi):
        for i in range(lo, hi):
            pq.write_table(chunks[i], os.path.join(src_dir, f"review-{i:03d}.parquet"))
            time.sleep(0.05)

    write(0, first if first is not None else parts)
    return lambda: write(first, parts)


@pytest.fixture
def dirs(scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    return src, os.path.join(scratch, "checkpoint"), os.path.join(scratch, "out")


def stream(spark, src):
    return review_stream(spark, src, "review-*.parquet", max_files_per_trigger=1)


def batch_reviews(spark, odd_dir):
    return spark.read.schema(REVIEW).parquet(f"{odd_dir}/review.parquet")


def test_rating_aggregation_resumes(spark, odd_dir, dirs):
    src, ck, out = dirs
    rest = feed(src, odd_dir, first=2)
    jobs.run_rating_aggregation(stream(spark, src), ck, out)
    rest()
    jobs.run_rating_aggregation(stream(spark, src), ck, out)
    got = jobs.rating_log(out).current(spark)
    want = batch_reviews(spark, odd_dir).groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("overall").alias("countRating"),
        F.avg("overall").alias("meanRating"))
    ok, a, b = same_rows(rows_of(got), rows_of(want))
    assert ok
    # replaying an already committed batch changes nothing
    log = jobs.rating_log(out)
    log.write(spark.createDataFrame([("zzz", 1, 1, 1.0)], jobs.RATING_SCHEMA), 0)
    assert same_rows(rows_of(log.current(spark)), rows_of(want))[0]


def test_upsert_merge_and_incremental_features(spark, odd_dir, dirs):
    src, ck, out = dirs
    rest = feed(src, odd_dir, first=1)
    jobs.run_incremental_features(stream(spark, src), ck, f"{out}/merged", f"{out}/features")
    rest()
    jobs.run_incremental_features(stream(spark, src), ck, f"{out}/merged", f"{out}/features")
    merged = jobs.merged_log(f"{out}/merged").current(spark)
    want = latest_per_key(batch_reviews(spark, odd_dir))
    assert same_rows(rows_of(merged), rows_of(want))[0]
    feats = jobs.rating_features(jobs.feature_log(f"{out}/features").current(spark))
    assert same_rows(rows_of(feats), rows_of(jobs.rating_features_from(want)))[0]


def test_upsert_does_not_depend_on_batch_sizes(spark, odd_dir, scratch):
    results = []
    for parts in (1, 5):
        src = os.path.join(scratch, f"src{parts}")
        os.makedirs(src)
        feed(src, odd_dir, parts=parts)
        out = os.path.join(scratch, f"out{parts}")
        jobs.run_upsert_merge(stream(spark, src), os.path.join(scratch, f"ck{parts}"), out)
        results.append(rows_of(jobs.merged_log(out).current(spark)))
    assert same_rows(results[0], results[1])[0]


def test_dedup_stream_emits_each_row_once(spark, odd_dir, dirs):
    src, ck, out = dirs
    rest = feed(src, odd_dir, first=2)
    jobs.run_review_dedup(stream(spark, src), ck, out)
    rest()
    jobs.run_review_dedup(stream(spark, src), ck, out)
    got = spark.read.parquet(out).select(*REVIEW_COLUMNS)
    want = batch_reviews(spark, odd_dir).distinct()
    assert got.count() == want.count()
    assert same_rows(rows_of(got), rows_of(want))[0]


def test_dedup_stream_keeps_older_rows_that_arrive_later(spark, odd_dir, scratch):
    src, ck, out = (f"{scratch}/{name}" for name in ("in", "ck", "out"))
    reviews = batch_reviews(spark, odd_dir)
    middle = reviews.selectExpr("percentile_approx(ingestedAt, 0.5)").first()[0]
    for part in (F.col("ingestedAt") > middle, ~(F.col("ingestedAt") > middle) | F.col("ingestedAt").isNull()):
        reviews.where(part).coalesce(1).write.mode("append").parquet(src)
        jobs.run_review_dedup(spark.readStream.schema(reviews.schema).parquet(src), ck, out)
    got, want = spark.read.parquet(out).select(*REVIEW_COLUMNS), reviews.select(*REVIEW_COLUMNS).distinct()
    assert got.count() == want.count()
    assert same_rows(rows_of(got), rows_of(want))[0]


def test_daily_counts_within_lateness_bounds(spark, odd_dir, dirs):
    src, ck, out = dirs
    feed(src, odd_dir, parts=6)
    jobs.run_daily_counts(stream(spark, src), ck, out)
    got = {r["review_date"]: r["reviews"] for r in jobs.daily_log(out).current(spark).collect()}
    pdf = pq.read_table(f"{odd_dir}/review.parquet").to_pandas()
    pdf = pdf.sort_values("ingestedAt", kind="stable")
    # a row is late when its review time is over 30 days before the newest
    # review time among rows that arrived strictly earlier
    t = pdf["unixReviewTime"].to_numpy()
    arrived = pdf["ingestedAt"].to_numpy()
    late, newest, i = [], None, 0
    while i < len(t):
        j = i
        while j < len(t) and arrived[j] == arrived[i]:
            j += 1
        late += [newest is not None and x < newest - 30 * 86400 for x in t[i:j]]
        group_max = max(t[i:j])
        newest = group_max if newest is None else max(newest, group_max)
        i = j
    pdf["day"] = (pdf["unixReviewTime"] // 86400).astype(int)
    pdf["late"] = late
    for day, grp in pdf.groupby("day"):
        date = dt.date(1970, 1, 1) + dt.timedelta(days=int(day))
        on_time = int((~grp["late"]).sum())
        if on_time:
            assert on_time <= got.get(date, 0) <= len(grp)


def test_epoch_log_compaction_and_replay(spark, scratch):
    from pyspark.sql import types as T

    from shopframe.streaming.epochlog import EpochLog

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    log = EpochLog(os.path.join(scratch, "log"), schema, ["k"], compact_every=2)
    expect = {}
    for epoch in range(7):
        rows = [(f"k{epoch % 3}", epoch), (f"k{epoch}", 10 * epoch)]
        log.write(spark.createDataFrame(rows, schema), epoch)
        for k, v in rows:
            expect[k] = v
        # a replayed batch with other content is ignored
        log.write(spark.createDataFrame([("k0", -1)], schema), epoch)
    assert sorted(os.listdir(os.path.join(scratch, "log", "snapshots"))) == [
        "snapshot=2", "snapshot=4", "snapshot=6"]
    got = {r["k"]: r["v"] for r in log.current(spark).collect()}
    assert got == expect


def test_update_totals_replaces_resubmissions(spark, scratch):
    from test_reviews import frame, row

    from shopframe.streaming.epochlog import EpochLog

    merged = EpochLog(os.path.join(scratch, "m"), REVIEW, ["reviewerID", "asin"],
                      order=jobs.latest_order, compact_every=2)
    totals = EpochLog(os.path.join(scratch, "t"), jobs.TOTALS_SCHEMA, ["asin"], compact_every=2)
    batches = [
        [row("R1", "A", 2.0, "x", 0), row("R2", "A", 4.0, "y", 0), row("R2", "A", 4.0, "y", 0)],
        [row("R1", "A", 5.0, "edit", 1), row("R3", "B", None, "z", 1)],
        [row("R3", "B", 3.0, "rated now", 2), row("R1", "A", 1.0, "older copy", -1)],
        [row("R4", "A", None, "w", 3)],
    ]
    for epoch, rows in enumerate(batches):
        jobs.update_totals(frame(spark, rows), epoch, merged, totals)
        if epoch == 2:  # a replayed batch changes nothing
            jobs.update_totals(frame(spark, rows), epoch, merged, totals)
    got = {r["asin"]: tuple(r)[1:] for r in jobs.rating_features(totals.current(spark)).collect()}
    # A: R1 edited to 5 (the older copy loses), R2 4, R4 unrated; B: R3 now rated 3
    assert got == {"A": (3, 2, 4.5), "B": (1, 1, 3.0)}
    everything = frame(spark, [r for b in batches for r in b])
    want = {r["asin"]: tuple(r)[1:] for r in
            jobs.rating_features_from(latest_per_key(everything)).collect()}
    assert got == want


def test_incremental_features_survive_a_crash_mid_batch(spark, odd_dir, dirs):
    src, ck, out = dirs
    feed(src, odd_dir, parts=3)
    merged, totals = jobs.merged_log(f"{out}/merged"), jobs.feature_log(f"{out}/features")
    crashed = []

    class Crash(RuntimeError):
        pass

    def crashing(batch, epoch_id):
        if epoch_id == 1 and not crashed:
            # write the merged rows, then fail before the totals are written
            merged.write(latest_per_key(batch), epoch_id)
            crashed.append(epoch_id)
            raise Crash("simulated failure")
        jobs.update_totals(batch, epoch_id, merged, totals)

    query = (stream(spark, src).writeStream.foreachBatch(crashing)
             .option("checkpointLocation", ck).trigger(availableNow=True).start())
    with pytest.raises(Exception):
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    assert crashed == [1]
    # restart from the checkpoint: batch 1 runs again, then the rest
    jobs.run_incremental_features(stream(spark, src), ck, f"{out}/merged", f"{out}/features")
    want = jobs.rating_features_from(latest_per_key(batch_reviews(spark, odd_dir)))
    got = jobs.rating_features(totals.current(spark))
    assert same_rows(rows_of(got), rows_of(want))[0]


def test_continuous_mode_picks_up_new_files(spark, odd_dir, dirs):
    src, ck, out = dirs
    rest = feed(src, odd_dir, parts=2, first=1)
    query = jobs.run_rating_aggregation(stream(spark, src), ck, out, available_now=False)
    try:
        query.processAllAvailable()
        rest()  # a file lands while the query runs
        query.processAllAvailable()
    finally:
        query.stop()
    got = jobs.rating_log(out).current(spark)
    want = batch_reviews(spark, odd_dir).groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("overall").alias("countRating"),
        F.avg("overall").alias("meanRating"))
    assert same_rows(rows_of(got), rows_of(want))[0]


def test_review_table_may_be_a_folder_and_streams_resume(spark, small_dir, scratch):
    from shopframe.plans import streams

    review = spark.read.parquet(f"{small_dir}/review.parquet")
    halves = [review.where(f"pmod(hash(asin), 2) = {half}") for half in (0, 1)]
    halves[0].repartition(3).write.parquet(f"{scratch}/review.parquet")
    first = streams.streaming_rating_aggregation(spark, scratch, f"{scratch}/state")
    assert first.agg({"reviews": "sum"}).first()[0] == halves[0].count()
    halves[1].write.mode("append").parquet(f"{scratch}/review.parquet")
    both = streams.streaming_rating_aggregation(spark, scratch, f"{scratch}/state")
    assert both.agg({"reviews": "sum"}).first()[0] == review.count()
    assert streams.streaming_review_dedup(spark, scratch).count() == review.distinct().count()
