"""Choose training documents by importance resampling.

Two generative models over hashed words and word pairs, one of the target
texts and one of everything, give each document an importance weight: how much
likelier the target model makes it.  Documents are then drawn without
replacement with chances in proportion to those weights, by Gumbel top-k:
random noise is added to the log weights and the k largest sums win.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.durable import keep
from shopframe.llm.words import ngram_hashes, word_hashes

BUCKETS = 1 << 14
#: Target texts that the target model learns from, at most.
TARGET_DOCUMENTS = 20_000
BINS = 4096


def buckets(text: str | None) -> np.ndarray:
    """Bucket of every word and word pair of a text."""
    words = word_hashes(text)
    pairs = ngram_hashes(words, 2) if len(words) > 1 else words[:0]
    return (np.concatenate([words, pairs]) >> np.uint64(50)).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        for target in (0, 1):
            held = [buckets(text) for text in batch["text"][batch["target"] == bool(target)]]
            if held:
                counts[target] += np.bincount(np.concatenate(held), minlength=BUCKETS)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"bucket": seen, "target": counts[1, seen], "rest": counts[0, seen]})


def log_ratios(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               target_documents: int = TARGET_DOCUMENTS) -> np.ndarray:
    """Log of the target model's share over the raw model's, per bucket.

    ``target`` lists the ids of target documents; at most ``target_documents``
    of them, the same on every run, shape the target model.  The raw model
    counts every text.  Counts are added up inside each task first, so what is
    shuffled depends on the number of buckets, not on the texts.
    """
    wanted = (target.select(F.col(id_col).alias("id")).where("id is not null").distinct()
              .orderBy(F.xxhash64("id"), "id").limit(target_documents).withColumn("target", F.lit(True)))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(wanted), "id", "left")
             .select("text", F.coalesce("target", F.lit(False)).alias("target")))
    counted = (texts.mapInPandas(_count, "bucket int, target long, rest long")
               .groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("rest").alias("rest")).collect())
    counts = np.full((2, BUCKETS), 0.5)
    for row in counted:
        counts[:, row["bucket"]] += row["target"], row["target"] + row["rest"]
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[0] / shares[1]) if counts[0].sum() > BUCKETS / 2 else np.zeros(BUCKETS)


def log_weights(docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and log importance weight of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value[buckets(text)].sum() for text in texts], dtype="float64")

    return docs.select(docs[id_col], F.pandas_udf(weigh, "double")(docs[text_col]).alias("log_weight"))


def kth_largest(values: DataFrame, rank: int) -> float | None:
    """The value of the given rank, from the largest down, in the one column
    of ``values``; null when there are fewer.

    Each round counts the values in ``BINS`` equal ranges and goes on in the
    one that holds the rank, so the driver only ever sees a histogram.
    """
    column = F.col(values.columns[0])
    low, high = values.agg(F.min(column), F.max(column)).first()
    if low is None or rank < 1:
        return None
    while low < high:
        place = F.least(F.lit(BINS - 1), F.floor((column - low) / (high - low) * BINS))
        bins = (values.where(column.between(low, high)).groupBy(place.alias("bin"))
                .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                .orderBy(F.desc("bin")).collect())
        for found in bins:
            if rank <= found["n"]:
                low, high = found["low"], found["high"]
                break
            rank -= found["n"]
        else:
            return None
    return low if rank <= values.where(column == low).count() else None


def resample(docs: DataFrame, target: DataFrame, share: float, id_col: str = "doc_id",
             text_col: str = "text", seed: int = 1) -> DataFrame:
    """Draw ``share`` of the documents towards the texts listed in ``target``.

    Returns one row per input row: the id, ``log_weight``, ``sort_key`` (log
    weight plus Gumbel noise drawn from the id and ``seed``) and ``kept``.
    Rows with equal keys, as repeated rows have, are kept or dropped together.
    Null and empty texts weigh zero.  Without target documents all weights are
    zero and the draw is uniform.  Other columns are not read.
    """
    weights = log_weights(docs, log_ratios(docs, target, id_col, text_col), id_col, text_col)
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + F.lit(0.5)) / float(1 << 53)
    keyed = keep(weights.withColumn("sort_key", F.col("log_weight") - F.log(-F.log(chance))))
    wanted = round(share * keyed.count())
    least = kth_largest(keyed.select("sort_key"), wanted)
    return keyed.withColumn("kept", F.lit(False) if least is None else F.col("sort_key") >= least)
