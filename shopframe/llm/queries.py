"""Jobs over the text and vector tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm import (bpe, byte_bpe, likelihood, minhash, neighbours, packing, quality, ranking, resampling, secrets,
                           token_counts, toxicity)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """Path of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it overflows a context
    of 2,048 tokens."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), word_tokenizer())


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests that
    show whether a tokenizer or library change alters the training data."""
    return bpe.round_trip_digests(table(spark, data_dir, "documents"), word_tokenizer())


def document_byte_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by the byte-level vocabulary for many languages
    and decoded again, as digests to compare runs by."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trip_digests(table(spark, data_dir, "documents"), ranks)


def passage_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark passage best: where to look
    for test questions that have leaked into the training text."""
    return ranking.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups: documents that share 85% of their three-word
    shingles, directly or over others, and which one of each group to keep."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"), width=3, percent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is worth keeping.

    ``base_failed`` marks texts that are too short or mostly repeat
    themselves; ``failed_rules`` names every rule that a text breaks.
    """
    judged = quality.judge(table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "failed_rules")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def _spans_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern and all spans, with a
    digest of the pattern matches to compare runs by."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))
    counts = [_spans_of(kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]]
    base = F.filter("secrets", lambda s: s.kind != secrets.KINDS[3])
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the offending words.

    The model learns from two thirds of the labelled documents; ``held_out``
    marks the third by which to judge it.
    """
    docs, labels = (table(spark, data_dir, name) for name in ("documents", "labels"))
    apart = toxicity.held_out("doc_id", 3)
    model = toxicity.fit(docs, labels.where(~apart))
    return toxicity.score_texts(docs, model).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def document_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn towards those labelled as good: as large a share of the
    corpus as is good among the labelled ones."""
    labels = table(spark, data_dir, "labels").where("quality is not null")
    share = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    return resampling.resample(table(spark, data_dir, "documents"), labels.where("quality = 1"), share)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents laid out in training sequences of 2,048 tokens that never
    hold two texts of one source or two copies of a text."""
    return packing.pack(table(spark, data_dir, "documents"), word_tokenizer())


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under word frequencies and under a
    model of running text, both learned from four fifths of the documents."""
    apart = toxicity.held_out("doc_id", 5)
    return likelihood.score_documents(table(spark, data_dir, "documents"), ~apart).select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "bits_per_byte")
