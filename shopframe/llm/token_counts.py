"""Token counts of whole texts without encoding every word of them.

A text's count is the sum of its pre-tokens' lengths in tokens.  Lengths come
from two tiers: a broadcast table of the corpus's frequent pre-tokens, and a
cache in each worker that encodes what the table lacks.  No pre-token is ever
shuffled; only bounded sketches are, to find the frequent ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.pretokens import Recent, Splitter, byte_symbols, read_tokenizer

TABLE_SIZE = 8192
TRACKED = 32768
CACHE_SIZE = 400_000
SKETCH_GROUPS = 64

_PRE_TOKEN = r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def frequent_pre_tokens(texts: DataFrame, size: int = TABLE_SIZE) -> list[str]:
    """The corpus's most frequent pre-tokens, at most ``size`` of them.

    Every task sketches its own texts; sketches of bounded size merge in two
    steps.  A miss only costs speed, as the workers encode it themselves.
    """
    words = texts.select(
        F.explode(F.regexp_extract_all(F.lower(texts[0]), F.lit(_PRE_TOKEN), F.lit(0))).alias("word"),
        F.expr(f"spark_partition_id() % {SKETCH_GROUPS}").alias("part"))
    # the last step has a key, too: sketches cannot be combined from partitions without any
    top = (words.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(word, {TRACKED})").alias("sketch"))
           .groupBy((F.col("part") >= 0).alias("all"))
           .agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
           .select(F.expr(f"approx_top_k_estimate(sketch, {size})").alias("top")).first())
    return [row["item"] for row in top["top"]] if top else []


class Lengths:
    """Number of tokens of pre-tokens and texts for one tokenizer, given as
    JSON; ``frequent`` holds lengths that are known already."""

    def __init__(self, source: str, frequent: dict[str, int] | None = None, cache_size: int = CACHE_SIZE):
        self._source = source
        self.splitter = Splitter(source)
        self._model = self.splitter.tokenizer.model
        self._symbols = byte_symbols()
        self.known = Recent(self.encoded, cache_size)
        self.frequent = frequent or {}

    def __reduce__(self):
        return Lengths, (self._source, self.frequent)

    def encoded(self, word: str) -> int:
        count = self.frequent.get(word)
        if count is None:
            count = len(self._model.tokenize("".join([self._symbols[byte] for byte in word.encode()])))
        return count

    def of(self, text: str | None) -> int:
        total, known = 0, self.known
        for part in self.splitter.parts(text or ""):
            total += 1 if isinstance(part, str) else sum(map(known.__getitem__, part))
        return total


def _counter(shared: Broadcast):
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = Lengths(*shared.value)
        for texts in batches:
            yield pd.Series([lengths.of(text) for text in texts], dtype="int64")

    return F.pandas_udf(count, "long")


def token_counter(docs: DataFrame, tokenizer: str, text_col: str = "text"):
    """A column function that counts tokens, tuned to the texts of ``docs``."""
    source = read_tokenizer(tokenizer)
    lengths = Lengths(source)
    table = {word: lengths.encoded(word) for word in frequent_pre_tokens(docs.select(text_col))}
    return _counter(docs.sparkSession.sparkContext.broadcast((source, table)))


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 2048) -> DataFrame:
    """One row per document: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is the path of a lower-casing word tokenizer file.  Counts are those of the ``tokenizers`` library without
    added special tokens; special strings inside a text count as one token.
    Null and empty texts have none.  Ids may repeat or be null, and other
    columns are not read.
    """
    counted = docs.select(
        docs[id_col], F.octet_length(F.coalesce(docs[text_col], F.lit(""))).cast("long").alias("n_bytes"),
        token_counter(docs, tokenizer, text_col)(docs[text_col]).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
