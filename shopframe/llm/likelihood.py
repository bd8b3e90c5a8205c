"""Score documents with a language model learned from the corpus.

The model reads every text as a whole, so the order of its words counts.  Word
frequencies, to compare it with, come from a broadcast table of bounded size
for frequent words; the rest are looked up by a join, so that the vocabulary
does not have to fit in one place.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.llm.durable import keep, to_driver
from shopframe.llm.mixing import BLOCK, SLOTS, Code, Learner, Mixer, combined, count_bits, passages, states
from shopframe.llm.resampling import kth_largest
from shopframe.llm.words import range_hasher, word_hashes

#: What ends a text, written as a word: no word can hold a line break.
END = b"\n"
TABLE_WORDS = 1 << 19
MERGE_TASKS = 64
HELD_WORDS = 400_000


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words of the batches with their counts in all and in training texts."""
    counts = {True: Counter(), False: Counter()}

    def rows():
        words = list(counts[True].keys() | counts[False].keys())
        train = np.fromiter((counts[True].get(word, 0) for word in words), np.int64, len(words))
        rest = np.fromiter((counts[False].get(word, 0) for word in words), np.int64, len(words))
        counts[True].clear(), counts[False].clear()
        return pd.DataFrame({"word": words, "total": train + rest, "train": train})

    for batch in batches:
        for text, train in zip(batch["text"], batch["train"]):
            own = counts[bool(train)]
            own.update((text or "").encode().lower().split())
            own[END] += 1
            if len(own) > HELD_WORDS:
                yield rows()
    yield rows()


def vocabulary(texts: DataFrame) -> DataFrame:
    """``word`` (bytes), ``total`` and ``train`` counts of all distinct words;
    ``texts`` has the columns ``text`` and ``train``."""
    return (texts.mapInPandas(_count_words, "word binary, total long, train long")
            .groupBy("word").agg(F.sum("total").alias("total"), F.sum("train").alias("train")))


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each byte follows each other in the training texts."""
    pairs = np.zeros(1 << 16)
    for batch in batches:
        lengths = np.array([len(word) + 2 for word in batch["word"]], dtype=np.int64)
        data = np.frombuffer(b"".join(b" %b " % word for word in batch["word"]), dtype=np.uint8).astype(np.int64)
        times = np.repeat(batch["train"].to_numpy(), lengths)
        times[np.cumsum(lengths) - 1] = 0  # nothing follows the last space of a word here
        pairs += np.bincount(data[:-1] << 8 | data[1:], times[:-1], minlength=1 << 16) if len(data) else 0
    used = np.flatnonzero(pairs)
    yield pd.DataFrame({"pair": used, "times": pairs[used]})


def spelling(words: DataFrame) -> Code:
    """Short codes for the bytes of running text, from the columns ``word`` and
    ``train`` of its vocabulary."""
    found = to_driver(words.select("word", "train").mapInPandas(_count_pairs, "pair long, times double")
                      .groupBy("pair").agg(F.sum("times").alias("times")))
    pairs = np.zeros(1 << 16)
    pairs[found["pair"].to_numpy(np.int64)] = found["times"]
    return Code.short(pairs)


def _context_counter(code: Broadcast):
    """Counts what follows each context in the texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(2 * SLOTS, dtype=np.uint32)
        for batch in batches:
            for passage in passages(batch["text"], code.value):
                count_bits(counts, passage)
        yield from _used_slots(counts)

    return count


def _packed(counts: np.ndarray) -> bytes:
    """Pairs of counts, all lowest bytes first: the others are mostly zeros."""
    return zlib.compress(counts.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(8, -1).T.copy().view(np.uint32)


def _used_slots(counts: np.ndarray) -> Iterator[pd.DataFrame]:
    """The counts that are not zero, by block."""
    rows = []
    for block, held in enumerate(counts.reshape(-1, BLOCK, 2)):
        used = held.any(axis=1)
        if used.any():
            rows.append((block, np.packbits(used).tobytes(), _packed(held[used])))
        if len(rows) == 32:
            yield pd.DataFrame(rows, columns=["block", "slots", "counts"])
            rows = []
    yield pd.DataFrame(rows, columns=["block", "slots", "counts"])


def _merge_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    merged: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, slots, counts in zip(batch["block"], batch["slots"], batch["counts"]):
            held = merged.setdefault(block, np.zeros((BLOCK, 2), dtype=np.int64))
            used = np.unpackbits(np.frombuffer(slots, dtype=np.uint8)).astype(bool)
            held[used] += _unpacked(counts)
    for block, held in merged.items():
        yield pd.DataFrame({"block": [block], "states": [states(*held.T).tobytes()]})


def _learner(table: Broadcast, code: Broadcast):
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learner = Learner(Mixer(table.value))
        for batch in batches:
            for passage in passages(batch["text"], code.value):
                learner.learn(passage)
        sums = learner.sums()
        yield pd.DataFrame({"place": np.arange(len(sums)), "value": sums})

    return learn


def fit(texts: DataFrame, code: Broadcast) -> tuple[Broadcast, Mixer]:
    """Learn the model from the column ``text``, spelled in a ``code``.

    Every text counts towards the predictors and towards the mixing weights.
    What reaches the driver is bounded by the number of context slots.  Returns
    the large table, which is sent to the tasks once, and a mixer without it.
    """
    blocks = to_driver(texts.select("text").mapInPandas(_context_counter(code), "block int, slots binary, counts binary")
                       .repartition(MERGE_TASKS, "block").mapInPandas(_merge_blocks, "block int, states binary"))
    table = np.zeros(SLOTS, dtype=np.uint16)
    for block, held in zip(blocks["block"], blocks["states"]):
        table[block * BLOCK:(block + 1) * BLOCK] = np.frombuffer(held, dtype=np.uint16)
    shared = texts.sparkSession.sparkContext.broadcast(table)
    sums = to_driver(texts.select("text").mapInPandas(_learner(shared, code), "place int, value double")
                     .groupBy("place").agg(F.sum("value").alias("value"))).sort_values("place")
    return shared, combined(None, sums["value"].to_numpy()) if len(sums) else Mixer(None)


def _hash_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = [bytes(word) for word in batch["word"]]
        ends = np.cumsum([len(word) for word in words], dtype=np.int64)
        starts = np.concatenate([[0], ends])[:-1].astype(np.int64)
        hashes = range_hasher(b"".join(words))(starts, ends) if words else np.empty(0, dtype=np.uint64)
        yield pd.DataFrame({"hash": hashes.view(np.int64), "total": batch["total"], "train": batch["train"]})


class WordTable:
    """Values of words by their hash."""

    def __init__(self, hashes: np.ndarray, *values: np.ndarray):
        order = np.argsort(hashes)
        self._hashes = np.append(hashes[order], np.uint64(2 ** 64 - 1))
        self.values = [column[order] for column in values]
        self._first = np.searchsorted(self._hashes[:-1], np.arange(1 << 20, dtype=np.uint64) << np.uint64(44))

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash, -1 for those it lacks."""
        place = self._first[(hashes >> np.uint64(44)).astype(np.int64)]
        behind = np.flatnonzero(self._hashes[place] < hashes)
        while len(behind):
            place[behind] += 1
            behind = behind[self._hashes[place[behind]] < hashes[behind]]
        found = (self._hashes[place] == hashes) & (place < len(self._hashes) - 1)
        return np.where(found, place, -1)


def _adder(table: Broadcast, contexts: Broadcast, mixer: Mixer, code: Broadcast, end: int):
    """Per text: number of tokens, known ones, the sum of the logarithms of
    their counts over the words in the table, the hashes of the others, and
    the model's value of the whole text."""
    def add(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordTable(*table.value)
        counts, = words.values
        logs = np.log10(counts + 0.5)
        model = replace(mixer, table=contexts.value)
        for texts in batches:
            rows = []
            for text in texts:
                hashes = word_hashes(text)
                place = words.places(hashes)
                held = place[place >= 0]
                rows.append((len(hashes) + 1, int((counts[held] > 0).sum()) + (end > 0),
                             logs[held].sum() + math.log10(end + 0.5), hashes[place < 0].view(np.int64)))
            scores = np.zeros(len(rows))
            for passage in passages(texts, code.value):
                scores += np.bincount(passage.texts, model.score(passage), minlength=len(rows))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "logs", "others"]).assign(score=scores)

    return F.pandas_udf(add, "n_tokens long, n_known long, logs double, others array<long>, score double")


def score_documents(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model learned from some.

    ``trains`` marks the rows to learn from.  Returns one row per input row:
    the id, ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in
    training texts), ``train_tokens``, ``base_score`` (word frequencies alone,
    smoothed by a half), ``score`` (the model's) and ``bits_per_byte``.

    Null texts count as empty: they are scored by their end alone.  Without
    any training rows the model knows nothing and every bit is about as likely
    either way.  Ids may repeat or be null, and other columns are not read.
    """
    texts = docs.select(docs[id_col], docs[text_col].alias("text"), F.coalesce(trains, F.lit(False)).alias("train"))
    counted = keep(vocabulary(texts.select("text", "train")))
    train_tokens, distinct = counted.agg(
        F.coalesce(F.sum("train"), F.lit(0)), F.count(F.when(F.col("train") > 0, 1))).first()
    words = keep(counted.mapInPandas(_hash_words, "hash long, total long, train long"))
    context = docs.sparkSession.sparkContext
    code = context.broadcast(spelling(counted))
    contexts, mixer = fit(texts.where("train"), code)

    end = (counted.where(F.col("word") == F.lit(END)).select("train").first() or (0,))[0]
    least = kth_largest(words.select("total"), TABLE_WORDS)
    frequent = to_driver(words if least is None else words.where(F.col("total") > least))
    table = context.broadcast((frequent["hash"].to_numpy(np.int64).view(np.uint64), frequent["train"].to_numpy()))
    added = keep(texts.select(id_col, F.octet_length(F.coalesce("text", F.lit(""))).alias("size"),
                              F.monotonically_increasing_id().alias("row"),
                              _adder(table, contexts, mixer, code, end)("text").alias("sums")).select(id_col, "size", "row", "sums.*"))

    rare = (added.select("row", F.explode("others").alias("hash")).join(words, "hash").groupBy("row")
            .agg(F.count(F.when(F.col("train") > 0, 1)).alias("more_known"),
                 F.sum(F.log10(F.col("train") + F.lit(0.5))).alias("more_logs")))
    more = {name: F.coalesce(name, F.lit(0)) for name in ("more_known", "more_logs")}
    norm = math.log10(train_tokens + 0.5 * (distinct + 1))
    return added.join(rare, "row", "left").select(
        id_col, "n_tokens", (F.col("n_known") + more["more_known"]).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more["more_logs"] - F.col("n_tokens") * norm).alias("base_score"),
        "score", (-F.col("score") * math.log2(10) / F.greatest("size", F.lit(1))).alias("bits_per_byte"))
