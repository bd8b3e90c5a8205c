"""Pack documents into training sequences of fixed length.

Best-fit decreasing with conflicts: pieces go, longest first, into the fullest
sequence that still has room and holds nothing from the same source or the
same group of copies.  Sequences are ordered by the room left in them, and each
carries bitmaps of its sources and copy groups; from the tightest fit on, the
search moves to the next larger room until a sequence is compatible.

Documents are dealt out to shards by hash, so every source and every group of
copies is spread evenly and a shard's size does not grow with the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.durable import keep
from shopframe.llm.minhash import loose_groups, loose_sketch
from shopframe.llm.pretokens import read_tokenizer
from shopframe.llm.word_lengths import WordLengths

CAPACITY = 2048
SHARD_DOCUMENTS = 4096
#: Share of three-word shingles, in percent, from which texts are copies.
COPY_PERCENT = 85


def best_fit(sizes, sources, groups, capacity: int) -> list[tuple[int, int]]:
    """(sequence, offset) of each piece; pieces are placed in the given order.

    ``sources`` and ``groups`` number what may occur once per sequence; -1
    conflicts with nothing.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some sequence has room r
    room: list[int] = []
    held: list[tuple[int, int]] = []
    placed = []
    for size, source, group in zip(sizes, sources, groups):
        source_bit = 1 << source if source >= 0 else 0
        group_bit = 1 << group if group >= 0 else 0
        chosen = None
        larger = rooms >> size
        fit = size
        while larger and chosen is None:
            step = (larger & -larger).bit_length()
            fit += step - 1
            chosen = next((b for b in by_room[fit]
                           if not (held[b][0] & source_bit or held[b][1] & group_bit)), None)
            larger >>= step
            fit += 1
        if chosen is None:
            chosen = len(room)
            room.append(capacity)
            held.append((0, 0))
        else:
            fit -= 1
            by_room[fit].remove(chosen)
            if not by_room[fit]:
                rooms &= ~(1 << fit)
        placed.append((chosen, capacity - room[chosen]))
        room[chosen] -= size
        held[chosen] = held[chosen][0] | source_bit, held[chosen][1] | group_bit
        if room[chosen]:
            by_room[room[chosen]].append(chosen)
            rooms |= 1 << room[chosen]
    return placed


def _numbered(values: pd.Series) -> np.ndarray:
    """Small numbers for repeated values; -1 for nulls and single ones."""
    codes, _ = pd.factorize(values)
    counts = np.bincount(codes[codes >= 0], minlength=1)
    repeated = (codes >= 0) & (counts[codes] > 1)
    return np.where(repeated, (np.cumsum(counts > 1) - 1)[codes], -1)


def _packer(capacity: int):
    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        whole, rest = np.divmod(shard["n_tokens"].to_numpy(), capacity)
        count = whole + (rest > 0)
        rows = np.repeat(np.arange(len(shard)), count)
        piece = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
        size = np.where(piece < whole[rows], capacity, rest[rows])
        pieces = shard.iloc[rows].assign(piece=piece, size=size)
        pieces = pieces.sort_values(["size", "id", "piece"], ascending=[False, True, True], ignore_index=True)
        placed = best_fit(pieces["size"].tolist(), _numbered(pieces["source"]).tolist(),
                          _numbered(pieces["copies"]).tolist(), capacity)
        bins = np.array(placed, dtype=np.int64).reshape(-1, 2)
        first = int(shard["shard"].iloc[0]) << 32
        return pd.DataFrame({"id": pieces["id"], "piece": pieces["piece"], "n_tokens": pieces["size"],
                             "sequence_id": first + bins[:, 0], "start": bins[:, 1]})

    return pack


def _measure(shared: Broadcast):
    """Length and copy sketch of each text, in one pass over it."""
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n_tokens, words = shared.value.of(text)
            rows.append((n_tokens, *loose_sketch(words, 3, COPY_PERCENT)))
        return pd.DataFrame(rows, columns=["n_tokens", "digest", "bands", "signature"])

    return F.pandas_udf(measure, "n_tokens long, digest binary, bands array<long>, signature binary")


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", capacity: int = CAPACITY) -> DataFrame:
    """Place every token of every document in a sequence of ``capacity``.

    Returns one row per piece: the id, ``piece`` (0, 1, ... within the
    document), ``n_tokens``, ``sequence_id`` and ``start`` (the piece's offset
    in its sequence).  Documents longer than a sequence are cut into full
    sequences and a remainder; all others stay whole.  No sequence holds two
    pieces of one source or of one group of copies: texts that share 85% of
    their three-word shingles, directly or over others.  Copies are told by
    sketches, which also group some texts that share a little less.

    Null and empty texts have no tokens and thus no piece.  A null source
    conflicts with nothing, ids may repeat or be null, and other columns are
    not read.
    """
    # sent as an object, which workers keep with the lengths that they have found
    lengths = docs.sparkSession.sparkContext.broadcast(WordLengths(read_tokenizer(tokenizer)))
    # texts are told apart by their hash, as ids may repeat or be null
    sketched = keep(docs.select(
        docs[id_col].alias("id"), docs[source_col].alias("source"), F.xxhash64(docs[text_col]).alias("key"),
        _measure(lengths)(docs[text_col]).alias("made")).select("id", "source", "key", "made.*"))
    # after the texts are measured: a filter before would have them measured twice
    sketched = sketched.where("n_tokens > 0")
    groups = loose_groups(sketched.select(F.col("key").alias("id"), "digest", "bands", "signature"), COPY_PERCENT)
    measured = keep(sketched.select("id", "source", "n_tokens", "key", "digest").join(groups, "digest", "left").select(
        "id", "source", "n_tokens", F.coalesce("component", "key").alias("copies")))
    shards = max(1, -(-measured.count() // SHARD_DOCUMENTS))
    kind = docs.schema[id_col].dataType.simpleString()
    return (measured.withColumn("shard", F.expr(f"pmod(xxhash64(id, copies, n_tokens), {shards})"))
            .groupBy("shard")
            .applyInPandas(_packer(capacity), f"id {kind}, piece int, n_tokens int, sequence_id long, start int")
            .withColumnRenamed("id", id_col))
