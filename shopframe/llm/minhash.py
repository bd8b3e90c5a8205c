"""Near-duplicate documents by circulant MinHash.

One permutation scatters a document's word shingles over a fixed universe; a
second one, read from a table and shifted by one place per coordinate, gives
all signature coordinates.  The shifted values of a shingle lie side by side,
so a whole signature costs one contiguous read per shingle.

Documents that agree on a band of coordinates are compared on their full
shingle sets.  A large bucket is dealt out in pairs of blocks; each task
returns a spanning forest of the links it found, never the pairs themselves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.components import components
from shopframe.llm.durable import keep
from shopframe.llm.words import mix, ngram_hashes, word_hashes

ROWS_PER_BAND = 5
MISS_RATE = 1e-5
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 2_000_000

_UNIVERSE = 1 << 20
_tables: dict[int, np.ndarray] = {}


def band_count(percent: int, rows: int = ROWS_PER_BAND, miss_rate: float = MISS_RATE) -> int:
    """Bands needed so that a pair at the similarity threshold agrees on none
    of them with a probability of at most ``miss_rate``."""
    hit = (percent / 100) ** rows
    return 1 if hit >= 1 else math.ceil(math.log(miss_rate) / math.log1p(-hit))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit shingle hashes of a text."""
    return np.unique(ngram_hashes(word_hashes(text), width))


def _shifted(coordinates: int) -> np.ndarray:
    """Row ``p``: the second permutation's values at ``p``, ``p + 1``, ..."""
    if coordinates not in _tables:
        order = np.random.default_rng(11).permutation(_UNIVERSE).astype(np.uint32)
        ring = np.concatenate([order, order[:coordinates]])
        _tables[coordinates] = np.lib.stride_tricks.sliding_window_view(ring, coordinates)
    return _tables[coordinates]


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash coordinates of a non-empty shingle set."""
    places = (mix(shingles) >> np.uint64(44)).astype(np.int64)
    table = _shifted(coordinates)
    lowest = table[places[:2048]].min(axis=0)
    for start in range(2048, len(places), 2048):
        np.minimum(lowest, table[places[start:start + 2048]].min(axis=0), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray, rows: int = ROWS_PER_BAND) -> np.ndarray:
    """One 64-bit key per band of a signature."""
    bands = lowest.reshape(-1, rows).astype(np.uint64)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _sketcher(width: int, bands: int):
    @F.pandas_udf("n_shingles long, digest binary, bands array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                shingles = shingle_set(text, width)
                if len(shingles) == 0:
                    rows.append((0, None, None))
                    continue
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                rows.append((len(shingles), digest,
                             band_keys(signature(shingles, bands * ROWS_PER_BAND))))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "bands"])

    return sketch


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the first one it is connected with by links, where two
    sets are linked if 100 * |intersection| >= percent * |union|."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:  # by far the most frequent case
        common = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([0, int(100 * common < percent * (sizes.sum() - common))])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    rows, columns = rows[shared], (np.cumsum(counts > 1) - 1)[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    step = 4096
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, step):
        low, high = np.searchsorted(columns, [start, start + step])
        held = np.zeros((len(sets), step), dtype=np.float32)
        held[rows[low:high], columns[low:high] - start] = 1
        common += (held @ held.T).astype(np.int64)
    links = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(links, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(links, label[None, :], len(sets)).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def _block_linker(percent: int):
    def link(block: pa.Table) -> pa.Table:
        ids, sets = block["id"].combine_chunks(), block["shingles"].to_pylist()
        order = pc.array_sort_indices(ids).to_numpy()
        label = linked_rows([np.frombuffer(sets[row], dtype=np.uint64) for row in order], percent)
        joined = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": ids.take(pa.array(order[joined])), "b": ids.take(pa.array(order[label[joined]]))})

    return link


def _setter(width: int):
    @F.pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingle_set(text, width).tobytes())

    return shingles


def _owners(groups: DataFrame, sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """``digest`` and ``component`` (its smallest id) of linked groups of copies.

    ``groups`` has a row per distinct set: ``digest``, ``first`` (an id),
    ``size`` and ``bands``.  ``sets`` gives ``id`` and ``shingles`` for a table
    of ids; two of them are linked if they share ``percent`` of their union.
    """
    in_bands = groups.select(F.explode("bands").alias("bucket"), F.col("first").alias("id"), "size")
    # buckets of several bands with the same members are compared once
    buckets = (in_bands.groupBy("bucket")
               .agg(F.count("*").alias("members"), F.sum("size").alias("total"),
                    F.expr("bit_xor(xxhash64(id))").alias("who"))
               .where("members > 1")
               .groupBy("members", "total", "who").agg(F.min("bucket").alias("bucket"))
               .select("bucket", F.ceil(F.greatest(F.col("members") / BLOCK_DOCUMENTS,
                                                   F.col("total") / BLOCK_SHINGLES)).alias("blocks")))
    placed = (in_bands.join(buckets, "bucket")
              .withColumn("own", F.expr("pmod(xxhash64(id), blocks)"))
              .select("id", "bucket", "own",
                      F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
              .select("id", "bucket", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))
    placed = keep(placed)
    links = (placed.join(sets(placed.select("id").distinct()), "id").groupBy("bucket", "low", "high")
             .applyInArrow(_block_linker(percent), links_schema(groups, "first")))
    joined = components(links)
    return (groups.select("digest", "first")
            .join(joined.withColumnRenamed("node", "first"), "first", "left")
            .select("digest", F.coalesce("component", "first").alias("component")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets reach a Jaccard similarity.

    Returns one row per input row: the id, ``n_shingles`` (distinct shingles
    of ``width`` words), ``component_id`` (smallest id reachable over links)
    and ``kept`` (the id is its component's smallest).  Other columns of
    ``docs`` are not read.

    A text with fewer words than ``width`` is one shingle.  Null, empty and
    white-space texts have none and are linked with nothing, as are rows
    without an id.  Rows that repeat an id count as one document.  An empty
    table gives an empty result.

    Identical sets are grouped first, so a text repeated any number of times
    is compared once.  A pair exactly at the threshold is missed with a
    probability of at most ``MISS_RATE``; every reported link is exact.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = keep(
        texts.withColumn("sketch", _sketcher(width, band_count(percent))("text"))
        .select("id", "sketch.*"))

    groups = (sketches.where("id is not null and digest is not null")
              .groupBy("digest").agg(F.min("id").alias("first"), F.min("n_shingles").alias("size"),
                                     F.min_by("bands", "id").alias("bands")))
    groups = keep(groups)
    def sets(ids: DataFrame) -> DataFrame:
        return (texts.join(ids, "id", "left_semi").dropDuplicates(["id"])
                .withColumn("shingles", _setter(width)("text")).drop("text"))

    owners = _owners(groups, sets, percent)
    component = F.coalesce("component", "id")
    return (sketches.select("id", "n_shingles", "digest").join(owners, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))


#: Rows of a band where copies need only be found, not confirmed.
LOOSE_ROWS = 4


def loose_sketch(words: np.ndarray, width: int, percent: int) -> tuple[bytes | None, np.ndarray | None, bytes | None]:
    """Digest, band keys and signature of a text's shingle set for
    ``loose_groups``, from the hashes of its words; nothing without words."""
    shingles = np.unique(ngram_hashes(words, width))
    if len(shingles) == 0:
        return None, None, None
    lowest = signature(shingles, band_count(percent, LOOSE_ROWS) * LOOSE_ROWS)
    # every coordinate is an element of its own, so signatures compare as sets
    elements = (np.arange(len(lowest), dtype=np.uint64) << np.uint64(32)) | lowest
    return (hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), band_keys(lowest, LOOSE_ROWS),
            elements.tobytes())


def loose_groups(sketches: DataFrame, percent: int) -> DataFrame:
    """``digest`` and ``component`` of texts that are surely or nearly as alike
    as ``percent``, judged by their signatures alone.

    ``sketches`` has ``id``, ``digest``, ``bands`` and ``signature``.  The
    estimate must reach ``percent`` less 20: pairs at the limit are missed less
    than once in 10,000 times, and some pairs short of it are linked as well.
    """
    groups = keep(sketches.where("id is not null and digest is not null").groupBy("digest").agg(
        F.min("id").alias("first"), F.min_by("bands", "id").alias("bands"), F.min_by("signature", "id").alias("signature"))
        .withColumn("size", F.octet_length("signature") / 8))
    least = percent - 20
    # of two signatures that agree on a share x, x / (2 - x) of the union is shared
    return _owners(groups, lambda ids: groups.select(F.col("first").alias("id"), F.col("signature").alias("shingles")),
                   round(100 * least / (200 - least)))


def links_schema(docs: DataFrame, id_col: str) -> str:
    kind = docs.schema[id_col].dataType.simpleString()
    return f"a {kind}, b {kind}"


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that copy one with a smaller id.

    Rows without an id stay, and rows that repeat an id stay or go together.
    """
    groups = near_duplicates(docs, id_col, text_col, width, percent)
    copies = groups.where(~F.col("kept")).select(F.col(id_col).alias("copy")).distinct()
    return docs.join(copies, docs[id_col] == copies["copy"], "left_anti")
