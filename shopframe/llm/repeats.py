"""Find and collapse passages that repeat themselves without a break.

A periodic run is a stretch of consecutive words in which every word equals
the one a fixed number of words, the period, before it.  Long periods are found
by minimizers at several scales.  At a scale of ``k`` words, every run of
``k`` words gets a hash, and the lowest hash of each window is kept.  In a run
whose period is at most ``k``, equal stretches of ``k`` words lie whole periods
apart and windows one period apart keep corresponding ones, so two neighbouring
equal minimizers stand exactly one period apart.  Such a pair seeds a run, which
is extended word by word to both sides.  Periods too short for this are found
by comparing the text with itself at every short lag.

Runs must repeat at least four times over; the windows are sized for that.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.words import mix

#: A run holds its period at least this many times.
REPEATS = 4
#: Periods up to this are found by direct comparison.
SHORT_PERIOD = 8
#: Words of several texts that are searched together.
BATCH_WORDS = 1 << 15

_STEP = 256


def _window_lows(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest value in every window of ``width`` values: each window is
    the end of one block and the beginning of the next."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ends = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.minimum.accumulate(blocks, axis=1).ravel()
    windows = len(values) - width + 1
    return np.minimum(ends[:windows], starts[width - 1:width - 1 + windows])


def _seeds(hashes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of neighbouring equal minimizers, for distances
    over half of ``scale`` and up to it."""
    bits = np.uint64(len(hashes).bit_length())
    place = (np.uint64(1) << bits) - np.uint64(1)
    ranked = (mix(hashes) & ~place) | np.arange(len(hashes), dtype=np.uint64)
    lows = _window_lows(ranked, scale // 2)
    chosen = (lows[np.append(True, lows[1:] != lows[:-1])] & place).astype(np.int64)
    chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
    distance = np.diff(chosen)
    seed = (hashes[chosen[1:]] == hashes[chosen[:-1]]) & (distance > scale // 2) & (distance <= scale)
    return chosen[:-1][seed], distance[seed]


def _agreement(one: np.ndarray, other: np.ndarray) -> int:
    """How many values two arrays share from their beginnings on."""
    step, start = _STEP, 0
    size = min(len(one), len(other))
    while start < size:
        differ = one[start:start + step] != other[start:start + step][:size - start]
        if differ.any():
            return start + int(differ.argmax())
        start, step = start + step, 2 * step
    return size


def _extended(words: np.ndarray, places: np.ndarray, distances: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of the runs around the seeds."""
    order = np.lexsort((places, distances))
    lag, end = 0, 0
    for place, distance in zip(places[order].tolist(), distances[order].tolist()):
        if distance == lag and place < end:
            continue
        lag = distance
        after = _agreement(words[place:len(words) - lag], words[place + lag:])
        before = _agreement(words[:place][::-1], words[lag:place + lag][::-1])
        end = place + after
        yield place - before, before + after + lag, lag


def _short_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for lag in range(1, min(SHORT_PERIOD, len(words) - 1) + 1):
        same = np.zeros(len(words) - lag + 2, dtype=bool)
        same[1:-1] = words[lag:] == words[:-lag]
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, ends = edges[0::2], edges[1::2]
        held = ends - starts >= (REPEATS - 1) * lag
        for start, end in zip(starts[held].tolist(), ends[held].tolist()):
            yield start, end - start + lag, lag


def runs_of(words: np.ndarray, least: int = 6, longest: int | None = None) -> list[tuple[int, int, int]]:
    """(start, length, period) of all maximal runs, by start and period.

    ``words`` are numbers that stand for words.  A run has at least ``least``
    words and holds its smallest period four times or more.  ``longest`` is the
    greatest length that a run can have, if that is known.
    """
    longest = longest or len(words)
    found = list(_short_runs(words))
    hashes, scale = words.astype(np.uint64), 1
    while len(hashes) > scale and REPEATS * scale < 2 * longest:
        hashes = mix(hashes[:-scale] * np.uint64(0x9E3779B97F4A7C15) + hashes[scale:])
        scale *= 2
        if scale > SHORT_PERIOD and len(hashes) >= scale // 2:
            found += _extended(words, *_seeds(hashes, scale))
    smallest: dict[tuple[int, int], int] = {}
    for start, length, period in sorted(set(found), key=lambda run: run[2]):
        if length >= max(least, REPEATS * period):
            # the same stretch is found at multiples of its period, too
            smallest.setdefault((start, length), period)
    return sorted((start, length, period) for (start, length), period in smallest.items())


def kept_words(count_words: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which words stay when only the first period of every run does."""
    change = np.zeros(count_words + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change)[:-1] == 0


def _batches(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """Words of consecutive texts, about ``BATCH_WORDS`` at a time."""
    batch, size = [], 0
    for text in texts:
        batch.append((text or "").encode().split())
        size += len(batch[-1])
        if size >= BATCH_WORDS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _search(batch: list[list[bytes]], least: int) -> Iterator[tuple[list, str]]:
    """Runs and collapsed text of each text in a batch.  The texts are searched
    as one; a number of its own between two keeps runs apart."""
    numbers: dict[bytes, int] = {}
    fresh = count()
    line = np.empty(sum(map(len, batch)) + len(batch), dtype=np.int64)
    starts, at = [], 0
    for words in batch:
        starts.append(at)
        line[at:at + len(words)] = np.fromiter(map(numbers.setdefault, words, fresh), np.int64, len(words))
        at += len(words) + 1
        line[at - 1] = next(fresh)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in batch]
    found = runs_of(line, least, max(map(len, batch)))
    owners = np.searchsorted(starts, [start for start, _, _ in found], side="right") - 1
    for owner, (start, length, period) in zip(owners.tolist(), found):
        runs[owner].append((start - starts[owner], length, period))
    for words, own in zip(batch, runs):
        if own:
            words = [words[place] for place in np.flatnonzero(kept_words(len(words), own))]
        yield own, b" ".join(words).decode()


def _finder(least: int):
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [row for batch in _batches(texts) for row in _search(batch, least)]
        names = ("start", "length", "period")
        return pd.DataFrame({"runs": pd.Series([[dict(zip(names, run)) for run in runs] for runs, _ in rows], dtype=object),
                             "collapsed": pd.Series([text for _, text in rows], dtype=object)})

    return F.pandas_udf(find, "runs array<struct<start long, length long, period long>>, collapsed string")


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 6) -> DataFrame:
    """One row per document: the id, ``runs`` and ``collapsed``.

    ``runs`` lists the periodic runs of at least ``least`` words that hold
    their period four times or more, by start and period: ``start`` (word
    number from 0), ``length`` and ``period`` in words.  ``collapsed`` is the
    text with only the first period of each run left, its words joined by one
    space.  Words are separated by ASCII white space and compared exactly.

    Null, empty and white-space texts have no runs and an empty ``collapsed``.
    Ids may repeat or be null, and other columns are not read.
    """
    return docs.select(docs[id_col], _finder(least)(docs[text_col]).alias("found")).select(id_col, "found.*")
