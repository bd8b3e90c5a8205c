"""Ranked lexical search: the documents that best match each query text.

Documents become short lists of the query terms they hold.  Blocks of them are
then inverted, and every posting list gets a sparse table that answers "highest
impact between these two documents" with two look-ups.  The search is
best-first over intervals of documents: the summed answers of a query's terms
bound every score in an interval, the most promising interval is split at its
document of greatest impact, that document is scored exactly, and intervals
that cannot reach the best scores so far are never opened.

Scores are integers, so they don't depend on how documents are dealt out.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.llm.durable import keep, to_driver

#: Postings that are inverted together; bounds a task's memory.
BLOCK_POSTINGS = 500_000
#: Terms of queries that are searched for in one pass over the documents.
PASS_TERMS = 500_000
#: Intervals of a query that are split at a time.
SPLITS = 32

_PLACE = 32


def _term_bytes() -> bytes:
    """Lower-cases A-Z and turns all other ASCII but letters and digits into
    spaces; the bytes of longer characters stay."""
    return bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                 for b in range(256))


_TERM_BYTES = _term_bytes()


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text: runs of ASCII letters and digits and of all characters
    beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term adds to the score of a document that holds it ``counts``
    times, before its weight; long documents get less."""
    norm = 25 + 75 * lengths * documents // max(total, 1)
    return 1_000_000_000 * counts // (1000 * counts + 8 * norm)


class Postings:
    """Posting lists of a block of documents, ordered by term and document,
    with range maxima.  A stored value is an impact and, below it, the place
    of its document."""

    def __init__(self, terms: np.ndarray, places: np.ndarray, impact: np.ndarray, documents: int):
        order = np.lexsort((places, terms))
        self.documents = documents
        self._keys = np.append(terms[order].astype(np.int64) * documents + places[order], np.iinfo(np.int64).max)
        values = (impact[order] << _PLACE) | places[order]
        longest = int(np.bincount(terms).max(initial=1))
        self._maxima = [np.append(values, 0)]
        for step in range(longest.bit_length() - 1):
            last = self._maxima[-1]
            wider = last.copy()
            np.maximum(last[:-(1 << step)], last[1 << step:], out=wider[:-(1 << step)])
            self._maxima.append(wider)
        self._maxima = np.stack(self._maxima)

    def _highest(self, first: np.ndarray, past: np.ndarray) -> np.ndarray:
        """Greatest value in each stretch of a posting list, 0 where it is empty."""
        length = past - first
        level = np.frexp(np.maximum(length, 1))[1] - 1
        both = np.maximum(self._maxima[level, first], self._maxima[level, np.maximum(past - (1 << level), 0)])
        return np.where(length > 0, both, 0)

    def search(self, terms: np.ndarray, weights: np.ndarray, size: int, least: int = 1) -> list[tuple[int, int]]:
        """(score, place) of the documents that score ``least`` or more and are
        among the ``size`` best, with all that tie with the last of them."""
        base = terms * self.documents
        # an interval of documents is a stretch of each term's list (a column)
        first = np.searchsorted(self._keys, base)[None, :]
        past = np.searchsorted(self._keys, base + self.documents)[None, :]
        best: list[int] = []   # the highest scores so far, as a heap
        found: list[tuple[int, int]] = []
        waiting: list[tuple] = []
        serial = count()
        while True:
            top = self._highest(first, past)
            parts = (top >> _PLACE) * weights
            bounds = parts.sum(axis=1)
            split = top[np.arange(len(top)), parts.argmax(axis=1)] & ((1 << _PLACE) - 1)
            for row in np.flatnonzero(bounds >= least):
                heapq.heappush(waiting, (-int(bounds[row]), next(serial), split[row], first[row], past[row]))
            taken = []
            while waiting and len(taken) < SPLITS and -waiting[0][0] >= least:
                taken.append(heapq.heappop(waiting))
            if not taken:
                return [pair for pair in found if pair[0] >= least]
            _, _, places, first, past = map(np.array, zip(*taken))
            keys = base + places[:, None]
            at = np.searchsorted(self._keys, keys)
            held = self._keys[at] == keys
            scores = (np.where(held, self._maxima[0][at] >> _PLACE, 0) * weights).sum(axis=1)
            for score, place in zip(scores.tolist(), places.tolist()):
                if score >= least:
                    found.append((score, place))
                    heapq.heappush(best, score)
                    if len(best) > size:
                        heapq.heappop(best)
                    if len(best) == size:
                        least = max(least, best[0])
            first, past = np.concatenate([first, at + held]), np.concatenate([at, past])


def _counter(vocabulary: Broadcast):
    def count_terms(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = vocabulary.value
        for texts in batches:
            rows = []
            for text in texts:
                terms = terms_of(text)
                held = [(known[term], times) for term, times in Counter(terms).items() if term in known]
                rows.append((len(terms), [term for term, _ in held], [times for _, times in held]))
            yield pd.DataFrame(rows, columns=["length", "terms", "times"])

    return count_terms


def _blocks(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Consecutive rows with about ``BLOCK_POSTINGS`` terms together."""
    block = np.cumsum(batch["terms"].map(len).to_numpy()) // BLOCK_POSTINGS
    for _, rows in batch.groupby(block, sort=False):
        yield rows


def _searcher(shared: Broadcast, size: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, documents, total = shared.value
        least = [1] * len(queries)
        best: list[list[int]] = [[] for _ in queries]
        for batch in batches:
            for rows in _blocks(batch):
                held = rows["terms"].map(len).to_numpy()
                if not held.any():
                    continue
                places = np.repeat(np.arange(len(rows)), held)
                terms, times = (np.concatenate(rows[name].to_numpy()).astype(np.int64) for name in ("terms", "times"))
                postings = Postings(terms, places, impacts(times, rows["length"].to_numpy()[places], documents, total),
                                    len(rows))
                found = []
                for number, (query_terms, weights) in enumerate(queries):
                    hits = sorted(postings.search(query_terms, weights, size, least[number]), reverse=True)
                    best[number] = heapq.nlargest(size, best[number] + [score for score, _ in hits[:size]])
                    if len(best[number]) == size:
                        least[number] = best[number][-1]
                    found += [(number, place, score) for score, place in hits]
                if found:
                    number, place, score = zip(*found)
                    yield pd.DataFrame({"query": number, "id": rows["id"].iloc[list(place)].to_numpy(), "score": score})

    return search


def _search_pass(docs: DataFrame, queries: list[dict], size: int) -> DataFrame:
    """``query`` (place in ``queries``), ``id`` and ``score`` of candidates.

    A query has ``terms`` and the ``times`` that each occurs in it.
    """
    context = docs.sparkSession.sparkContext
    vocabulary = {term: place for place, term in enumerate(sorted({t for query in queries for t in query["terms"]}))}
    counted = F.pandas_udf(_counter(context.broadcast(vocabulary)), "length long, terms array<int>, times array<int>")
    held = keep(docs.select("id", counted("text").alias("held")).select("id", "held.*"))
    documents, total = held.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = to_driver(held.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")))
    weights = np.full(len(vocabulary), weight(documents, 0), dtype=np.int64)
    weights[holding["term"]] = [weight(documents, n) for n in holding["n"]]
    numbered = []
    for query in queries:
        own = np.array([vocabulary[term] for term in query["terms"]], dtype=np.int64)
        numbered.append((own, weights[own] * np.array(query["times"], dtype=np.int64)))
    shared = context.broadcast((numbered, documents, total))
    kind = docs.schema["id"].dataType.simpleString()
    return held.where("id is not null").mapInPandas(_searcher(shared, size), f"query int, id {kind}, score long")


def _counted(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"term": term, "times": times} for term, times in Counter(terms_of(text)).items()]
                      for text in texts], dtype=object)


def search(docs: DataFrame, queries: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``size`` best documents for every query text.

    Returns the query's id, ``rank`` (1 is the best), the document's id and
    ``score``; documents that share no term of any weight with a query are not
    listed, equal scores rank by ascending document id.  Other columns are not
    read.

    Null and empty texts have no terms: such documents are never found and such
    queries find nothing.  Rows that repeat a document id are documents of
    their own; those without an id count as documents but are not found.  The
    texts of a repeated query id make one longer query, counted once where they
    are equal.  An empty table gives an empty result.

    Queries are searched for in passes over the documents, each with about
    ``PASS_TERMS`` of their terms, so their number is not limited by memory.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    wanted = keep(queries.select(queries[query_col].alias("query"), queries[query_text_col].alias("text")).distinct()
                  .select("query", F.explode(F.pandas_udf(_counted, "array<struct<term binary, times long>>")("text")).alias("part"))
                  .groupBy("query", "part.term").agg(F.sum("part.times").alias("times"))
                  .groupBy("query").agg(F.collect_list("term").alias("terms"), F.collect_list("times").alias("times")))
    passes = max(1, math.ceil((wanted.agg(F.sum(F.size("terms"))).first()[0] or 0) / PASS_TERMS))
    query_kind, kind = (t.dataType.simpleString() for t in (queries.schema[query_col], docs.schema[id_col]))
    found = docs.sparkSession.createDataFrame([], f"query {query_kind}, id {kind}, score long")
    for number in range(passes):
        chosen = wanted.where(F.expr(f"pmod(xxhash64(query), {passes})") == number).toArrow().to_pylist()
        if chosen:
            names = docs.sparkSession.createDataFrame(
                [(place, row["query"]) for place, row in enumerate(chosen)], f"place int, query {query_kind}")
            hits = _search_pass(texts, chosen, size)
            found = found.union(hits.join(F.broadcast(names), hits["query"] == names["place"])
                                .select(names["query"], "id", "score"))
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
            .select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score"))
