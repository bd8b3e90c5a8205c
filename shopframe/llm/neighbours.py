"""Approximate nearest neighbours over shifted space-filling curves.

Vectors are projected on a few random directions, and a Hilbert curve through
the projected space puts them in an order in which neighbours in space are
often neighbours in line.  Several curves with their own projection and shift
make up for what one tears apart.  Spark sorts each curve's order by range,
cuts it into cells of equal size, and every query is compared with the cells
within its reach; the best of all curves are merged and ranked by the exact
inner product.

The reach is a share of the table, so recall does not fall as the table grows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopframe.llm.durable import keep, to_driver

CURVES = 16
DIRECTIONS = 7
BITS = 9
#: Share of a curve's order that is searched on either side of a query.
REACH = 0.036
CELL_ROWS = 2048
CELL_QUERIES = 4096
#: Vectors that the projections' ranges are fitted on, at most.
FIT_VECTORS = 20_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each grid cell (one row of coordinates) on the Hilbert curve.

    From the coarsest bit to the finest, the curve's reflections and swaps of
    axes are undone; the Gray code of what remains is the place.
    """
    axes = cells.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for axis in axes:
            swap = (axes[0] ^ axis) & low
            inside = (axis >> np.uint64(bit)) & one == 0
            axes[0] ^= np.where(inside, swap, low)
            axis ^= np.where(inside, swap, np.uint64(0))
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flip = np.zeros(len(cells), dtype=np.uint64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> np.uint64(bit)) & one == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    keys = np.zeros(len(cells), dtype=np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << one | ((axis ^ flip) >> np.uint64(bit)) & one
    return keys


class Curves:
    """Projections, ranges and shifts of all curves.

    Candidates get one more coordinate that brings them all to the length of
    the longest, and queries are scaled to it, so that the largest inner
    product becomes the smallest distance.
    """

    def __init__(self, sample: np.ndarray, longest: float, curves: int = CURVES, seed: int = 5):
        rng = np.random.default_rng(seed)
        self._longest = longest
        size = sample.shape[1] + 1
        self._directions = [np.linalg.qr(rng.normal(size=(size, size)))[0][:, :DIRECTIONS] for _ in range(curves)]
        self._shifts = rng.random((curves, min(DIRECTIONS, size)))
        lifted = self._lifted(sample, np.zeros(len(sample), dtype=bool))
        self._ranges = []
        for directions in self._directions:
            places = lifted @ directions
            spread = 4 * places.std(axis=0) + 1e-12
            self._ranges.append((places.mean(axis=0) - spread, 2 * spread))

    def _lifted(self, vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
        lengths = np.linalg.norm(vectors, axis=1)
        scaled = vectors / np.where(queries, lengths, self._longest)[:, None]
        rest = np.where(queries, 0.0, np.sqrt(np.maximum(0.0, 1 - (lengths / self._longest) ** 2)))
        return np.concatenate([scaled, rest[:, None]], axis=1)

    def keys(self, vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """One key per vector and curve."""
        lifted = self._lifted(vectors, queries)
        columns = []
        for directions, (low, width), shift in zip(self._directions, self._ranges, self._shifts):
            # the grid is twice as wide as the data, which leaves room to shift it
            places = ((lifted @ directions - low) / width + shift) / 2
            grid = np.clip(places * (1 << BITS), 0, (1 << BITS) - 1)
            columns.append(hilbert_keys(grid, BITS))
        return np.stack(columns, axis=1).view(np.int64)


def _best_in_cell(count: int):
    def best(cell: pd.DataFrame) -> pd.DataFrame:
        asks = cell["query"].to_numpy()
        vectors = np.stack(cell["vector"].to_numpy()).astype(np.float64)
        ids = cell["id"].to_numpy()
        asked, held = ids[asks], ids[~asks]
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": ids[:0], "id": ids[:0], "score": np.zeros(0)})
        scores = vectors[asks] @ vectors[~asks].T
        scores[asked[:, None] == held[None, :]] = -np.inf
        least = np.partition(scores, -min(count, len(held)), axis=1)[:, -min(count, len(held))]
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        found = scores[row, column]
        order = np.lexsort((held[column], -found, row))
        row, column, found = row[order], column[order], found[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        top = place < count
        return pd.DataFrame({"query_id": asked[row[top]], "id": held[column[top]], "score": found[top]})

    return best


def _ranked(keyed: DataFrame) -> tuple[DataFrame, int]:
    """``keyed`` rows (id, query, curve, key) with their place in the curve's
    order, and the number of rows per curve.

    A range-partitioned sort gives the order; the driver only adds up the row
    counts of the partitions.
    """
    tie = F.xxhash64("curve", "id", "query")
    order = ["curve", "key", "tie"]
    placed = keep(keyed.withColumn("tie", tie).repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("id", "query", "curve", F.monotonically_increasing_id().alias("at")))
    runs = (placed.groupBy(F.shiftright("at", 33).alias("part"), "curve")
            .agg(F.count("*").alias("n"), F.min("at").alias("first")).orderBy("curve", "part").collect())
    before: dict[int, int] = {}
    starts = []
    for run in runs:
        starts.append((run["part"], run["curve"], before.get(run["curve"], 0) - run["first"]))
        before[run["curve"]] = before.get(run["curve"], 0) + run["n"]
    if not starts:
        return placed.select("id", "query", "curve", F.lit(0).cast("long").alias("place")), 0
    offsets = keyed.sparkSession.createDataFrame(starts, "part long, curve int, offset long")
    ranked = (placed.withColumn("part", F.shiftright("at", 33)).join(F.broadcast(offsets), ["part", "curve"])
              .select("id", "query", "curve", (F.col("at") + F.col("offset")).alias("place")))
    return ranked, max(before.values())


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding", reach: float = REACH) -> DataFrame:
    """The ``count`` nearest found for every row that ``is_query`` selects.

    Nearness is the inner product in double precision; ties go to the smaller
    id, and a query is not its own neighbour.  Returns ``query_id``, ``rank``
    (from 1), the neighbour's id and ``score``.

    Rows without an id and vectors that are null, zero, not finite or of
    another length than most take no part.  Rows that repeat an id count once.
    Other columns are not read.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = (vectors.select(vectors[id_col].alias("id"), vectors[vector_col].alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("query"))
            .where(F.col("id").isNotNull() & usable(F.col("vector"))))
    size = rows.agg(F.mode(F.size("vector"))).first()[0]
    if size is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, {id_col} {kind}, score double")
    rows = keep(rows.where(F.size("vector") == size).groupBy("id")
                .agg(F.min("vector").alias("vector"), F.max("query").alias("query")))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest, total, queries = rows.agg(
        F.sqrt(F.max(squares)), F.count("*"), F.sum(F.col("query").cast("long"))).first()
    sample = to_driver(rows.orderBy(F.xxhash64("id"), "id").limit(FIT_VECTORS).select("vector"))["vector"]
    curves = spark.sparkContext.broadcast(Curves(np.stack(sample.to_numpy()).astype(np.float64), longest))

    # a query is placed as a query and, for the others, as a candidate
    both = rows.select("id", "vector", F.explode(F.when(F.col("query"), F.array(F.lit(True), F.lit(False)))
                                                 .otherwise(F.array(F.lit(False)))).alias("query"))

    def keys(found: pd.Series, asks: pd.Series) -> pd.Series:
        return pd.Series(list(curves.value.keys(np.stack(found.to_numpy()).astype(np.float64), asks.to_numpy())))

    keyed = both.select("id", "query", F.posexplode(
        F.pandas_udf(keys, "array<long>")("vector", "query")).alias("curve", "key"))
    ranked, length = _ranked(keyed)

    each_way = math.ceil(reach * total)
    # queries that meet in one cell are dealt out, each part with its own copy of the cell
    parts = max(1, math.ceil(queries / length * (CELL_ROWS + 2 * each_way) / CELL_QUERIES))
    cells = F.when(F.col("query"), F.sequence(
        F.floor(F.greatest(F.lit(0), F.col("place") - each_way) / CELL_ROWS),
        F.floor(F.least(F.lit(length - 1), F.col("place") + each_way) / CELL_ROWS))
    ).otherwise(F.array(F.floor(F.col("place") / CELL_ROWS)))
    lots = F.when(F.col("query"), F.array(F.expr(f"pmod(xxhash64(id), {parts}L)"))
                  ).otherwise(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    visits = (ranked.select("id", "query", "curve", F.explode(cells).alias("cell"), lots.alias("lots"))
              .select("id", "query", "curve", "cell", F.explode("lots").alias("lot")))
    found = (visits.join(rows.select("id", "vector"), "id").groupBy("curve", "cell", "lot")
             .applyInPandas(_best_in_cell(count), f"query_id {kind}, id {kind}, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
