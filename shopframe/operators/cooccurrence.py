"""Which items occur together most often, counted exactly.

Items are dealt out to parts, as many as there are pairs to count, and every
group's items go to the parts that hold one of them.  A task lists the pairs of
its part a portion at a time and adds up equal ones, so work and memory follow
the pairs that occur, not all that the items could form, and only each item's
best partners leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.operators.numbering import ranked
from shopframe.sources.storage import write_parquet

#: Items of one group that are handed over in a row.
BLOCK_ITEMS = 1024
#: Pairs that an average part counts.
PART_PAIRS = 1 << 22
#: Pairs that are listed at a time within a task.
BATCH_PAIRS = 1 << 22


def _pairs(batch: pa.RecordBatch, items: int) -> Iterator[np.ndarray]:
    """All pairs of each row's two lists, as ``left * items + right``."""
    left, right = batch.column("left"), batch.column("right")
    ones, others = (side.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for side in (left, right))
    inner = pc.list_value_length(right).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(inner)), pc.list_value_length(left).to_numpy(zero_copy_only=False))
    first, inner = (np.cumsum(inner) - inner)[row], inner[row]
    cuts = np.flatnonzero(np.diff(np.cumsum(inner) // BATCH_PAIRS)) + 1
    for one, start, size in zip(*(np.split(column, cuts) for column in (ones, first, inner))):
        place = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        yield np.repeat(one * items, size) + others[place]


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    key = np.concatenate(keys)
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return key[first], np.add.reduceat(np.concatenate(counts)[order], first) if len(first) else first


def _counter(items: int, keep: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for batch in batches:
            for pairs in _pairs(batch, items):
                key, times = np.unique(pairs, return_counts=True)
                keys.append(key)
                counts.append(times)
                # adding up only when the new ones outnumber the old keeps the work in proportion
                if sum(map(len, keys[1:])) > max(len(keys[0]), BATCH_PAIRS):
                    keys, counts = ([column] for column in _added(keys, counts))
        key, shared = _added(keys, counts)
        item, other = np.divmod(key, items)
        item, other, shared = (column[item != other] for column in (item, other, shared))
        order = np.lexsort((other, -shared, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item) + 1
        best = rank <= keep
        yield pa.RecordBatch.from_pydict({
            "number": item[best], "rank": rank[best].astype(np.int32),
            "other_number": other[order][best], "shared": shared[order][best]})

    return count


def _slices(values: Column) -> Column:
    """The array cut into pieces of bounded length."""
    starts = F.sequence(F.lit(1), F.size(values), F.lit(BLOCK_ITEMS))
    return F.transform(starts, lambda start: F.slice(values, start, F.lit(BLOCK_ITEMS)))


def deal_pairs(lists: DataFrame) -> DataFrame:
    """``part``, ``left`` and ``right``: each part's items of every list in
    ``members``, and all that they occur with."""
    pairs = lists.agg(F.sum(F.size("members").cast("long") * F.size("members"))).first()[0] or 0
    parts = max(1, -(-pairs // PART_PAIRS))
    held = F.array_distinct(F.transform("members", lambda number: number % parts))
    own = F.filter("members", lambda number: number % parts == F.col("part"))
    return (lists.select("members", F.explode(held).alias("part"))
            .select("part", "members", F.explode(_slices(own)).alias("left"))
            .select("part", "left", F.explode(_slices(F.col("members"))).alias("right"))
            .repartition(parts, "part"))


def top_partners(pairs: DataFrame, group: str, item: str, keep: int, path: str) -> DataFrame:
    """For each item the ``keep`` others that share most groups with it.

    ``pairs`` has a row per group and item; repeated rows change nothing and
    nulls take no part.  Returns ``item``, ``rank`` (from 1), ``other``,
    ``shared`` (groups that hold both) and ``other_groups`` (groups that hold
    the other).  Equal counts rank by ``other_groups`` and then ``other``.
    Working tables are written under ``path``.
    """
    held = write_parquet(pairs.select(F.col(group).alias("group"), F.col(item).alias("item"))
                         .where("group is not null and item is not null").distinct(), f"{path}/pairs")
    # items are numbered in the order in which equal counts rank
    sizes = held.groupBy("item").agg(F.count("*").alias("groups"))
    items = write_parquet(ranked(sizes, [F.col("groups"), F.col("item")], f"{path}/ranges"), f"{path}/items")
    lists = write_parquet(
        held.join(items, "item").groupBy("group").agg(F.collect_list(F.col("number").cast("int")).alias("members"))
        .where(F.size("members") > 1).select("members"), f"{path}/lists")
    found = deal_pairs(lists).select("left", "right").mapInArrow(
        _counter(items.count(), keep), "number long, rank int, other_number long, shared long")
    other = items.select(F.col("number").alias("other_number"), F.col("item").alias("other"),
                         F.col("groups").alias("other_groups"))
    return (found.join(other, "other_number").join(items.select("number", "item"), "number")
            .select("item", "rank", "other", "shared", "other_groups"))
