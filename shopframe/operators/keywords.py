"""The words that set one group of texts apart from the others."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.operators.skew import salted_join
from shopframe.sources.storage import write_parquet


def trimmed_words(text: str) -> Column:
    """The lower-cased pieces between single spaces, without ASCII punctuation
    at their ends; none for a null text."""
    pieces = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), " ")
    return F.filter(F.transform(pieces, lambda piece: F.btrim(piece, F.lit(string.punctuation))), lambda word: word != "")


def keywords(texts: DataFrame, group: str, columns: list[str], keep: int, path: str) -> DataFrame:
    """``group``, ``rank``, ``word``, ``rows`` and ``score`` of the ``keep``
    words that score highest in each group.

    A word's score is the number of the group's rows that hold it, times the
    logarithm of how few groups do.  Equal scores (to six decimals) rank by
    word.  Rows are reduced to counts per group and word before anything is
    joined; these are written to ``path``.  A word that nearly every group
    uses is spread over many tasks.
    """
    words = F.array_distinct(F.concat(*[trimmed_words(column) for column in columns]))
    # an empty word stands for the row itself, so that one pass also counts the groups
    counts = write_parquet(texts.select(group, F.explode(F.array_append(words, F.lit(""))).alias("word"))
                           .groupBy(group, "word").agg(F.count("*").alias("rows")), path)
    groups = counts.where("word = ''").count()
    counts = counts.where("word <> ''")
    spread = counts.groupBy("word").agg(F.count("*").alias("_groups"))
    score = F.round(F.col("rows") * F.log(F.lit(groups + 1) / (F.col("_groups") + 1)), 6)
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.col("score").desc(), "word"))
    return (salted_join(counts, spread, "word", salt_columns=[group]).withColumn("score", score)
            .withColumn("rank", rank).where(F.col("rank") <= keep).select(group, "rank", "word", "rows", "score"))
