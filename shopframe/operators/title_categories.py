"""Categories learned from the words of titles (naive Bayes, as joins)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions.columns import empty_to_null
from shopframe.operators.skew import salted_join

#: Count that every word is granted in every category.
SMOOTHING = 0.1


def _words(title: str) -> Column:
    """Distinct words of a lower-case title."""
    return F.array_distinct(F.array_remove(F.split(title, r"\s+", -1), ""))


def word_evidence(labelled: DataFrame) -> DataFrame:
    """``word`` and ``evidence``: for every category with the word, how much
    more it speaks for that category than for one without it.

    ``labelled`` has ``_title`` (lower case) and ``category``.
    """
    counts = (labelled.select("category", F.explode(_words("_title")).alias("word"))
              .groupBy("word", "category").agg(F.count("*").alias("n")))
    return counts.groupBy("word").agg(F.collect_list(F.struct(
        "category", F.log((F.col("n") + SMOOTHING) / SMOOTHING).alias("gain"))).alias("evidence"))


def categories_of_titles(titles: DataFrame, labelled: DataFrame) -> DataFrame:
    """``_title`` and ``category``: the likeliest category of each title among
    those that share a word with it; titles without such a word are left out.
    """
    sizes = labelled.groupBy("category").agg(
        F.count("*").alias("rows"), F.sum(F.size(_words("_title"))).alias("words"))
    evidence = word_evidence(labelled)
    vocabulary = evidence.count()
    known = salted_join(titles.select("_title", F.explode(_words("_title")).alias("word")), evidence, "word")
    scores = (known.select("_title", "word", F.inline("evidence"))
              .groupBy("_title", "category").agg(F.sum("gain").alias("gain")))
    lengths = known.groupBy("_title").agg(F.count("*").alias("held"))
    score = (F.log("rows") + F.col("gain")
             - F.col("held") * F.log(F.col("words") + F.lit(SMOOTHING * max(vocabulary, 1))))
    return (scores.join(lengths, "_title").join(sizes, "category")
            .groupBy("_title").agg(F.max(F.struct(score.alias("score"), "category"))["category"].alias("category")))


def impute_categories(rows: DataFrame) -> DataFrame:
    """``asin``, ``category`` and ``imputed`` for every row of a table with
    ``asin``, ``title`` and ``category``.

    A null or empty category is replaced by the likeliest one for the title, or
    by the most frequent one where no word of the title is known; it stays null
    only if no row has a category.  Titles that are equal in lower case get the
    same category.
    """
    missing = empty_to_null("category").isNull()
    titled = rows.select("asin", "category", missing.alias("imputed"),
                         F.lower(F.coalesce("title", F.lit(""))).alias("_title"))
    labelled, open_rows = titled.where("not imputed"), titled.where("imputed").select("asin", "_title")
    common = (labelled.groupBy("category").agg(F.count("*").alias("n"))
              .orderBy(F.col("n").desc(), "category").first())
    learned = categories_of_titles(open_rows.select("_title").distinct(), labelled)
    filled = salted_join(open_rows, learned, "_title", "left").select(
        "asin", F.coalesce("category", F.lit(common["category"] if common else None)).alias("category"),
        F.lit(True).alias("imputed"))
    return labelled.select("asin", "category", "imputed").union(filled)
