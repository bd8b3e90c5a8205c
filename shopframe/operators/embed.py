"""Skip-gram word vectors over product titles (Spark ML ``Word2Vec``).

Tokens are the lower-cased title split at every single space.  The
vocabulary is every token with at least ``min_count`` occurrences in total;
Spark counts them with a distributed reduce, trains on the executors and
keeps a vocabulary x size matrix on the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.columns import tokenize


def title_tokens(df: DataFrame, key: str = "asin", title: str = "title") -> DataFrame:
    """``key, tokens`` for every row."""
    return df.select(key, tokenize(title).alias("tokens"))


def token_counts(tokens: DataFrame, key: str = "asin", min_count: int = 100) -> DataFrame:
    """``word, occurrences, titles, in_vocabulary`` for every distinct token.

    Two aggregations, both with map-side partial aggregation: first per
    (row, token), then per token.  A very common token (the empty token,
    say) therefore reaches the final step as one row per partition.
    """
    per_row = tokens.select(key, F.explode("tokens").alias("word")).groupBy(key, "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_row.groupBy("word").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("titles")
    ).withColumn("in_vocabulary", F.col("occurrences") >= F.lit(min_count))


def fit_word_vectors(tokens: DataFrame, size: int = 16, min_count: int = 100,
                     seed: int = 102, partitions: int = 4, window: int = 5,
                     max_iter: int = 1, tokens_col: str = "tokens") -> Word2VecModel | None:
    """Train skip-gram vectors; None when no token reaches ``min_count``."""
    from pyspark.errors import IllegalArgumentException

    trainable = tokens.where(F.col(tokens_col).isNotNull())
    w2v = Word2Vec(
        vectorSize=size, minCount=min_count, seed=seed, numPartitions=partitions,
        windowSize=window, maxIter=max_iter, inputCol=tokens_col, outputCol="title_vector",
    )
    try:
        return w2v.fit(trainable)
    except IllegalArgumentException as exc:
        # Spark refuses an empty vocabulary with this requirement; checking
        # it here saves a separate counting pass over all titles.
        if "vocabulary size should be > 0" in str(exc):
            return None
        raise


def fit_or_load_word_vectors(tokens: DataFrame, model_dir: str, **params) -> Word2VecModel | None:
    """``fit_word_vectors``, trained once per ``model_dir``.

    Training on several partitions is not bit-for-bit repeatable, so jobs
    that must share one set of vectors (vocabulary, neighbours, title
    averages) load the model saved here instead of retraining.  The model is
    saved to a staging folder and renamed into place; if another run got
    there first, its model is used.
    """
    from shopframe.session import run_id
    from shopframe.sources import storage

    spark = tokens.sparkSession
    if storage.is_complete(spark, f"{model_dir}/metadata"):
        return Word2VecModel.load(model_dir)
    model = fit_word_vectors(tokens, **params)
    if model is None:
        return None
    staging = f"{model_dir}-{run_id()}.staging"
    try:
        model.write().save(staging)
        if not storage.rename(spark, staging, model_dir):
            return Word2VecModel.load(model_dir)
    finally:
        storage.delete_own(spark, staging)
    return model


def vocabulary(model: Word2VecModel | None, spark: SparkSession) -> DataFrame:
    """``word, vector`` (array<double>) for every vocabulary word."""
    if model is None:
        return spark.createDataFrame([], "word STRING, vector ARRAY<DOUBLE>")
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def nearest_words(model: Word2VecModel | None, words: list[str], k: int = 10) -> list[tuple]:
    """``(query_word, rank, word, similarity)`` for the up to ``k`` most
    cosine-similar vocabulary words of each known query word.

    The model lives on the driver, so the search runs there; a query word
    outside the vocabulary yields no rows.
    """
    if model is None:
        return []
    known = {r["word"] for r in model.getVectors().where(F.col("word").isin(words)).select("word").collect()}
    out = []
    for query in words:
        if query not in known:
            continue
        for rank, (word, sim) in enumerate(model.findSynonymsArray(query, k), start=1):
            out.append((query, rank, word, float(sim)))
    return out


def synonyms(model: Word2VecModel | None, word: str, k: int = 10) -> list[tuple[str, float]] | None:
    """``[(word, similarity)]`` for one query word, None when unknown."""
    if model is None or model.getVectors().where(F.col("word") == word).isEmpty():
        return None
    return [(w, s) for _, _, w, s in nearest_words(model, [word], k)]


def title_vectors(model: Word2VecModel | None, tokens: DataFrame, size: int = 16,
                  key: str = "asin") -> DataFrame:
    """``key, title_vector``: sum of the in-vocabulary token vectors divided
    by the title's total token count (zeros when none is known)."""
    if model is None:
        zeros = F.array_repeat(F.lit(0.0), size)
        return tokens.select(key, zeros.alias("title_vector"))
    return model.transform(tokens).select(
        key, vector_to_array("title_vector").alias("title_vector")
    )
