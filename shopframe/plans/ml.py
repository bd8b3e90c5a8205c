"""Title embeddings, category encodings and rating trees as jobs.

Inputs are ``product_processed`` (titles and categories) and the two
model-ready rating tables ``ml_features_train`` / ``ml_features_test``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe import __version__
from shopframe.operators import embed, encode, trees
from shopframe.operators.profile import vector_mean
from shopframe.operators.skew import salted_join
from shopframe.session import output_root
from shopframe.sources.storage import fingerprint
from shopframe.sources.tables import input_path, read_input

VECTOR_SIZE = 16
MIN_COUNT = 100
TITLES_PER_TASK = 100_000
PCA_K = 15
DEPTHS = (5, 7, 9, 12)


def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "product_processed")


# --- titles ------------------------------------------------------------------

def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, tokens``: each title lower-cased and split at single spaces."""
    return embed.title_tokens(_processed(spark, data_dir))


def title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and title counts of every token, with the vocabulary flag."""
    return embed.token_counts(embed.title_tokens(_processed(spark, data_dir)), min_count=MIN_COUNT)


def default_query_words(counts: DataFrame, n: int = 3) -> list[str]:
    """The ``n`` most frequent non-empty vocabulary tokens (a top-n report)."""
    rows = (counts.where(F.col("in_vocabulary") & (F.col("word") != ""))
            .orderBy(F.col("occurrences").desc(), F.col("word")).limit(n).collect())
    return [r["word"] for r in rows]


def training_tasks(spark: SparkSession, titles: int) -> int:
    """Tasks to train word vectors in: as many as the cluster runs at once, but
    none with so few titles that averaging the tasks' vectors blurs them."""
    return max(4, min(spark.sparkContext.defaultParallelism, titles // TITLES_PER_TASK))


def word_model(spark: SparkSession, data_dir: str, partitions: int | None = None):
    """Title tokens and the word-vector model for ``data_dir``.

    The model is trained once per version of the input, the library and the
    parameters, and kept under the output root, so every job over the same titles uses the
    same vectors.
    """
    tokens = embed.title_tokens(_processed(spark, data_dir))
    source = input_path(data_dir, "product_processed")
    partitions = partitions or training_tasks(spark, tokens.count())
    key = f"{fingerprint(spark, source)}-v{__version__}-s{VECTOR_SIZE}-m{MIN_COUNT}-p{partitions}"
    model = embed.fit_or_load_word_vectors(
        tokens, f"{output_root(spark)}/models/word2vec/{key}",
        size=VECTOR_SIZE, min_count=MIN_COUNT, partitions=partitions)
    return tokens, model


def title_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, vector`` for the learned vocabulary."""
    _, model = word_model(spark, data_dir)
    return embed.vocabulary(model, spark)


def nearest_title_words(spark: SparkSession, data_dir: str,
                        words: list[str] | str | None = None, k: int = 10) -> DataFrame:
    """``query_word, rank, word, similarity`` for the query words (a list or
    a comma-separated string; default: the three most frequent title
    words)."""
    if isinstance(words, str):
        words = words.split(",")
    k = int(k)
    tokens, model = word_model(spark, data_dir)
    if words is None:
        words = default_query_words(embed.token_counts(tokens, min_count=MIN_COUNT))
    rows = embed.nearest_words(model, words, k)
    return spark.createDataFrame(
        rows, "query_word STRING, rank INT, word STRING, similarity DOUBLE")


def title_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, title_vector``: average word vector of each title."""
    tokens, model = word_model(spark, data_dir)
    return embed.title_vectors(model, tokens, VECTOR_SIZE)


# --- categories ----------------------------------------------------------------

def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """``category, products, category_index`` by descending frequency."""
    return encode.category_index(_processed(spark, data_dir))


def _indexed_rows(processed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with a category and its index, and the index itself."""
    index = encode.category_index(processed)
    return salted_join(encode.kept_categories(processed), index, "category"), index


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, category_index, one_hot`` for rows with a category."""
    rows, index = _indexed_rows(_processed(spark, data_dir))
    return rows.select("asin", "category_index",
                       encode.one_hot_column(F.col("category_index"), index.count()).alias("one_hot"))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """``category_index, category, share``: the mean one-hot vector."""
    index = encode.category_index(_processed(spark, data_dir))
    total = index.agg(F.sum("products").alias("total"))
    return index.join(F.broadcast(total)).select(
        "category_index", "category", (F.col("products") / F.col("total")).alias("share"))


def category_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """``component, explained_ratio`` of the top principal components."""
    pca = encode.fit_category_pca(encode.category_index(_processed(spark, data_dir)), PCA_K)
    rows = [(i, float(v)) for i, v in enumerate(pca.explained)]
    return spark.createDataFrame(rows, "component INT, explained_ratio DOUBLE")


def mean_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """``mean``: the element-wise mean of the training rows' feature vectors."""
    return vector_mean(read_input(spark, data_dir, "ml_features_train"), "features")


def category_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, category, category_index, pca``: each row's one-hot vector
    projected on the top components, which are formulas of its category's
    row count and index."""
    rows, index = _indexed_rows(_processed(spark, data_dir))
    pca = encode.fit_category_pca(index, PCA_K)
    return rows.select("asin", "category", "category_index",
                       pca.row(F.col("products"), F.col("category_index")).alias("pca"))


# --- trees ---------------------------------------------------------------------

def _train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_input(spark, data_dir, "ml_features_train"),
            read_input(spark, data_dir, "ml_features_test"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_id, part``: seeded 75/25 fit/validation assignment."""
    train = read_input(spark, data_dir, "ml_features_train")
    return train.select("row_id", trees.split_column("row_id").alias("part"))


def sweep_scores(train: DataFrame, depths=DEPTHS) -> list[tuple[int, float]]:
    fit, valid = trees.holdout_split(train)
    return trees.depth_sweep(fit, valid, depths)


def depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """``depth, valid_rmse`` for each candidate depth on one holdout split."""
    scores = sweep_scores(read_input(spark, data_dir, "ml_features_train"))
    return spark.createDataFrame(scores, "depth INT, valid_rmse DOUBLE")


def tree_depth_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """``best_depth, valid_rmse, test_rmse``: the winning depth refit on all
    training rows and scored on the test table."""
    train, test = _train_test(spark, data_dir)
    depth, valid = trees.select_best(sweep_scores(train))
    test_rmse = trees.rmse(trees.predict(trees.fit_tree(train, depth), test))
    return spark.createDataFrame([(depth, valid, test_rmse)],
                                 "best_depth INT, valid_rmse DOUBLE, test_rmse DOUBLE")


def tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_id, overall, prediction`` of a depth-5 tree on the test table."""
    train, test = _train_test(spark, data_dir)
    model = trees.fit_tree(train, 5)
    return trees.predict(model, test).select("row_id", "overall", "prediction")


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """``train_mean, test_rmse`` of predicting the training mean everywhere."""
    train, test = _train_test(spark, data_dir)
    mean = train.agg(F.avg("overall")).first()[0]
    err = F.col("overall") - F.lit(mean)
    return test.agg(F.lit(mean).cast("double").alias("train_mean"),
                    F.sqrt(F.avg(err * err)).alias("test_rmse"))


# --- reference SQL (DuckDB dialect) ---------------------------------------------

TITLE_TOKENS_SQL = """
SELECT asin, string_split(lower(title), ' ') AS tokens FROM product_processed
"""

TITLE_WORD_COUNTS_SQL = """
WITH per_row AS (
    SELECT asin, word, count(*) AS n
    FROM (SELECT asin, unnest(string_split(lower(title), ' ')) AS word FROM product_processed)
    GROUP BY asin, word
)
SELECT word, sum(n)::BIGINT AS occurrences, count(*) AS titles, sum(n) >= 100 AS in_vocabulary
FROM per_row GROUP BY word
"""

CATEGORY_INDEX_SQL = """
SELECT category, count(*) AS products,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS INTEGER) AS category_index
FROM product_processed
WHERE category IS NOT NULL AND category <> ''
GROUP BY category
"""

CATEGORY_SHARES_SQL = f"""
WITH idx AS ({CATEGORY_INDEX_SQL})
SELECT category_index, category, products / sum(products) OVER () AS share FROM idx
"""

CATEGORY_ONE_HOT_SQL = f"""
WITH idx AS ({CATEGORY_INDEX_SQL}), k AS (SELECT count(*) AS width FROM idx)
SELECT p.asin, idx.category_index,
       list_transform(range(0, k.width), lambda i: CASE WHEN i = idx.category_index THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS one_hot
FROM product_processed p JOIN idx ON idx.category = p.category, k
"""

MEAN_FEATURE_VECTOR_SQL = """
SELECT list(m ORDER BY i) AS mean FROM (
    SELECT i, avg(x) AS m FROM (
        SELECT unnest(features) AS x, generate_subscripts(features, 1) AS i FROM ml_features_train
    ) GROUP BY i
)
"""

BASELINE_RMSE_SQL = """
WITH m AS (SELECT avg(overall) AS train_mean FROM ml_features_train)
SELECT m.train_mean, sqrt(avg((t.overall - m.train_mean) * (t.overall - m.train_mean))) AS test_rmse
FROM ml_features_test t, m GROUP BY m.train_mean
"""
