"""The eight summary reports.

Each report is computed as one aggregation over a per-product (or per-row)
table, so the whole report costs a single action instead of one action per
statistic, and is written as one JSON object named after its task
(``task_1`` ... ``task_8``) under an output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import embed, encode, trees
from shopframe.operators.profile import profile_aggs, row_count
from shopframe.plans import features as feat
from shopframe.plans import ml
from shopframe.session import new_run_dir
from shopframe.sources.reports import save_report
from shopframe.sources.tables import read_input

#: Report name -> task name used for its JSON file.
TASKS = {
    "rating_report": "task_1",
    "category_rank_report": "task_2",
    "related_price_report": "task_3",
    "imputation_report": "task_4",
    "title_embedding_report": "task_5",
    "category_pca_report": "task_6",
    "tree_report": "task_7",
    "tree_tuning_report": "task_8",
}


# --- report computations ---------------------------------------------------

def rating_summary(review: DataFrame, product: DataFrame) -> DataFrame:
    """count_total and the profiles of ``meanRating`` and ``countRating``."""
    per_product = feat.rating_features(review, product)
    return per_product.agg(
        row_count(), *profile_aggs("meanRating"), *profile_aggs("countRating")
    )


def category_rank_summary(product: DataFrame) -> DataFrame:
    """count_total, sales-rank mean and variance, and null and distinct
    counts of the flattened category and best-sales category."""
    per_product = feat.category_features(product)
    return per_product.agg(
        row_count(),
        F.avg("bestSalesRank").alias("mean_bestSalesRank"),
        F.var_samp("bestSalesRank").alias("variance_bestSalesRank"),
        F.count_if(F.col("category").isNull()).alias("numNulls_category"),
        F.count_distinct("category").alias("countDistinct_category"),
        F.count_if(F.col("bestSalesCategory").isNull()).alias("numNulls_bestSalesCategory"),
        F.count_distinct("bestSalesCategory").alias("countDistinct_bestSalesCategory"),
    )


def related_price_summary(product: DataFrame, **hot_options) -> DataFrame:
    """count_total and the profiles of the also-viewed mean price and count."""
    per_product = feat.related_price_features(product, **hot_options)
    return per_product.agg(
        row_count(),
        *profile_aggs("meanPriceAlsoViewed"),
        *profile_aggs("countAlsoViewed"),
    )


def imputation_summary(product: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """count_total, profiles of both imputed prices and the number of
    titles that read exactly ``unknown`` after filling."""
    per_product = feat.imputed_features(product, relative_error)
    return per_product.agg(
        row_count(),
        *profile_aggs("meanImputedPrice"),
        *profile_aggs("medianImputedPrice"),
        F.count_if(F.col("unknownImputedTitle") == F.lit("unknown")).alias(
            "numUnknowns_unknownImputedTitle"
        ),
    )


# --- jobs ------------------------------------------------------------------

def _report_root(spark: SparkSession, output_root: str | None) -> str:
    return output_root or new_run_dir(spark, "reports")


def rating_report(spark: SparkSession, data_dir: str,
                  output_root: str | None = None) -> DataFrame:
    """Ratings per product, profiled in one row and saved as ``task_1``."""
    report = rating_summary(read_input(spark, data_dir, "review"),
                            read_input(spark, data_dir, "product"))
    return save_report(report, _report_root(spark, output_root), TASKS["rating_report"])


def category_rank_report(spark: SparkSession, data_dir: str,
                         output_root: str | None = None) -> DataFrame:
    """Flattened category and sales rank, profiled and saved as ``task_2``."""
    report = category_rank_summary(read_input(spark, data_dir, "product"))
    return save_report(report, _report_root(spark, output_root), TASKS["category_rank_report"])


def related_price_report(spark: SparkSession, data_dir: str,
                         output_root: str | None = None) -> DataFrame:
    """Also-viewed price features, profiled and saved as ``task_3``."""
    report = related_price_summary(read_input(spark, data_dir, "product"))
    return save_report(report, _report_root(spark, output_root), TASKS["related_price_report"])


def imputation_report(spark: SparkSession, data_dir: str,
                      output_root: str | None = None) -> DataFrame:
    """Imputed prices and titles, profiled and saved as ``task_4``."""
    report = imputation_summary(read_input(spark, data_dir, "product"))
    return save_report(report, _report_root(spark, output_root), TASKS["imputation_report"])


def title_embedding_report(spark: SparkSession, data_dir: str,
                           word_0: str | None = None, word_1: str | None = None,
                           word_2: str | None = None,
                           output_root: str | None = None) -> DataFrame:
    """Word vectors of processed titles: rows, vocabulary size and ten
    nearest words for three query words, saved as ``task_5``.

    Query words default to the three most frequent title words.
    """
    processed = read_input(spark, data_dir, "product_processed")
    tokens, model = ml.word_model(spark, data_dir)
    words = [word_0, word_1, word_2]
    if any(w is None for w in words):
        counts = embed.token_counts(tokens, min_count=ml.MIN_COUNT)
        defaults = iter(ml.default_query_words(counts, 3) + [""] * 3)
        words = [w if w is not None else next(defaults) for w in words]
    # The vocabulary lives in the model on the driver; counting it is local.
    size = 0 if model is None else model.getVectors().count()
    report = spark.createDataFrame(
        [(processed.count(), size, *[embed.synonyms(model, w) for w in words])],
        TITLE_EMBEDDING_SCHEMA,
    )
    return save_report(report, _report_root(spark, output_root), TASKS["title_embedding_report"])


_SYNONYMS = "ARRAY<STRUCT<word: STRING, similarity: DOUBLE>>"
TITLE_EMBEDDING_SCHEMA = (
    f"count_total BIGINT, size_vocabulary BIGINT, word_0_synonyms {_SYNONYMS}, "
    f"word_1_synonyms {_SYNONYMS}, word_2_synonyms {_SYNONYMS}"
)


def category_pca_report(spark: SparkSession, data_dir: str,
                        output_root: str | None = None) -> DataFrame:
    """Rows kept, mean one-hot vector (category shares) and mean projection
    on the top 15 components, saved as ``task_6``."""
    processed = read_input(spark, data_dir, "product_processed")
    pca = encode.fit_category_pca(encode.category_index(processed), ml.PCA_K)
    report = spark.createDataFrame(
        [(pca.n, [float(x) for x in pca.shares], [float(x) for x in pca.mean_projection()])],
        "count_total BIGINT, meanVector_categoryOneHot ARRAY<DOUBLE>, "
        "meanVector_categoryPCA ARRAY<DOUBLE>",
    )
    return save_report(report, _report_root(spark, output_root), TASKS["category_pca_report"])


def tree_report(spark: SparkSession, data_dir: str,
                output_root: str | None = None) -> DataFrame:
    """Test RMSE of a depth-5 rating tree, saved as ``task_7``."""
    train = read_input(spark, data_dir, "ml_features_train")
    test = read_input(spark, data_dir, "ml_features_test")
    value = trees.rmse(trees.predict(trees.fit_tree(train, 5), test))
    report = spark.createDataFrame([(value,)], "test_rmse DOUBLE")
    return save_report(report, _report_root(spark, output_root), TASKS["tree_report"])


def tree_tuning_report(spark: SparkSession, data_dir: str,
                       output_root: str | None = None) -> DataFrame:
    """Depth chosen on a 75/25 holdout, refit on all training rows; test and
    validation RMSEs saved as ``task_8``."""
    train = read_input(spark, data_dir, "ml_features_train")
    test = read_input(spark, data_dir, "ml_features_test")
    scores = ml.sweep_scores(train, ml.DEPTHS)
    depth, _ = trees.select_best(scores)
    test_rmse = trees.rmse(trees.predict(trees.fit_tree(train, depth), test))
    by_depth = dict(scores)
    report = spark.createDataFrame(
        [(test_rmse, *[by_depth[d] for d in ml.DEPTHS])],
        "test_rmse DOUBLE, " + ", ".join(f"valid_rmse_depth_{d} DOUBLE" for d in ml.DEPTHS),
    )
    return save_report(report, _report_root(spark, output_root), TASKS["tree_tuning_report"])


#: Report name -> job, in task order.
REPORTS = {
    "rating_report": rating_report,
    "category_rank_report": category_rank_report,
    "related_price_report": related_price_report,
    "imputation_report": imputation_report,
    "title_embedding_report": title_embedding_report,
    "category_pca_report": category_pca_report,
    "tree_report": tree_report,
    "tree_tuning_report": tree_tuning_report,
}


# --- reference SQL (DuckDB dialect) ----------------------------------------

def _profile_sql(name: str) -> str:
    return (f"avg({name}) AS mean_{name}, var_samp({name}) AS variance_{name}, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS numNulls_{name}")


RATING_REPORT_SQL = f"""
WITH f AS ({feat.RATING_FEATURES_SQL})
SELECT count(*) AS count_total, {_profile_sql('meanRating')}, {_profile_sql('countRating')}
FROM f
"""

CATEGORY_RANK_REPORT_SQL = f"""
WITH f AS ({feat.CATEGORY_FEATURES_SQL})
SELECT count(*) AS count_total,
       avg(bestSalesRank) AS mean_bestSalesRank,
       var_samp(bestSalesRank) AS variance_bestSalesRank,
       count(*) FILTER (WHERE category IS NULL) AS numNulls_category,
       count(DISTINCT category) AS countDistinct_category,
       count(*) FILTER (WHERE bestSalesCategory IS NULL) AS numNulls_bestSalesCategory,
       count(DISTINCT bestSalesCategory) AS countDistinct_bestSalesCategory
FROM f
"""

RELATED_PRICE_REPORT_SQL = f"""
WITH f AS ({feat.RELATED_PRICE_FEATURES_SQL})
SELECT count(*) AS count_total, {_profile_sql('meanPriceAlsoViewed')},
       {_profile_sql('countAlsoViewed')}
FROM f
"""
