"""Rating models learned from raw reviews: examples that know only the past,
a tree over them, and a regression on the words of reviews."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import trees
from shopframe.operators.history import prior_totals, time_at_share
from shopframe.operators.reviews import REVIEW_COLUMNS, row_digest
from shopframe.operators.skew import salted_join
from shopframe.plans.features import also_viewed, category_columns
from shopframe.functions.columns import size_or_null
from shopframe.session import new_run_dir
from shopframe.sources.reports import save_report
from shopframe.sources.storage import write_parquet
from shopframe.sources.tables import read_input

DEPTHS = (5, 7, 9, 12)
#: Share of the examples, oldest first, that a model learns from.
TRAIN_PERCENT = 80
#: Enough thresholds to find a price limit; the default of 32 is coarse.
MAX_BINS = 128
#: Products that a category's mean rating is worth before its own count.
CATEGORY_PRIOR = 20
WORD_SLOTS = 1 << 18
#: Ridge penalty.  Words in well under this share of the reviews hardly count.
WORD_PENALTY = 0.01

EXAMPLE_COLUMNS = ["reviewerID", "asin", "unixReviewTime", "ingestedAt", "overall", "priorRatings", "priorMeanRating",
                   "price", "category", "bestSalesRank", "countAlsoViewed", "titleWords"]


def rating_examples(review: DataFrame, product: DataFrame) -> DataFrame:
    """One example per distinct rated review of a catalogue product.

    ``priorRatings`` and ``priorMeanRating`` cover the product's ratings with a
    strictly earlier review date, so neither the review's own rating nor a
    later one can leak in.  Nothing is filled in.  Review texts are compared by
    digest and never shuffled.
    """
    kept = ["reviewerID", "asin", "unixReviewTime", "ingestedAt", "overall"]
    rated = (review.where("overall is not null").select(*kept, row_digest(REVIEW_COLUMNS).alias("_digest"))
             .distinct().drop("_digest"))
    title_words = F.size(F.filter(F.split("title", " ", -1), lambda word: word != ""))
    known = product.select("asin", "price", *category_columns(), size_or_null(also_viewed()).alias("countAlsoViewed"),
                           F.when(F.col("title").isNotNull(), title_words).alias("titleWords"))
    past = prior_totals(rated, "asin", "unixReviewTime", "overall")
    examples = salted_join(rated.join(past, ["asin", "unixReviewTime"]), known, "asin")
    return (examples.withColumn("priorRatings", F.col("prior_count"))
            .withColumn("priorMeanRating", F.when(F.col("prior_count") > 0, F.col("prior_sum") / F.col("prior_count")))
            .select(*EXAMPLE_COLUMNS))


def review_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw input for rating models: every rated review with what was known
    about its product when it was written."""
    return rating_examples(read_input(spark, data_dir, "review"), read_input(spark, data_dir, "product"))


def split_by_time(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The older examples, at least ``TRAIN_PERCENT`` of all, and the newer."""
    latest = time_at_share(examples, "unixReviewTime", TRAIN_PERCENT)
    train = F.col("unixReviewTime") <= F.lit(latest)
    return examples.where(train), examples.where(~train)


def encoder(train: DataFrame):
    """A function that turns examples into feature vectors.

    A category counts as its mean training rating, drawn towards the overall
    mean where it has few; only training rows enter it.  Missing numbers lie
    below all others, so a tree can split them off.
    """
    mean = train.agg(F.avg("overall")).first()[0]
    rating = (F.sum("overall") + CATEGORY_PRIOR * mean) / (F.count("overall") + CATEGORY_PRIOR)
    categories = train.where("category is not null").groupBy("category").agg(rating.alias("_category"))

    def encode(examples: DataFrame) -> DataFrame:
        numbers: list[Column] = [F.coalesce(F.col(name).cast("double"), F.lit(-1.0)) for name in (
            "priorRatings", "price", "bestSalesRank", "countAlsoViewed", "titleWords")]
        numbers += [F.coalesce(F.col(name), F.lit(mean)) for name in ("priorMeanRating", "_category")]
        key = F.xxhash64("reviewerID", "asin", "unixReviewTime", "ingestedAt")
        return salted_join(examples, categories, "category", "left").select(
            key.alias("row_id"), F.array(*numbers).alias("features"), "overall")

    return encode


def _constant_rmse(rows: DataFrame, value: float | None) -> float | None:
    return trees.rmse(rows.withColumn("prediction", F.lit(value).cast("double")))


def _fit_tree(train: DataFrame, depth: int):
    return trees.tree_estimator(depth, max_bins=MAX_BINS).fit(trees.as_vectors(train))


def choose_depth(train: DataFrame) -> int:
    """The depth that does best on a random quarter of the training rows; ties
    go to the shallower, as does a table too small to split."""
    fit, valid = trees.holdout_split(train)
    if fit.isEmpty() or valid.isEmpty():
        return DEPTHS[0]
    return trees.select_best(trees.depth_sweep(fit, valid, DEPTHS))[0]


def rating_model(train: DataFrame, test: DataFrame) -> tuple:
    """``(train_rows, test_rows, best_depth, test_rmse, baseline_rmse)`` of a
    tree that is tuned and fitted on ``train`` alone."""
    train_rows, test_rows = train.count(), test.count()
    if not train_rows:
        return train_rows, test_rows, None, None, None
    encode = encoder(train)
    rows = encode(train).persist()
    try:
        depth = choose_depth(rows)
        scored = trees.predict(_fit_tree(rows, depth), encode(test))
        mean = train.agg(F.avg("overall")).first()[0]
        return train_rows, test_rows, depth, trees.rmse(scored), _constant_rmse(test, mean)
    finally:
        rows.unpersist()


def rating_model_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a rating tree on the older reviews and score it on the newest.

    Writes the training and test examples as tables and the result as a JSON
    report, all under one run folder.
    """
    root = new_run_dir(spark, "rating_model")
    examples = write_parquet(review_model_features(spark, data_dir), f"{root}/examples")
    train, test = (write_parquet(part, f"{root}/{name}")
                   for name, part in zip(("train", "test"), split_by_time(examples)))
    report = spark.createDataFrame(
        [rating_model(train, test)],
        "train_rows BIGINT, test_rows BIGINT, best_depth INT, test_rmse DOUBLE, baseline_rmse DOUBLE")
    return save_report(report, root, "report")


# --- words ---------------------------------------------------------------------------

def word_examples(review: DataFrame) -> DataFrame:
    """``unixReviewTime``, ``overall`` and ``features`` of every distinct rated
    review: which words occur in its summary and full text, in any case."""
    text = F.lower(F.concat_ws(" ", "summary", "reviewText"))
    rated = (review.where("overall is not null").withColumn("_digest", row_digest(REVIEW_COLUMNS))
             .groupBy("_digest").agg(*[F.first(name).alias(name) for name in
                                       ("unixReviewTime", "overall", "summary", "reviewText")]))
    words = rated.select("unixReviewTime", "overall", F.array_remove(
        F.split(text, r"[^\p{L}\p{N}]+", -1), "").alias("words"))
    slots = HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_SLOTS, binary=True)
    return slots.transform(words).drop("words")


def word_model(train: DataFrame, test: DataFrame) -> tuple:
    """``(train_rows, test_rows, test_rmse, baseline_rmse)`` of a ridge
    regression on words; predictions stay within the training ratings."""
    train_rows, test_rows = train.count(), test.count()
    if not train_rows or not test_rows:
        return train_rows, test_rows, None, None
    low, high, mean = train.agg(F.min("overall"), F.max("overall"), F.avg("overall")).first()
    model = LinearRegression(labelCol="overall", regParam=WORD_PENALTY, standardization=False,
                             solver="l-bfgs", maxIter=50).fit(train)
    scored = model.transform(test).withColumn(
        "prediction", F.least(F.greatest("prediction", F.lit(low)), F.lit(high)))
    return train_rows, test_rows, trees.rmse(scored), _constant_rmse(test, mean)


def review_text_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a review's words tell its rating: learned from the older
    reviews, scored on the newest and saved as a JSON report.

    Words are hashed to a fixed number of slots, so there is no vocabulary that
    newer reviews could influence.
    """
    root = new_run_dir(spark, "text_rating_model")
    examples = write_parquet(word_examples(read_input(spark, data_dir, "review")), f"{root}/examples")
    report = spark.createDataFrame(
        [word_model(*split_by_time(examples))],
        "train_rows BIGINT, test_rows BIGINT, test_rmse DOUBLE, baseline_rmse DOUBLE")
    return save_report(report, root, "report")


# --- reference SQL (DuckDB dialect) -----------------------------------------------------

REVIEW_MODEL_FEATURES_SQL = """
WITH r AS (
    SELECT DISTINCT * FROM review WHERE overall IS NOT NULL AND asin IN (SELECT asin FROM product)
)
SELECT r.reviewerID, r.asin, r.unixReviewTime, r.ingestedAt, r.overall,
       count(*) OVER past AS priorRatings, avg(r.overall) OVER past AS priorMeanRating,
       p.price, NULLIF(p.categories[1][1], '') AS category, map_values(p.salesRank)[1] AS bestSalesRank,
       CAST(NULLIF(len(p.related['also_viewed']), 0) AS INTEGER) AS countAlsoViewed,
       CAST(len(list_filter(string_split(p.title, ' '), lambda w: w <> '')) AS INTEGER) AS titleWords
FROM r JOIN product p ON p.asin = r.asin
WINDOW past AS (PARTITION BY r.asin ORDER BY r.unixReviewTime RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
