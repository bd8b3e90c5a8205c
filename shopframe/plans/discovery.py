"""What belongs together: products by their reviewers and links, reviewers by
their tastes, and products by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.columns import map_lookup
from shopframe.operators.cooccurrence import top_partners
from shopframe.operators.keywords import keywords
from shopframe.operators.link_rank import link_scores
from shopframe.operators.reviews import distinct_reviews, latest_per_key
from shopframe.operators.tastes import hold_out_latest, learn_tastes, predict_ratings, recommend
from shopframe.operators.title_categories import impute_categories
from shopframe.session import new_run_dir
from shopframe.sources.storage import write_parquet
from shopframe.sources.tables import read_input


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten others that most of its reviewers also
    reviewed: "customers who reviewed this also reviewed"."""
    found = top_partners(read_input(spark, data_dir, "review"), "reviewerID", "asin", 10,
                         new_run_dir(spark, "co_reviewed_products"))
    return found.select(F.col("item").alias("asin"), "rank", F.col("other").alias("other_asin"),
                        F.col("shared").alias("shared_reviewers"), F.col("other_groups").alias("other_reviewers"))


def also_viewed_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a shopper who keeps following also-viewed links ends up."""
    product = read_input(spark, data_dir, "product").select("asin", map_lookup("related", "also_viewed").alias("refs"))
    return link_scores(product, "asin", "refs", new_run_dir(spark, "also_viewed_rank"))


def reviewer_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewer's latest rating, predicted from all the others: how well
    tastes can be told, and the basis for recommendations."""
    path = new_run_dir(spark, "reviewer_rating_predictions")
    latest = latest_per_key(read_input(spark, data_dir, "review")).where("overall is not null")
    ratings = write_parquet(latest.select("reviewerID", "asin", "unixReviewTime", "overall"), f"{path}/ratings")
    train, held_out = hold_out_latest(ratings)
    return predict_ratings(train, held_out.select("reviewerID", "asin", "overall"), path)


def reviewer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten catalogue products that each reviewer would rate highest among
    those they haven't reviewed."""
    path = new_run_dir(spark, "reviewer_recommendations")
    latest = write_parquet(latest_per_key(read_input(spark, data_dir, "review")).select("reviewerID", "asin", "overall"),
                           f"{path}/ratings")
    tastes = learn_tastes(latest.where("overall is not null"), path)
    if tastes is None:
        return spark.createDataFrame([], "reviewerID string, rank int, asin string, score double")
    return recommend(tastes, read_input(spark, data_dir, "product"), latest, 10)


def imputed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed extract with its missing categories filled from titles,
    written as a table."""
    return write_parquet(impute_categories(read_input(spark, data_dir, "product_processed")),
                         new_run_dir(spark, "tables", "imputed_categories"))


def category_tree(review: DataFrame, product: DataFrame) -> DataFrame:
    """One row per node of the category tree, with all that lies beneath it.

    A path ends before its first null or empty name.  A product counts once at
    a node, however many of its paths pass through.  Reviews are reduced to one
    row per product before they meet the tree.
    """
    names = "filter(sequence(1, size(p)), i -> p[i - 1] is null or p[i - 1] = '')"
    length = f"coalesce(array_min({names}) - 1, size(p))"
    nodes = F.expr(f"""
        array_distinct(flatten(transform(filter(categories, p -> size(p) > 0), p ->
            transform(filter(sequence(1, size(p)), i -> i <= {length}), i -> slice(p, 1, i)))))""")
    ratings = review.groupBy("asin").agg(F.count("overall").alias("_n"), F.sum("overall").alias("_s"))
    return (product.select("asin", "price", nodes.alias("nodes")).join(ratings, "asin", "left")
            .select("price", "_n", "_s", F.explode("nodes").alias("path"))
            .groupBy("path").agg(
                F.count("*").alias("products"), F.avg("price").alias("mean_price"),
                F.coalesce(F.sum("_n"), F.lit(0)).alias("ratings"), F.try_divide(F.sum("_s"), F.sum("_n")).alias("mean_rating")))


def category_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, prices and ratings at every node of the category tree."""
    return category_tree(read_input(spark, data_dir, "review"), read_input(spark, data_dir, "product"))


def product_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that most set each product's reviews apart from those of
    other products; exact copies of a review count once."""
    found = keywords(distinct_reviews(read_input(spark, data_dir, "review")), "asin", ["summary", "reviewText"], 10,
                     new_run_dir(spark, "product_keywords"))
    return found.withColumnRenamed("rows", "reviews")


# --- reference SQL (DuckDB dialect) -----------------------------------------------------

CO_REVIEWED_PRODUCTS_SQL = """
WITH held AS (SELECT DISTINCT reviewerID, asin FROM review),
sizes AS (SELECT asin, count(*) AS reviewers FROM held GROUP BY asin),
shared AS (
    SELECT a.asin, b.asin AS other_asin, count(*) AS shared_reviewers
    FROM held a JOIN held b ON a.reviewerID = b.reviewerID AND a.asin <> b.asin GROUP BY ALL
), ranked AS (
    SELECT s.asin, row_number() OVER (PARTITION BY s.asin ORDER BY shared_reviewers DESC, reviewers, other_asin) AS rank,
           other_asin, shared_reviewers, reviewers AS other_reviewers
    FROM shared s JOIN sizes ON sizes.asin = other_asin
)
SELECT * FROM ranked WHERE rank <= 10
"""

CATEGORY_TREE_SUMMARY_SQL = """
WITH paths AS (SELECT asin, price, unnest(categories) AS p FROM product),
cut AS (
    SELECT asin, price, p, coalesce(list_min(list_filter(range(1, len(p) + 1), lambda i: coalesce(p[i], '') = '')) - 1,
                                    len(p)) AS n
    FROM paths
), nodes AS (SELECT DISTINCT asin, price, p[1:i] AS path FROM (SELECT asin, price, p, unnest(range(1, n + 1)) AS i FROM cut)),
rated AS (SELECT asin, count(overall) AS n, sum(overall) AS s FROM review GROUP BY asin)
SELECT path, count(*) AS products, avg(price) AS mean_price, CAST(coalesce(sum(n), 0) AS BIGINT) AS ratings,
       sum(s) / nullif(sum(n), 0) AS mean_rating
FROM nodes LEFT JOIN rated USING (asin) GROUP BY path
"""

PRODUCT_KEYWORDS_SQL = r"""
WITH texts AS (SELECT row_number() OVER () AS id, asin, summary, reviewText FROM (SELECT DISTINCT * FROM review)),
pieces AS (
    SELECT id, asin, unnest(string_split(lower(coalesce(summary, '')), ' ') || string_split(lower(coalesce(reviewText, '')), ' ')) AS piece
    FROM texts
), words AS (SELECT DISTINCT id, asin, trim(piece, '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~') AS word FROM pieces),
counts AS (SELECT asin, word, count(*) AS reviews FROM words WHERE word <> '' GROUP BY ALL),
spread AS (SELECT word, count(*) AS d FROM counts GROUP BY word),
scored AS (
    SELECT asin, word, reviews, round(reviews * ln(((SELECT count(DISTINCT asin) FROM review) + 1) / (d + 1)), 6) AS score
    FROM counts JOIN spread USING (word)
), ranked AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY score DESC, word) AS rank FROM scored)
SELECT asin, rank, word, reviews, score FROM ranked WHERE rank <= 10
"""
