"""Per-product feature tables: ratings, flattened nested fields, related
product prices and imputed values, and the wide table that joins them.

Every table has exactly one row per catalogue product.  The catalogue is
shuffled once by ``asin``; the review and reference aggregates arrive
already partitioned by ``asin`` from their own aggregations, so the joins
that attach them need no further exchange of the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.columns import (
    cast_float,
    empty_to_null,
    first_map_key,
    first_map_value,
    first_nested,
    impute_constant,
    map_lookup,
    size_or_null,
)
from shopframe.operators.enrich import group_mean_count, left_enrich, related_mean
from shopframe.operators.impute import impute_value, price_mean, price_statistics
from shopframe.session import new_run_dir
from shopframe.sources.storage import write_parquet
from shopframe.sources.tables import read_input

ALSO_VIEWED = "also_viewed"


# --- computations over DataFrames ----------------------------------------

def rating_features(review: DataFrame, product: DataFrame) -> DataFrame:
    """``asin, meanRating, countRating`` for every catalogue product.

    No review row: both null.  Only null ratings: mean null, count 0.
    Reviews of products missing from the catalogue are dropped by the join.
    """
    stats = group_mean_count(review, "asin", "overall", "meanRating", "countRating")
    return left_enrich(product.select("asin"), stats, "asin")


def category_columns() -> list[Column]:
    """``category``, ``bestSalesCategory`` and ``bestSalesRank`` expressions."""
    return [
        empty_to_null(first_nested("categories")).alias("category"),
        first_map_key("salesRank").alias("bestSalesCategory"),
        first_map_value("salesRank").alias("bestSalesRank"),
    ]


def category_features(product: DataFrame) -> DataFrame:
    """``asin, category, bestSalesCategory, bestSalesRank`` per product:
    first element of the first category path ("" becomes null) and the first
    stored sales-rank entry (ranks are not compared)."""
    return product.select("asin", *category_columns())


def also_viewed() -> Column:
    """The product's also-viewed list, null when absent."""
    return map_lookup("related", ALSO_VIEWED)


def related_price_features(product: DataFrame, **hot_options) -> DataFrame:
    """``asin, countAlsoViewed, meanPriceAlsoViewed`` per product.

    ``countAlsoViewed`` counts every list element (null for a null or empty
    list); the mean takes one term per element that names a priced product.
    """
    entities = product.select(
        "asin",
        size_or_null(also_viewed()).alias("countAlsoViewed"),
        also_viewed().alias("_refs"),
    )
    out = related_mean(
        entities, "asin", F.col("_refs"), product, "asin", "price",
        "meanPriceAlsoViewed", **hot_options,
    )
    return out.select("asin", "countAlsoViewed", "meanPriceAlsoViewed")


def imputed_features(product: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """``asin, price (float), meanImputedPrice, medianImputedPrice,
    unknownImputedTitle`` per product."""
    mean, median = price_statistics(product, "price", relative_error)
    price = cast_float("price")
    return product.select(
        "asin",
        price.alias("price"),
        impute_value(price.cast("double"), mean).alias("meanImputedPrice"),
        impute_value(price.cast("double"), median).alias("medianImputedPrice"),
        impute_constant("title").alias("unknownImputedTitle"),
    )


def feature_table(review: DataFrame, product: DataFrame, **hot_options) -> DataFrame:
    """The wide per-product table: rating, category, sales-rank,
    related-price and imputed fields, one row per product."""
    mean = price_mean(product, "price")
    price = cast_float("price").cast("double")
    base = product.select(
        "asin",
        *category_columns(),
        size_or_null(also_viewed()).alias("countAlsoViewed"),
        impute_value(price, mean).alias("meanImputedPrice"),
        impute_constant("title").alias("unknownImputedTitle"),
        also_viewed().alias("_refs"),
    )
    stats = group_mean_count(review, "asin", "overall", "meanRating", "countRating")
    with_related = related_mean(
        base, "asin", F.col("_refs"), product, "asin", "price",
        "meanPriceAlsoViewed", **hot_options,
    )
    return left_enrich(with_related, stats, "asin").select(
        "asin", "meanRating", "countRating", "category", "bestSalesCategory",
        "bestSalesRank", "countAlsoViewed", "meanPriceAlsoViewed",
        "meanImputedPrice", "unknownImputedTitle",
    )


def related_rating_features(review: DataFrame, product: DataFrame, **hot_options) -> DataFrame:
    """``asin, meanRatingAlsoViewed, resolved``: mean of the also-viewed
    products' ``meanRating`` (one term per list element that names a rated
    product) and the number of such elements."""
    ratings = rating_features(review, product)
    entities = product.select("asin", also_viewed().alias("_refs"))
    out = related_mean(
        entities, "asin", F.col("_refs"), ratings, "asin", "meanRating",
        "meanRatingAlsoViewed", "resolved", **hot_options,
    )
    return out.select("asin", "meanRatingAlsoViewed", "resolved")


def related_price_gap_table(product: DataFrame, **hot_options) -> DataFrame:
    """Priced products with a resolvable also-viewed mean price, and the
    ratio of their own price to it (null when that mean is 0)."""
    rel = related_price_features(product, **hot_options)
    return (
        product.select("asin", "price")
        .join(rel, "asin")
        .where(F.col("price").isNotNull() & F.col("meanPriceAlsoViewed").isNotNull())
        .select(
            "asin", "price", "meanPriceAlsoViewed",
            (F.col("price") / F.nullif(F.col("meanPriceAlsoViewed"), F.lit(0.0))).alias("price_ratio"),
        )
    )


# --- jobs ------------------------------------------------------------------

def _write(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return write_parquet(df, new_run_dir(spark, "features", name))


def product_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return per-product mean and count of ratings."""
    return _write(spark, "product_rating_features", rating_features(
        read_input(spark, data_dir, "review"), read_input(spark, data_dir, "product")))


def product_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return per-product first category and first sales-rank entry."""
    return _write(spark, "product_category_features",
                  category_features(read_input(spark, data_dir, "product")))


def product_related_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return per-product also-viewed count and mean price."""
    return _write(spark, "related_price_features", related_price_features(
        read_input(spark, data_dir, "product")))


def imputed_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return per-product imputed price and title."""
    return _write(spark, "imputed_product_features",
                  imputed_features(read_input(spark, data_dir, "product")))


def product_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the wide per-product feature table."""
    return _write(spark, "product_feature_table", feature_table(
        read_input(spark, data_dir, "review"), read_input(spark, data_dir, "product")))


def product_related_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of each product's also-viewed products."""
    return related_rating_features(
        read_input(spark, data_dir, "review"), read_input(spark, data_dir, "product"))


def related_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each priced product's price against its also-viewed mean price."""
    return related_price_gap_table(read_input(spark, data_dir, "product"))


# --- reference SQL (DuckDB dialect, inputs registered as views) ------------

RATING_FEATURES_SQL = """
SELECT p.asin, r.meanRating, r.countRating
FROM product p
LEFT JOIN (
    SELECT asin, avg(overall) AS meanRating, count(overall) AS countRating
    FROM review GROUP BY asin
) r ON r.asin = p.asin
"""

CATEGORY_FEATURES_SQL = """
SELECT asin,
       NULLIF(categories[1][1], '') AS category,
       map_keys(salesRank)[1] AS bestSalesCategory,
       map_values(salesRank)[1] AS bestSalesRank
FROM product
"""

RELATED_PRICE_FEATURES_SQL = """
WITH edges AS (
    SELECT asin, unnest(related['also_viewed']) AS ref FROM product
), means AS (
    SELECT e.asin, avg(l.price) AS meanPriceAlsoViewed
    FROM edges e JOIN product l ON l.asin = e.ref
    WHERE l.price IS NOT NULL
    GROUP BY e.asin
)
SELECT p.asin,
       CAST(NULLIF(len(p.related['also_viewed']), 0) AS INTEGER) AS countAlsoViewed,
       m.meanPriceAlsoViewed
FROM product p LEFT JOIN means m ON m.asin = p.asin
"""

RELATED_RATING_FEATURES_SQL = f"""
WITH ratings AS ({RATING_FEATURES_SQL}),
edges AS (SELECT asin, unnest(related['also_viewed']) AS ref FROM product),
means AS (
    SELECT e.asin, avg(r.meanRating) AS meanRatingAlsoViewed, count(*) AS resolved
    FROM edges e JOIN ratings r ON r.asin = e.ref
    WHERE r.meanRating IS NOT NULL
    GROUP BY e.asin
)
SELECT p.asin, m.meanRatingAlsoViewed, coalesce(m.resolved, 0) AS resolved
FROM product p LEFT JOIN means m ON m.asin = p.asin
"""

RELATED_PRICE_GAP_SQL = f"""
WITH rel AS ({RELATED_PRICE_FEATURES_SQL})
SELECT p.asin, p.price, rel.meanPriceAlsoViewed,
       p.price / NULLIF(rel.meanPriceAlsoViewed, 0.0) AS price_ratio
FROM product p JOIN rel ON rel.asin = p.asin
WHERE p.price IS NOT NULL AND rel.meanPriceAlsoViewed IS NOT NULL
"""

PRODUCT_FEATURE_TABLE_SQL = f"""
WITH r AS ({RATING_FEATURES_SQL}),
c AS ({CATEGORY_FEATURES_SQL}),
rel AS ({RELATED_PRICE_FEATURES_SQL}),
m AS (SELECT avg(CAST(CAST(price AS FLOAT) AS DOUBLE)) AS m FROM product)
SELECT p.asin, r.meanRating, r.countRating, c.category, c.bestSalesCategory, c.bestSalesRank,
       rel.countAlsoViewed, rel.meanPriceAlsoViewed,
       coalesce(CAST(CAST(p.price AS FLOAT) AS DOUBLE), m.m) AS meanImputedPrice,
       coalesce(NULLIF(p.title, ''), 'unknown') AS unknownImputedTitle
FROM product p
JOIN r ON r.asin = p.asin JOIN c ON c.asin = p.asin JOIN rel ON rel.asin = p.asin, m
"""
