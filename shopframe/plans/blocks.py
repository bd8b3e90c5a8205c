"""The building blocks of the jobs, each applied on its own to the inputs.

Useful for inspecting one step of a job on real data (what does
``first_map_key`` give for every product?) and for testing each operator
in isolation.  Each block is ``(spark, data_dir) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions import columns as C
from shopframe.operators.enrich import group_mean_count as _group_mean_count
from shopframe.operators.impute import impute_value, price_mean, price_statistics
from shopframe.operators.profile import distinct_count as _distinct_count
from shopframe.operators.profile import row_count as _row_count
from shopframe.operators.skew import salted_join
from shopframe.plans import features as feat
from shopframe.session import new_run_dir
from shopframe.sources.reports import save_report as _save_report
from shopframe.sources.schemas import SCHEMAS
from shopframe.sources.tables import read_input


def _product(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "product")


# --- projections and filters --------------------------------------------------

def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, title, price``: a projection, pruned down to the scan."""
    return _product(spark, data_dir).select("asin", "title", "price")


def price_band() -> F.Column:
    """CASE over AND, OR, ``>`` and ``=``; a null condition falls through to
    the else branch."""
    price, brand = F.col("price"), F.col("brand")
    return (F.when((price > 100) & brand.isNotNull(), "premium_brand")
            .when((price > 100) | (price == 0), "edge")
            .otherwise("regular"))


def derive_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, price_band`` derived with a conditional expression."""
    return _product(spark, data_dir).select("asin", price_band().alias("price_band"))


def filter_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, title`` of products without a price (NaN and 0 are prices)."""
    return _product(spark, data_dir).where(F.col("price").isNull()).select("asin", "title")


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, title`` of processed rows whose title is exactly ``unknown``."""
    processed = read_input(spark, data_dir, "product_processed")
    return processed.where(F.col("title") == F.lit("unknown")).select("asin", "title")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``brand``: the set of non-null brands."""
    return _product(spark, data_dir).select("brand").where(F.col("brand").isNotNull()).distinct()


# --- nested fields -------------------------------------------------------------

def first_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, first_category``: first element of the first category path."""
    return _product(spark, data_dir).select("asin", C.first_nested("categories").alias("first_category"))


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, title`` with the empty title turned into null."""
    return _product(spark, data_dir).select("asin", C.empty_to_null("title").alias("title"))


def first_map_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, rank_category``: key of the first stored sales-rank entry."""
    return _product(spark, data_dir).select("asin", C.first_map_key("salesRank").alias("rank_category"))


def first_map_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, sales_rank``: value of the first stored sales-rank entry."""
    return _product(spark, data_dir).select("asin", C.first_map_value("salesRank").alias("sales_rank"))


def map_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, also_viewed``: the list stored under ``also_viewed``."""
    return _product(spark, data_dir).select("asin", feat.also_viewed().alias("also_viewed"))


def size_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, also_viewed_count``: list length, null when null or empty."""
    return _product(spark, data_dir).select(
        "asin", C.size_or_null(feat.also_viewed()).alias("also_viewed_count"))


def cast_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, price``: the price narrowed to a 32-bit float."""
    return _product(spark, data_dir).select("asin", C.cast_float("price").alias("price"))


# --- joins and aggregates ----------------------------------------------------------

def lookup_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, related_asin, related_price`` for every also-viewed element:
    the referenced product's price, null when it is unknown or unpriced."""
    product = _product(spark, data_dir)
    edges = product.select("asin", F.explode(feat.also_viewed()).alias("related_asin"))
    prices = product.select(F.col("asin").alias("related_asin"),
                            F.col("price").alias("related_price"))
    return salted_join(edges, prices, "related_asin", "left").select(
        "asin", "related_asin", "related_price")


def group_mean_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, meanRating, countRating`` for every reviewed id."""
    return _group_mean_count(read_input(spark, data_dir, "review"), "asin", "overall",
                             "meanRating", "countRating")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``count_total``: catalogue rows."""
    return _product(spark, data_dir).agg(_row_count())


def column_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """``mean_price``: mean of the non-null prices."""
    return _product(spark, data_dir).agg(F.avg("price").alias("mean_price"))


def column_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """``variance_price``: sample variance of the non-null prices."""
    return _product(spark, data_dir).agg(F.var_samp("price").alias("variance_price"))


def null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``numNulls_price``: products without a price."""
    return _product(spark, data_dir).agg(F.count_if(F.col("price").isNull()).alias("numNulls_price"))


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``countDistinct_brand``: distinct non-null brands."""
    product = _product(spark, data_dir)
    return product.agg(_distinct_count(F.col("brand"), product.schema["brand"].dataType)
                       .alias("countDistinct_brand"))


def value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``numUnknowns_title``: processed titles equal to ``unknown``."""
    processed = read_input(spark, data_dir, "product_processed")
    return processed.agg(F.count_if(F.col("title") == F.lit("unknown")).alias("numUnknowns_title"))


# --- imputation ------------------------------------------------------------------

def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, meanImputedPrice``: float-narrowed price, nulls filled by the mean."""
    product = _product(spark, data_dir)
    mean = price_mean(product)
    return product.select("asin", impute_value(C.cast_float("price").cast("double"), mean)
                          .alias("meanImputedPrice"))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, medianImputedPrice``: nulls filled by the approximate median."""
    product = _product(spark, data_dir)
    _, median = price_statistics(product)
    return product.select("asin", impute_value(C.cast_float("price").cast("double"), median)
                          .alias("medianImputedPrice"))


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, unknownImputedTitle``: null or empty titles become ``unknown``."""
    return _product(spark, data_dir).select("asin", C.impute_constant("title").alias("unknownImputedTitle"))


# --- reports -------------------------------------------------------------------------

def save_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the row counts of the five inputs as a JSON report named
    ``input_rows`` and return it as written."""
    counts = None
    for name in SCHEMAS:
        one = read_input(spark, data_dir, name).agg(
            F.lit(name).alias("t"), F.count(F.lit(1)).alias("n"))
        counts = one if counts is None else counts.unionByName(one)
    report = counts.agg(*[F.sum(F.when(F.col("t") == name, F.col("n"))).cast("bigint").alias(name)
                          for name in SCHEMAS])
    return _save_report(report, new_run_dir(spark, "reports"), "input_rows")


# --- reference SQL (DuckDB dialect) ------------------------------------------------

PROJECT_COLUMNS_SQL = "SELECT asin, title, price FROM product"
DERIVE_CONDITIONAL_SQL = """
SELECT asin, CASE WHEN price > 100 AND brand IS NOT NULL THEN 'premium_brand'
                  WHEN price > 100 OR price = 0 THEN 'edge' ELSE 'regular' END AS price_band
FROM product
"""
FILTER_NULLS_SQL = "SELECT asin, title FROM product WHERE price IS NULL"
FILTER_EQUALS_SQL = "SELECT asin, title FROM product_processed WHERE title = 'unknown'"
DISTINCT_VALUES_SQL = "SELECT DISTINCT brand FROM product WHERE brand IS NOT NULL"
FIRST_NESTED_SQL = "SELECT asin, categories[1][1] AS first_category FROM product"
EMPTY_TO_NULL_SQL = "SELECT asin, NULLIF(title, '') AS title FROM product"
FIRST_MAP_KEY_SQL = "SELECT asin, map_keys(salesRank)[1] AS rank_category FROM product"
FIRST_MAP_VALUE_SQL = "SELECT asin, map_values(salesRank)[1] AS sales_rank FROM product"
MAP_LOOKUP_SQL = "SELECT asin, related['also_viewed'] AS also_viewed FROM product"
SIZE_OR_NULL_SQL = """
SELECT asin, CAST(NULLIF(len(related['also_viewed']), 0) AS INTEGER) AS also_viewed_count FROM product
"""
CAST_FLOAT_SQL = "SELECT asin, CAST(price AS FLOAT) AS price FROM product"
LOOKUP_RELATED_SQL = """
WITH e AS (SELECT asin, unnest(related['also_viewed']) AS related_asin FROM product)
SELECT e.asin, e.related_asin, p.price AS related_price
FROM e LEFT JOIN product p ON p.asin = e.related_asin
"""
GROUP_MEAN_COUNT_SQL = """
SELECT asin, avg(overall) AS meanRating, count(overall) AS countRating FROM review GROUP BY asin
"""
ROW_COUNT_SQL = "SELECT count(*) AS count_total FROM product"
COLUMN_MEAN_SQL = "SELECT avg(price) AS mean_price FROM product"
COLUMN_VARIANCE_SQL = "SELECT var_samp(price) AS variance_price FROM product"
NULL_COUNT_SQL = "SELECT count(*) FILTER (WHERE price IS NULL) AS numNulls_price FROM product"
DISTINCT_COUNT_SQL = "SELECT count(DISTINCT brand) AS countDistinct_brand FROM product"
VALUE_COUNT_SQL = """
SELECT count(*) FILTER (WHERE title = 'unknown') AS numUnknowns_title FROM product_processed
"""
IMPUTE_MEAN_SQL = """
WITH m AS (SELECT avg(CAST(CAST(price AS FLOAT) AS DOUBLE)) AS m FROM product)
SELECT asin, coalesce(CAST(CAST(price AS FLOAT) AS DOUBLE), m.m) AS meanImputedPrice FROM product, m
"""
IMPUTE_CONSTANT_SQL = """
SELECT asin, coalesce(NULLIF(title, ''), 'unknown') AS unknownImputedTitle FROM product
"""
SAVE_REPORT_SQL = """
SELECT (SELECT count(*) FROM review) AS review, (SELECT count(*) FROM product) AS product,
       (SELECT count(*) FROM product_processed) AS product_processed,
       (SELECT count(*) FROM ml_features_train) AS ml_features_train,
       (SELECT count(*) FROM ml_features_test) AS ml_features_test
"""
