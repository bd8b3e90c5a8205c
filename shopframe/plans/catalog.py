"""Catalogue audits: flattened nested fields, reference graphs, shapes,
profiles, price statistics and per-group summaries.

Everything here is a projection, a generator (``posexplode``) or an
aggregation with map-side partial aggregation; reviews are always reduced
per product before they meet the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.functions.columns import cast_float, empty_to_null, first_nested, map_lookup
from shopframe.operators.enrich import group_mean_count, reference_edges
from shopframe.operators.profile import (
    approx_quantiles,
    column_profile,
    column_profile_sql,
    exact_lower_quantile,
)
from shopframe.operators.skew import salted_join
from shopframe.plans import features as feat
from shopframe.sources.tables import read_input

PRODUCT_COLUMNS = ["asin", "title", "price", "imUrl", "brand", "description",
                   "categories", "salesRank", "related"]


def _product(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "product")


def _review(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "review")


# --- flattened nested fields -----------------------------------------------------

def also_viewed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, position, related_asin`` per also-viewed element; a product
    with a missing or empty list keeps one row of nulls."""
    return _product(spark, data_dir).select(
        "asin", F.posexplode_outer(feat.also_viewed()).alias("position", "related_asin"))


def related_edge_table(product: DataFrame) -> DataFrame:
    """``asin, relation, position, related_asin`` for every element of every
    relation list (null or empty maps and lists give no rows)."""
    lists = product.select("asin", F.explode("related").alias("relation", "_list"))
    return lists.select("asin", "relation",
                        F.posexplode("_list").alias("position", "related_asin"))


def related_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge list over all relations."""
    return related_edge_table(_product(spark, data_dir))


def sales_rank_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, position, rank_category, sales_rank`` per stored map entry."""
    return _product(spark, data_dir).select(
        "asin", F.posexplode("salesRank").alias("position", "rank_category", "sales_rank"))


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, path_index, level, name`` per element of every category path."""
    paths = _product(spark, data_dir).select(
        "asin", F.posexplode("categories").alias("path_index", "_path"))
    return paths.select("asin", "path_index", F.posexplode("_path").alias("level", "name"))


# --- reference graph --------------------------------------------------------------

def also_viewed_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """``related_asin, references, referrers, listed`` per referenced id.

    The per-id aggregation runs before the catalogue lookup, so the join
    sees one row per referenced id however popular it is.
    """
    product = _product(spark, data_dir)
    edges = reference_edges(product, "asin", feat.also_viewed())
    per_pair = edges.groupBy("related_asin", "asin").agg(F.count(F.lit(1)).alias("n"))
    degree = per_pair.groupBy("related_asin").agg(
        F.sum("n").alias("references"), F.count(F.lit(1)).alias("referrers"))
    listed = product.select(F.col("asin").alias("related_asin"), F.lit(True).alias("listed"))
    return degree.join(listed, "related_asin", "left").select(
        "related_asin", "references", "referrers",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"))


def mutual_also_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin_a, asin_b`` (a < b) for products that list each other.

    Each directed edge is keyed by its unordered pair and a direction bit;
    a pair is mutual when both bits occur.  This is one aggregation keyed by
    the pair, so no self-join and no per-product candidate lists.  Both
    sides of a mutual pair list something, so both are catalogue products.
    """
    edges = reference_edges(_product(spark, data_dir), "asin", feat.also_viewed())
    edges = edges.where(F.col("related_asin") != F.col("asin"))
    lo = F.least("asin", "related_asin")
    hi = F.greatest("asin", "related_asin")
    forward = (F.col("asin") < F.col("related_asin")).cast("int")
    pairs = edges.select(lo.alias("asin_a"), hi.alias("asin_b"), forward.alias("d"))
    return (pairs.groupBy("asin_a", "asin_b")
            .agg(F.max("d").alias("fw"), F.min("d").alias("bw"))
            .where((F.col("fw") == 1) & (F.col("bw") == 0))
            .select("asin_a", "asin_b"))


def dangling_related_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, relation, related_asin, occurrences`` for references to ids
    that no catalogue product has."""
    product = _product(spark, data_dir)
    counted = related_edge_table(product).groupBy("asin", "relation", "related_asin").agg(
        F.count(F.lit(1)).alias("occurrences"))
    known = product.select(F.col("asin").alias("related_asin"))
    return salted_join(counted, known, "related_asin", "left_anti").select(
        "asin", "relation", "related_asin", "occurrences")


# --- shapes and profiles ---------------------------------------------------------

def _categories_shape() -> Column:
    c = F.col("categories")
    first_path = F.get(c, 0)
    first_value = F.get(first_path, 0)
    return (F.when(c.isNull(), "null")
            .when(F.size(c) == 0, "empty")
            .when(first_path.isNull() | (F.size(first_path) == 0), "empty_first_path")
            .when(first_value.isNull() | (first_value == ""), "empty_first_value")
            .otherwise("valued"))


def _sales_rank_shape() -> Column:
    c = F.col("salesRank")
    return (F.when(c.isNull(), "null").when(F.size(c) == 0, "empty")
            .when(F.size(c) == 1, "one_entry").otherwise("several_entries"))


def _related_shape() -> Column:
    c = F.col("related")
    lst = map_lookup(c, feat.ALSO_VIEWED)
    return (F.when(c.isNull(), "null").when(F.size(c) == 0, "empty")
            .when(~F.map_contains_key(c, feat.ALSO_VIEWED), "no_also_viewed")
            .when(lst.isNull() | (F.size(lst) == 0), "empty_also_viewed")
            .otherwise("valued"))


def nested_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """``column_name, shape, products``: products by the shape of their
    categories, salesRank and related values."""
    shapes = _product(spark, data_dir).select(F.inline(F.array(
        F.struct(F.lit("categories").alias("column_name"), _categories_shape().alias("shape")),
        F.struct(F.lit("salesRank").alias("column_name"), _sales_rank_shape().alias("shape")),
        F.struct(F.lit("related").alias("column_name"), _related_shape().alias("shape")),
    )))
    return shapes.groupBy("column_name", "shape").agg(F.count(F.lit(1)).alias("products"))


def product_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, distinct values, and mean/variance of price, per column."""
    return column_profile(_product(spark, data_dir), PRODUCT_COLUMNS, numeric=["price"])


# --- prices ------------------------------------------------------------------------

def approx_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n, median_price`` of float-narrowed prices within 1% rank error."""
    product = _product(spark, data_dir).select(cast_float("price").alias("p"))
    q = approx_quantiles(product, "p", [0.5], 0.01)
    return q.select("n", F.get("quantiles", 0).alias("median_price"))


def exact_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n, median_price``: exact lower median of float-narrowed prices."""
    product = _product(spark, data_dir).select(cast_float("price").alias("p"))
    return exact_lower_quantile(product, "p", 0.5).withColumnRenamed("value", "median_price")


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``p, price`` for p = 0.0, 0.1, ..., 1.0 within 1% rank error."""
    probabilities = [i / 10 for i in range(11)]
    q = approx_quantiles(_product(spark, data_dir), "price", probabilities, 0.01)
    # One row per probability even when there is no price (then null).
    return q.select(F.explode(F.sequence(F.lit(0), F.lit(10))).alias("i"), "quantiles").select(
        (F.col("i") / F.lit(10)).cast("double").alias("p"),
        F.get("quantiles", F.col("i")).alias("price"))


def category_price_quantiles(spark: SparkSession, data_dir: str,
                             relative_error: float = 0.01) -> DataFrame:
    """``category, n, q25, q50, q75`` of non-null, non-NaN prices per first
    category (null category excluded), each an observed price whose rank is
    within ``relative_error * n`` of the requested rank.

    One grouped aggregation with Spark's mergeable quantile sketch: every
    partition keeps a small summary per category and only the summaries are
    shuffled, so a category holding most products costs no more than any
    other.
    """
    product = _product(spark, data_dir)
    price = F.col("price")
    accuracy = max(1, int(round(1.0 / relative_error)))
    priced = (product.select(_category(product).alias("category"), price)
              .where(F.col("category").isNotNull() & price.isNotNull() & ~F.isnan(price)))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return priced.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "category", "n", F.get("_q", 0).alias("q25"), F.get("_q", 1).alias("q50"),
        F.get("_q", 2).alias("q75"))


# --- per-group summaries -------------------------------------------------------------

def _category(product: DataFrame) -> Column:
    return empty_to_null(first_nested(product["categories"]))


def distinct_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """``category, products`` for every non-null first category."""
    product = _product(spark, data_dir)
    return (product.select(_category(product).alias("category"))
            .where(F.col("category").isNotNull())
            .groupBy("category").agg(F.count(F.lit(1)).alias("products")))


def category_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``category, products, priced, mean_price`` per first category."""
    product = _product(spark, data_dir)
    return (product.select(_category(product).alias("category"), "price")
            .groupBy("category").agg(F.count(F.lit(1)).alias("products"),
                                     F.count("price").alias("priced"),
                                     F.avg("price").alias("mean_price")))


def sales_rank_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bestSalesCategory, products, min_rank, max_rank, mean_rank``."""
    cats = feat.category_features(_product(spark, data_dir))
    return (cats.where(F.col("bestSalesCategory").isNotNull())
            .groupBy("bestSalesCategory").agg(
                F.count(F.lit(1)).alias("products"),
                F.min("bestSalesRank").alias("min_rank"),
                F.max("bestSalesRank").alias("max_rank"),
                F.avg("bestSalesRank").alias("mean_rank")))


def _rating_summary(per_product: DataFrame, group: str) -> DataFrame:
    return per_product.groupBy(group).agg(
        F.count(F.lit(1)).alias("products"),
        F.count("countRating").alias("reviewed_products"),
        F.sum("countRating").cast("bigint").alias("ratings"),
        F.avg("meanRating").alias("mean_of_means"))


def brand_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating features summarised per brand (null brand is its own row)."""
    product = _product(spark, data_dir)
    stats = group_mean_count(_review(spark, data_dir), "asin", "overall",
                             "meanRating", "countRating")
    per_product = product.select("asin", "brand").join(stats, "asin", "left")
    return _rating_summary(per_product, "brand")


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating features summarised per first category (null is its own row)."""
    product = _product(spark, data_dir)
    stats = group_mean_count(_review(spark, data_dir), "asin", "overall",
                             "meanRating", "countRating")
    per_product = product.select("asin", _category(product).alias("category")).join(
        stats, "asin", "left")
    return _rating_summary(per_product, "category")


def top_rated_products(spark: SparkSession, data_dir: str, k: int = 100,
                       min_ratings: int = 20) -> DataFrame:
    """The ``k`` best-rated products with at least ``min_ratings`` ratings.

    A distributed top-k: every partition keeps its best ``k`` candidates
    and only those are merged, then ranked.
    """
    k, min_ratings = int(k), int(min_ratings)
    product = _product(spark, data_dir)
    stats = group_mean_count(_review(spark, data_dir), "asin", "overall",
                             "meanRating", "countRating")
    order = [F.col("meanRating").desc(), F.col("countRating").desc(), F.col("asin").asc()]
    top = (product.select("asin", "title").join(stats, "asin")
           .where(F.col("countRating") >= F.lit(min_ratings))
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "asin", "title", "meanRating", "countRating")


def unreviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, title`` of products with no review row at all."""
    reviewed = _review(spark, data_dir).select("asin").distinct()
    return _product(spark, data_dir).select("asin", "title").join(reviewed, "asin", "left_anti")


def orphan_review_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """``asin, review_rows, rated_rows`` for reviewed ids absent from the
    catalogue."""
    per_asin = _review(spark, data_dir).groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_rows"), F.count("overall").alias("rated_rows"))
    return per_asin.join(_product(spark, data_dir).select("asin"), "asin", "left_anti")


def approx_category_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``category, n, q25, q50, q75`` of review ratings per first category.

    Reviews are first counted per (product, rating), which collapses the hot
    product to a handful of rows before it meets the catalogue.  The
    quartiles are then read exactly from the weighted per-category rating
    counts (the smallest rating whose cumulative count reaches p * n), which
    satisfies the 1% rank bound with no error at all.
    """
    product = _product(spark, data_dir)
    per_value = (_review(spark, data_dir).where(F.col("overall").isNotNull())
                 .groupBy("asin", "overall").agg(F.count(F.lit(1)).alias("w")))
    cats = product.select("asin", _category(product).alias("category")).where(
        F.col("category").isNotNull())
    weights = (per_value.join(cats, "asin").groupBy("category", "overall")
               .agg(F.sum("w").alias("w")))
    running = Window.partitionBy("category").orderBy("overall").rowsBetween(
        Window.unboundedPreceding, 0)
    whole = Window.partitionBy("category")
    cum = weights.select("category", "overall", F.sum("w").over(running).alias("cum"),
                         F.sum("w").over(whole).alias("n"))

    def q(p: float) -> Column:
        return F.min(F.when(F.col("cum") >= F.col("n") * F.lit(p), F.col("overall")))

    return cum.groupBy("category").agg(
        F.first("n").cast("bigint").alias("n"),
        q(0.25).alias("q25"), q(0.5).alias("q50"), q(0.75).alias("q75"))


# --- reference SQL (DuckDB dialect) ------------------------------------------------

ALSO_VIEWED_EDGES_SQL = """
SELECT asin, CAST(generate_subscripts(related['also_viewed'], 1) - 1 AS INTEGER) AS position,
       unnest(related['also_viewed']) AS related_asin
FROM product
UNION ALL
SELECT asin, NULL::INTEGER, NULL::VARCHAR FROM product
WHERE related['also_viewed'] IS NULL OR len(related['also_viewed']) = 0
"""

RELATED_EDGES_SQL = """
WITH lists AS (
    SELECT asin, e.key AS relation, e.value AS lst
    FROM (SELECT asin, unnest(map_entries(related)) AS e FROM product)
)
SELECT asin, relation, CAST(generate_subscripts(lst, 1) - 1 AS INTEGER) AS position,
       unnest(lst) AS related_asin
FROM lists
"""

SALES_RANK_ENTRIES_SQL = """
SELECT asin, CAST(pos - 1 AS INTEGER) AS position, e.key AS rank_category, e.value AS sales_rank
FROM (SELECT asin, unnest(map_entries(salesRank)) AS e,
             generate_subscripts(map_entries(salesRank), 1) AS pos FROM product)
"""

CATEGORY_PATHS_SQL = """
WITH paths AS (
    SELECT asin, CAST(generate_subscripts(categories, 1) - 1 AS INTEGER) AS path_index,
           unnest(categories) AS path
    FROM product
)
SELECT asin, path_index, CAST(generate_subscripts(path, 1) - 1 AS INTEGER) AS level,
       unnest(path) AS name
FROM paths WHERE path IS NOT NULL
"""

ALSO_VIEWED_IN_DEGREE_SQL = """
WITH edges AS (SELECT asin, unnest(related['also_viewed']) AS related_asin FROM product)
SELECT e.related_asin, count(*) AS references, count(DISTINCT e.asin) AS referrers,
       bool_or(p.asin IS NOT NULL) AS listed
FROM edges e LEFT JOIN product p ON p.asin = e.related_asin
GROUP BY e.related_asin
"""

MUTUAL_ALSO_VIEWED_SQL = """
WITH edges AS (
    SELECT DISTINCT asin AS a, unnest(related['also_viewed']) AS b FROM product
)
SELECT DISTINCT x.a AS asin_a, x.b AS asin_b
FROM edges x JOIN edges y ON y.a = x.b AND y.b = x.a
WHERE x.a < x.b
"""

DANGLING_RELATED_REFS_SQL = f"""
WITH edges AS ({RELATED_EDGES_SQL})
SELECT asin, relation, related_asin, count(*) AS occurrences
FROM edges e
WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.asin = e.related_asin)
GROUP BY asin, relation, related_asin
"""

NESTED_SHAPE_AUDIT_SQL = """
WITH s AS (
    SELECT
        CASE WHEN categories IS NULL THEN 'null'
             WHEN len(categories) = 0 THEN 'empty'
             WHEN categories[1] IS NULL OR len(categories[1]) = 0 THEN 'empty_first_path'
             WHEN categories[1][1] IS NULL OR categories[1][1] = '' THEN 'empty_first_value'
             ELSE 'valued' END AS c,
        CASE WHEN salesRank IS NULL THEN 'null'
             WHEN cardinality(salesRank) = 0 THEN 'empty'
             WHEN cardinality(salesRank) = 1 THEN 'one_entry'
             ELSE 'several_entries' END AS s,
        CASE WHEN related IS NULL THEN 'null'
             WHEN cardinality(related) = 0 THEN 'empty'
             WHEN NOT list_contains(map_keys(related), 'also_viewed') THEN 'no_also_viewed'
             WHEN related['also_viewed'] IS NULL OR len(related['also_viewed']) = 0 THEN 'empty_also_viewed'
             ELSE 'valued' END AS r
    FROM product
)
SELECT 'categories' AS column_name, c AS shape, count(*) AS products FROM s GROUP BY c
UNION ALL SELECT 'salesRank', s, count(*) FROM s GROUP BY s
UNION ALL SELECT 'related', r, count(*) FROM s GROUP BY r
"""

EXACT_PRICE_MEDIAN_SQL = """
WITH v AS (
    SELECT CAST(CAST(price AS FLOAT) AS DOUBLE) AS x FROM product
    WHERE price IS NOT NULL AND NOT isnan(price)
)
SELECT count(*) AS n, quantile_disc(x, 0.5) AS median_price FROM v
"""

_CATEGORY_SQL = "NULLIF(categories[1][1], '')"

DISTINCT_TOP_CATEGORIES_SQL = f"""
SELECT {_CATEGORY_SQL} AS category, count(*) AS products FROM product
WHERE {_CATEGORY_SQL} IS NOT NULL GROUP BY 1
"""

CATEGORY_PRODUCT_COUNTS_SQL = f"""
SELECT {_CATEGORY_SQL} AS category, count(*) AS products, count(price) AS priced,
       avg(price) AS mean_price
FROM product GROUP BY 1
"""

SALES_RANK_BY_CATEGORY_SQL = """
SELECT map_keys(salesRank)[1] AS bestSalesCategory, count(*) AS products,
       min(map_values(salesRank)[1]) AS min_rank, max(map_values(salesRank)[1]) AS max_rank,
       avg(map_values(salesRank)[1]) AS mean_rank
FROM product WHERE map_keys(salesRank)[1] IS NOT NULL GROUP BY 1
"""

_STATS_SQL = ("(SELECT asin, avg(overall) AS meanRating, count(overall) AS countRating "
              "FROM review GROUP BY asin)")

BRAND_RATING_SUMMARY_SQL = f"""
SELECT p.brand, count(*) AS products, count(r.countRating) AS reviewed_products,
       CAST(sum(r.countRating) AS BIGINT) AS ratings, avg(r.meanRating) AS mean_of_means
FROM product p LEFT JOIN {_STATS_SQL} r ON r.asin = p.asin
GROUP BY p.brand
"""

CATEGORY_RATING_SUMMARY_SQL = f"""
SELECT NULLIF(p.categories[1][1], '') AS category, count(*) AS products,
       count(r.countRating) AS reviewed_products,
       CAST(sum(r.countRating) AS BIGINT) AS ratings, avg(r.meanRating) AS mean_of_means
FROM product p LEFT JOIN {_STATS_SQL} r ON r.asin = p.asin
GROUP BY 1
"""

TOP_RATED_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY r.meanRating DESC, r.countRating DESC, p.asin) AS INTEGER) AS rank,
       p.asin, p.title, r.meanRating, r.countRating
FROM product p JOIN {_STATS_SQL} r ON r.asin = p.asin
WHERE r.countRating >= 20
ORDER BY rank LIMIT 100
"""

UNREVIEWED_PRODUCTS_SQL = """
SELECT asin, title FROM product p
WHERE NOT EXISTS (SELECT 1 FROM review r WHERE r.asin = p.asin)
"""

ORPHAN_REVIEW_PRODUCTS_SQL = """
SELECT asin, count(*) AS review_rows, count(overall) AS rated_rows FROM review r
WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.asin = r.asin)
GROUP BY asin
"""

APPROX_CATEGORY_RATING_QUANTILES_SQL = """
WITH v AS (
    SELECT NULLIF(p.categories[1][1], '') AS category, r.overall
    FROM review r JOIN product p ON p.asin = r.asin
    WHERE r.overall IS NOT NULL AND NULLIF(p.categories[1][1], '') IS NOT NULL
), w AS (
    SELECT category, overall, count(*) AS w FROM v GROUP BY category, overall
), c AS (
    SELECT category, overall,
           sum(w) OVER (PARTITION BY category ORDER BY overall ROWS UNBOUNDED PRECEDING) AS cum,
           sum(w) OVER (PARTITION BY category) AS n
    FROM w
)
SELECT category, CAST(max(n) AS BIGINT) AS n,
       min(overall) FILTER (WHERE cum >= n * 0.25) AS q25,
       min(overall) FILTER (WHERE cum >= n * 0.5) AS q50,
       min(overall) FILTER (WHERE cum >= n * 0.75) AS q75
FROM c GROUP BY category
"""

PRODUCT_COLUMN_PROFILE_SQL = column_profile_sql(
    "product", PRODUCT_COLUMNS, numeric=["price"], maps=["salesRank", "related"])
