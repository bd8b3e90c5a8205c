"""Reports on a catalogue and reviews derived by fixed rules from the
``part`` and ``lineitem`` tables, against values computed independently
(with plain SQL in two engines) for the same derivation."""

import os

import pytest
from conftest import data_root

from shopframe.plans import reports as rep

PRODUCT_SQL = """
SELECT concat('P', p_partkey) AS asin,
  CASE p_partkey % 19 WHEN 0 THEN NULL WHEN 1 THEN '' WHEN 2 THEN 'unknown'
       WHEN 3 THEN upper(p_name) WHEN 4 THEN replace(p_name, ' ', '  ') ELSE p_name END AS title,
  CASE WHEN p_partkey % 7 = 0 THEN NULL ELSE p_retailprice - 900 + p_size * p_size END AS price,
  CASE p_partkey % 23 WHEN 0 THEN NULL WHEN 1 THEN CAST(array() AS ARRAY<ARRAY<STRING>>)
       WHEN 2 THEN array(CAST(array() AS ARRAY<STRING>)) WHEN 3 THEN array(array(''))
       ELSE array(array(p_brand, p_type), array(p_type)) END AS categories,
  CASE p_partkey % 11 WHEN 0 THEN NULL WHEN 1 THEN CAST(map() AS MAP<STRING, INT>)
       WHEN 2 THEN map(p_type, p_size * 100, 'ALL', 1) ELSE map(p_type, p_size * 100) END AS salesRank,
  CASE p_partkey % 13 WHEN 0 THEN NULL
       WHEN 1 THEN map('other', array(concat('P', p_partkey + 1)))
       WHEN 2 THEN map('also_viewed', CAST(array() AS ARRAY<STRING>))
       WHEN 3 THEN map('also_viewed', array(concat('X', p_partkey)))
       WHEN 4 THEN map('also_viewed', array(concat('P', p_partkey + 1), concat('P', p_partkey + 1),
                                           concat('P', p_partkey + 2)))
       ELSE map('also_viewed', array(concat('P', p_partkey + 1), concat('P', p_partkey + 2),
                                     concat('P', p_partkey + 5), concat('X', p_partkey))) END AS related
FROM part
"""

REVIEW_SQL = """
SELECT CASE WHEN l_orderkey % 101 = 0 THEN concat('X', l_partkey) ELSE concat('P', l_partkey) END AS asin,
       CASE WHEN l_partkey % 97 = 1 OR l_orderkey % 53 = 0 THEN NULL
            ELSE CAST(ceil(l_quantity / 10) AS DOUBLE) END AS overall
FROM lineitem WHERE l_partkey % 10 <> 0
"""

EXPECTED = {
    "sf0.001": {
        "rating": [200, 3.0102, 0.0773, 23, 28.7056, 44.1977, 20],
        "category_rank": [200, 2300.0, 2231801.2422, 36, 25, 38, 6],
        "related_price": [200, 801.1353, 247508.1206, 65, 3.5789, 0.8811, 48],
        "imputation": [200, 773.1626, 492088.9779, 0, 732.1765, 502044.1243, 0, 33],
    },
    "sf0.01": {
        "rating": [2000, 2.9904, 0.0715, 219, 28.8017, 37.3509, 200],
        "category_rank": [2000, 2569.9267, 2090728.068, 348, 25, 364, 6],
        "related_price": [2000, 920.0266, 264880.3836, 617, 3.5995, 0.8414, 462],
        "imputation": [2000, 920.4694, 500297.4456, 0, 892.7604, 504901.1164, 0, 318],
    },
}


def rounded(row):
    return [round(v, 4) if isinstance(v, float) else v for v in row]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_reports_on_derived_tables(spark, scale):
    folder = os.path.join(data_root(), scale)
    spark.read.parquet(f"{folder}/part.parquet").createOrReplaceTempView("part")
    spark.read.parquet(f"{folder}/lineitem.parquet").createOrReplaceTempView("lineitem")
    product, review = spark.sql(PRODUCT_SQL), spark.sql(REVIEW_SQL)
    want = EXPECTED[scale]
    assert rounded(rep.rating_summary(review, product).first()) == want["rating"]
    assert rounded(rep.category_rank_summary(product).first()) == want["category_rank"]
    assert rounded(rep.related_price_summary(product).first()) == want["related_price"]
    # the expected imputation values use the exact median
    assert rounded(rep.imputation_summary(product, relative_error=1e-9).first()) == want["imputation"]
