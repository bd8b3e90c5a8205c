"""A made-up six-product catalogue and six reviews covering every null and
empty shape of the nested columns.  Maps are built with SQL ``map`` so their
entry order is the written one."""

PRODUCT_SQL = """
SELECT * FROM VALUES
  ('A', 'Red Ring', 10.0D, array(array('Toys', 'Games'), array('Gifts')),
        map('Toys', 30, 'All', 1), map('also_viewed', array('B', 'B', 'D', 'Z'))),
  ('B', '', 20.0D, array(array('Books')), map('Books', 10), map('also_viewed', array('C'))),
  ('C', CAST(NULL AS STRING), CAST(NULL AS DOUBLE), array(array('')),
        CAST(map() AS MAP<STRING, INT>), map('also_viewed', CAST(array() AS ARRAY<STRING>))),
  ('D', 'unknown', 50.0D, array(CAST(array() AS ARRAY<STRING>)),
        CAST(NULL AS MAP<STRING, INT>), map('other', array('A'))),
  ('E', 'red  bolt', 80.0D, CAST(array() AS ARRAY<ARRAY<STRING>>), map('Toys', 20),
        CAST(NULL AS MAP<STRING, ARRAY<STRING>>)),
  ('F', 'Blue ring', CAST(NULL AS DOUBLE), CAST(NULL AS ARRAY<ARRAY<STRING>>),
        CAST(NULL AS MAP<STRING, INT>), map('also_viewed', array('A', 'F')))
AS t(asin, title, price, categories, salesRank, related)
"""

REVIEW_ROWS = [("A", 5.0), ("A", 3.0), ("A", None), ("B", 2.0), ("C", None), ("Z", 1.0)]


def product(spark):
    return spark.sql(PRODUCT_SQL)


def review(spark):
    return spark.createDataFrame(REVIEW_ROWS, "asin STRING, overall DOUBLE")
