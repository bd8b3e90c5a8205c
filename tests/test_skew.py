"""The salted join gives exactly the plain join's rows."""

import pytest

from shopframe.operators.skew import hot_keys, salted_join


@pytest.fixture
def tables(spark):
    rows = ([("hot", i) for i in range(500)] + [("warm", i) for i in range(50)]
            + [("cold", 1), ("gone", 2), (None, 3), ("hot", 0)])
    rows_df = spark.createDataFrame(rows, "k STRING, v INT")
    lookup = spark.createDataFrame([("hot", 1.0), ("warm", None), ("cold", 3.0), ("x", 4.0)],
                                   "k STRING, w DOUBLE")
    return rows_df, lookup


def test_hot_keys_hold_more_than_a_partition(spark, tables):
    rows, _ = tables
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = hot_keys(rows, "k", sample_fraction=1.0, min_sample_count=40)
    assert shares == {"hot": pytest.approx(501 * partitions / rows.count())}
    assert hot_keys(rows, "k", sample_fraction=1.0, min_sample_count=600) == {}


def test_any_number_of_hot_keys_is_spread(spark):
    from pyspark.sql import functions as F

    # made-up rows: 90 keys hold 1% of the rows each
    rows = spark.range(20000).select(
        F.when(F.col("id") % 100 < 90, F.col("id") % 100).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
    lookup = rows.select("k").distinct().withColumn("w", F.col("k") * 2)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    try:
        hot = hot_keys(rows, "k", sample_fraction=1.0)
        assert set(hot) == set(range(90)) and all(2.9 < shares < 3.1 for shares in hot.values())
        got = salted_join(rows, lookup, "k", hot=hot)
        assert got.count() == 20000 and got.where("w <> 2 * k").isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [None, ["hot"], ["hot", "warm", "missing"], {"hot": 40.5, "warm": 1.2}])
def test_salted_join_equals_plain_join(spark, tables, how, hot):
    rows, lookup = tables
    want = sorted(map(tuple, rows.join(lookup, "k", how).collect()), key=repr)
    got = salted_join(rows, lookup, "k", how, hot=hot, buckets=7,
                      sample_fraction=1.0, min_sample_count=40)
    assert sorted(map(tuple, got.collect()), key=repr) == want


def test_rejects_outer_joins(spark, tables):
    rows, lookup = tables
    with pytest.raises(ValueError):
        salted_join(rows, lookup, "k", "full", hot=["hot"])


def test_salting_spreads_a_key_holding_a_third_of_the_rows(spark):
    from pyspark.sql import functions as F

    # made-up rows: key "hot" holds a third of 30,000 rows
    rows = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("k"),
        F.col("id").alias("v"))
    lookup = rows.select("k").distinct().withColumn("w", F.lit(1.0))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)

        def hot_partitions(df):
            return (df.where(F.col("k") == "hot").select(F.spark_partition_id().alias("p"))
                    .distinct().count())

        plain = rows.join(lookup, "k")
        salted = salted_join(rows, lookup, "k", hot={"hot": 40})
        assert hot_partitions(plain) == 1
        assert hot_partitions(salted) >= 10  # 40 buckets over 16 partitions
        assert salted.count() == plain.count() == 30000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_salting_rows_with_map_columns(spark):
    rows = spark.sql("SELECT 'hot' AS k, map('a', id) AS m, id FROM range(50)")
    lookup = spark.createDataFrame([("hot", 1.0)], "k STRING, w DOUBLE")
    got = salted_join(rows, lookup, "k", hot=["hot"], buckets=4)
    assert got.count() == 50
