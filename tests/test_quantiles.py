"""Order statistics against brute force."""

import math
import random

import pytest

from shopframe.operators.profile import approx_quantiles, exact_lower_quantile


def lower_quantile(values, p):
    xs = sorted(v for v in values if v is not None and not math.isnan(v))
    if not xs:
        return None
    k = max(1, math.ceil(p * len(xs)))
    return xs[k - 1]


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v DOUBLE")


@pytest.mark.parametrize("p", [0.25, 0.5, 0.9])
@pytest.mark.parametrize("accuracy", [10_000, 3])
def test_exact_lower_quantile(spark, p, accuracy):
    rng = random.Random(5)
    values = [float(rng.randint(0, 50)) for _ in range(3000)] + [None, float("nan")] * 20
    row = exact_lower_quantile(frame(spark, values), "v", p, bracket_accuracy=accuracy).first()
    assert row["n"] == 3000
    assert row["value"] == lower_quantile(values, p)


def test_exact_median_small_cases(spark):
    assert exact_lower_quantile(frame(spark, [1.0, 2.0, 3.0, 4.0]), "v").first()["value"] == 2.0
    assert exact_lower_quantile(frame(spark, [7.0]), "v").first()["value"] == 7.0
    empty = exact_lower_quantile(frame(spark, [None]), "v").first()
    assert empty["n"] == 0 and empty["value"] is None


def test_approx_quantiles_rank_bound(spark):
    rng = random.Random(9)
    values = [rng.random() * 1000 for _ in range(20000)]
    probs = [i / 10 for i in range(11)]
    row = approx_quantiles(frame(spark, values), "v", probs, 0.01).first()
    xs = sorted(values)
    n = len(xs)
    assert row["quantiles"] == sorted(row["quantiles"])
    for p, q in zip(probs, row["quantiles"]):
        lo = sum(1 for x in xs if x < q) + 1
        hi = sum(1 for x in xs if x <= q)
        # some position held by q lies within 1% of p * n
        assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_column_profile_counts_long_text_exactly(spark):
    from shopframe.operators.profile import column_profile

    long_a, long_b = "a" * 100, "a" * 99 + "b"
    rows = [(long_a, 1.0), (long_a, 2.0), (long_b, None), ("", 2.0), (None, float("nan")),
            ("short", 3.0)]
    df = spark.createDataFrame(rows, "t STRING, x DOUBLE")
    got = {r["column_name"]: r for r in column_profile(df, ["t", "x"], numeric=["x"]).collect()}
    plain = {r["column_name"]: r for r in
             column_profile(df, ["t", "x"], numeric=["x"]).collect()}
    assert got["t"]["distinct_count"] == plain["t"]["distinct_count"] == 4
    assert got["t"]["null_count"] == 1 and got["x"]["null_count"] == 1
    assert got["x"]["distinct_count"] == 4  # NaN counts as a value
    assert got["t"]["mean"] is None


def test_price_quantiles_without_prices(spark, scratch):
    from pyspark.sql import functions as F

    from shopframe.plans.catalog import price_quantiles
    from shopframe.sources.schemas import PRODUCT

    product = spark.createDataFrame([("a",)], "asin STRING").select(*[
        F.col("asin") if f.name == "asin" else F.lit(None).cast(f.dataType).alias(f.name)
        for f in PRODUCT.fields
    ])
    product.write.parquet(f"{scratch}/product.parquet")
    rows = price_quantiles(spark, scratch).collect()
    assert [r["p"] for r in rows] == [i / 10 for i in range(11)]
    assert all(r["price"] is None for r in rows)
