"""Per-product features and reports on the six-product catalogue."""

import pytest
from fixture_tables import product, review

from shopframe.functions import columns as C
from shopframe.plans import features as feat
from shopframe.plans import reports as rep


def by_asin(df):
    return {r["asin"]: r for r in df.collect()}


def test_rating_features(spark):
    got = by_asin(feat.rating_features(review(spark), product(spark)))
    assert (got["A"]["meanRating"], got["A"]["countRating"]) == (4.0, 2)
    assert (got["B"]["meanRating"], got["B"]["countRating"]) == (2.0, 1)
    # reviewed, but only null ratings: mean null, count zero
    assert (got["C"]["meanRating"], got["C"]["countRating"]) == (None, 0)
    for asin in "DEF":
        assert (got[asin]["meanRating"], got[asin]["countRating"]) == (None, None)
    assert "Z" not in got


def test_category_features(spark):
    got = by_asin(feat.category_features(product(spark)))
    expect = {
        "A": ("Toys", "Toys", 30), "B": ("Books", "Books", 10), "C": (None, None, None),
        "D": (None, None, None), "E": (None, "Toys", 20), "F": (None, None, None),
    }
    for asin, (cat, best, rank) in expect.items():
        r = got[asin]
        assert (r["category"], r["bestSalesCategory"], r["bestSalesRank"]) == (cat, best, rank)


@pytest.mark.parametrize("hot", [None, {"sample_fraction": 1.0, "min_sample_count": 1}])
def test_related_price_features(spark, hot):
    got = by_asin(feat.related_price_features(product(spark), **(hot or {})))
    expect = {"A": (4, 30.0), "B": (1, None), "C": (None, None), "D": (None, None),
              "E": (None, None), "F": (2, 10.0)}
    for asin, (count, mean) in expect.items():
        assert (got[asin]["countAlsoViewed"], got[asin]["meanPriceAlsoViewed"]) == (count, mean)


def test_imputed_features(spark):
    got = by_asin(feat.imputed_features(product(spark)))
    assert got["C"]["meanImputedPrice"] == 40.0 and got["F"]["meanImputedPrice"] == 40.0
    assert got["C"]["medianImputedPrice"] == 20.0
    assert got["A"]["meanImputedPrice"] == 10.0
    titles = {a: r["unknownImputedTitle"] for a, r in got.items()}
    assert titles == {"A": "Red Ring", "B": "unknown", "C": "unknown", "D": "unknown",
                      "E": "red  bolt", "F": "Blue ring"}


def test_feature_table_is_join_of_parts(spark):
    p, r = product(spark), review(spark)
    wide = feat.feature_table(r, p)
    parts = (feat.rating_features(r, p).join(feat.category_features(p), "asin")
             .join(feat.related_price_features(p), "asin")
             .join(feat.imputed_features(p).select("asin", "meanImputedPrice", "unknownImputedTitle"),
                   "asin"))
    cols = wide.columns
    assert sorted(map(tuple, wide.collect())) == sorted(map(tuple, parts.select(*cols).collect()))


def _values(df):
    return [round(v, 4) if isinstance(v, float) else v for v in df.first()]


def test_reports(spark):
    p, r = product(spark), review(spark)
    assert _values(rep.rating_summary(r, p)) == [6, 3.0, 2.0, 4, 1.0, 1.0, 3]
    assert _values(rep.category_rank_summary(p)) == [6, 20.0, 100.0, 4, 2, 3, 2]
    assert _values(rep.related_price_summary(p)) == [6, 20.0, 200.0, 4, 2.3333, 2.3333, 3]
    assert _values(rep.imputation_summary(p)) == [6, 40.0, 600.0, 0, 33.3333, 706.6667, 0, 3]


def test_single_and_empty_tables(spark):
    p = product(spark)
    one = p.where("asin = 'A'")
    row = rep.rating_summary(review(spark), one).first()
    assert row["count_total"] == 1 and row["variance_meanRating"] is None
    empty = p.where("false")
    row = rep.imputation_summary(empty).first()
    assert row["count_total"] == 0 and row["mean_meanImputedPrice"] is None


def test_all_null_and_malformed_prices(spark):
    p = spark.sql("SELECT * FROM VALUES ('A', 'x', CAST(NULL AS DOUBLE)), ('B', 'y', CAST(NULL AS DOUBLE))"
                  " AS t(asin, title, price)")
    got = by_asin(feat.imputed_features(p))
    assert got["A"]["meanImputedPrice"] is None and got["A"]["medianImputedPrice"] is None
    text = spark.sql("SELECT 'abc' AS price UNION ALL SELECT '1.5'")
    vals = sorted(r[0] for r in text.select(C.cast_float("price")).collect() if r[0] is not None)
    assert vals == [1.5]


def test_tokenize_keeps_empty_tokens(spark):
    df = spark.sql("SELECT 'Red  Bolt ' AS t UNION ALL SELECT '   ' UNION ALL SELECT 'a\tB'")
    got = sorted(r[0] for r in df.select(C.tokenize("t")).collect())
    assert sorted(got) == sorted([["red", "", "bolt", ""], ["", "", "", ""], ["a\tb"]])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_nested_shapes_with_and_without_ansi(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        cats = by_asin(feat.category_features(product(spark)))
        assert (cats["C"]["category"], cats["D"]["bestSalesRank"], cats["E"]["bestSalesCategory"]) \
            == (None, None, "Toys")
        rel = by_asin(feat.related_price_features(product(spark)))
        assert (rel["A"]["countAlsoViewed"], rel["C"]["countAlsoViewed"], rel["D"]["countAlsoViewed"]) \
            == (4, None, None)
        text = spark.sql("SELECT 'abc' AS price")
        assert text.select(C.cast_float("price")).first()[0] is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
