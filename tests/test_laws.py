"""Queries without exact reference SQL, checked against the laws their
results must satisfy, on the real tables."""

import math
import os

import numpy as np
import pytest
from conftest import data_root
from pyspark.sql import functions as F

from shopframe.plans import catalog, ml, reports
from shopframe.sources.tables import read_input


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def float_prices(spark, data_dir):
    rows = read_input(spark, data_dir, "product").select("price").collect()
    vals = [float(np.float32(r[0])) for r in rows if r[0] is not None and not math.isnan(r[0])]
    return sorted(vals)


def within_rank(sorted_vals, value, target, slack):
    lo = sum(1 for v in sorted_vals if v < value) + 1
    hi = sum(1 for v in sorted_vals if v <= value)
    return lo - slack <= target <= hi + slack


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_approx_median_and_imputation(spark, which):
    data_dir = os.path.join(data_root(), which)
    vals = float_prices(spark, data_dir)
    n = len(vals)
    row = catalog.approx_price_median(spark, data_dir).first()
    assert row["n"] == n
    assert within_rank(vals, row["median_price"], n / 2, 0.01 * n + 1)
    report = reports.imputation_report(spark, data_dir).first()
    # filling with the mean keeps the mean; every missing price is filled
    assert math.isclose(report["mean_meanImputedPrice"], sum(vals) / n, rel_tol=1e-9)
    assert report["numNulls_meanImputedPrice"] == 0 == report["numNulls_medianImputedPrice"]


def test_category_pca_against_numpy(spark, mid_dir):
    processed = read_input(spark, mid_dir, "product_processed").collect()
    cats = [r["category"] for r in processed if r["category"] not in (None, "")]
    counts = {}
    for c in cats:
        counts[c] = counts.get(c, 0) + 1
    order = sorted(counts, key=lambda c: (-counts[c], c.encode("utf-8")))
    x = np.zeros((len(cats), len(order)))
    for i, c in enumerate(cats):
        x[i, order.index(c)] = 1.0
    cov = np.cov(x, rowvar=False)
    eig = np.sort(np.linalg.eigvalsh(cov))[::-1]
    k = min(15, len(order))
    ratios = [r["explained_ratio"] for r in
              ml.category_pca_variance(spark, mid_dir).orderBy("component").collect()]
    assert np.allclose(ratios, eig[:k] / eig.sum(), atol=1e-9)
    report = reports.category_pca_report(spark, mid_dir).first()
    assert report["count_total"] == len(cats)
    shares = np.array(report["meanVector_categoryOneHot"])
    assert np.allclose(shares, x.mean(axis=0)) and math.isclose(shares.sum(), 1.0)
    _, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(np.linalg.eigvalsh(cov))[::-1][:k]]
    assert math.isclose(np.linalg.norm(report["meanVector_categoryPCA"]),
                        np.linalg.norm(top.T @ x.mean(axis=0)), rel_tol=1e-6)


def test_word_vectors_and_title_vectors(spark, mid_dir):
    counts = ml.title_word_counts(spark, mid_dir)
    vocab = {r["word"] for r in counts.where("in_vocabulary").collect()}
    vectors = {r["word"]: np.array(r["vector"]) for r in ml.title_word_vectors(spark, mid_dir).collect()}
    assert set(vectors) == vocab and vocab
    assert all(len(v) == 16 and np.all(np.isfinite(v)) for v in vectors.values())
    report = reports.title_embedding_report(spark, mid_dir).first()
    assert report["size_vocabulary"] == len(vocab)
    for field in ("word_0_synonyms", "word_1_synonyms", "word_2_synonyms"):
        syn = report[field]
        assert len(syn) == min(10, len(vocab) - 1)
        sims = [s["similarity"] for s in syn]
        assert sims == sorted(sims, reverse=True) and all(-1 <= s <= 1 for s in sims)


def test_title_vectors_are_token_averages(spark, mid_dir):
    vectors = {r["word"]: np.array(r["vector"]) for r in ml.title_word_vectors(spark, mid_dir).collect()}
    tokens = {r["asin"]: r["tokens"] for r in ml.title_tokens(spark, mid_dir).collect()}
    got = {r["asin"]: np.array(r["title_vector"]) for r in ml.title_vectors(spark, mid_dir).collect()}
    for asin, toks in list(tokens.items())[:200]:
        # the average is over all tokens; unknown tokens only count in the divisor
        want = sum((vectors[t] for t in toks if t in vectors), np.zeros(16)) / len(toks)
        assert np.allclose(got[asin], want, atol=1e-5)


def test_tree_queries_agree(spark, mid_dir):
    preds = ml.tree_predictions(spark, mid_dir).collect()
    rmse = math.sqrt(sum((r["overall"] - r["prediction"]) ** 2 for r in preds) / len(preds))
    assert math.isclose(reports.tree_report(spark, mid_dir).first()["test_rmse"], rmse, rel_tol=1e-9)
    assert len({r["prediction"] for r in preds}) <= 32
    assert all(1 <= r["prediction"] <= 5 for r in preds)
    base = ml.baseline_rmse(spark, mid_dir).first()["test_rmse"]
    assert rmse <= base
    sweep = {r["depth"]: r["valid_rmse"] for r in ml.depth_sweep(spark, mid_dir).collect()}
    choice = ml.tree_depth_choice(spark, mid_dir).first()
    best = min(sweep, key=lambda d: (sweep[d], d))
    assert choice["best_depth"] == best and math.isclose(choice["valid_rmse"], sweep[best])
    tuning = reports.tree_tuning_report(spark, mid_dir).first()
    assert math.isclose(tuning["test_rmse"], choice["test_rmse"], rel_tol=1e-9)
    assert all(tuning[f"valid_rmse_depth_{d}"] == pytest.approx(sweep[d]) for d in sweep)


def test_price_quantiles_rank_bound(spark, mid_dir):
    rows = read_input(spark, mid_dir, "product").select("price").collect()
    vals = sorted(r[0] for r in rows if r[0] is not None and not math.isnan(r[0]))
    n = len(vals)
    got = catalog.price_quantiles(spark, mid_dir).orderBy("p").collect()
    assert [r["p"] for r in got] == [i / 10 for i in range(11)]
    prices = [r["price"] for r in got]
    assert prices == sorted(prices)
    for r in got:
        assert within_rank(vals, r["price"], r["p"] * n, 0.01 * n + 1)


def test_category_price_quantiles_rank_bound(spark, mid_dir):
    from shopframe.functions.columns import empty_to_null, first_nested

    product = read_input(spark, mid_dir, "product")
    rows = product.select(empty_to_null(first_nested("categories")).alias("c"), "price").collect()
    by_cat = {}
    for r in rows:
        if r["c"] is not None and r["price"] is not None and not math.isnan(r["price"]):
            by_cat.setdefault(r["c"], []).append(r["price"])
    got = {r["category"]: r for r in catalog.category_price_quantiles(spark, mid_dir).collect()}
    assert set(got) == set(by_cat)
    for cat, vals in by_cat.items():
        vals.sort()
        n = len(vals)
        row = got[cat]
        assert row["n"] == n and row["q25"] <= row["q50"] <= row["q75"]
        for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            assert within_rank(vals, q, p * n, 0.01 * n + 1)


def test_category_pca_projection_laws(spark, mid_dir):
    rows = ml.category_pca_projection(spark, mid_dir).collect()
    vectors = np.array([r["pca"] for r in rows])
    assert np.all(np.linalg.norm(vectors, axis=1) <= 1 + 1e-9)
    by_category = {}
    for r in rows:
        by_category.setdefault(r["category"], set()).add(tuple(np.round(r["pca"], 12)))
    assert all(len(v) == 1 for v in by_category.values())
    report = reports.category_pca_report(spark, mid_dir).first()
    assert np.allclose(vectors.mean(axis=0), report["meanVector_categoryPCA"], atol=1e-9)


def test_nearest_words_match_vocabulary_cosines(spark, mid_dir):
    vectors = {r["word"]: np.array(r["vector"]) for r in ml.title_word_vectors(spark, mid_dir).collect()}
    rows = ml.nearest_title_words(spark, mid_dir).collect()
    assert rows
    for query in {r["query_word"] for r in rows}:
        mine = sorted((r for r in rows if r["query_word"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, min(10, len(vectors) - 1) + 1))
        assert all(r["word"] != query for r in mine)
        sims = [r["similarity"] for r in mine]
        assert sims == sorted(sims, reverse=True)
        a = vectors[query]
        for r in mine:
            b = vectors[r["word"]]
            assert math.isclose(r["similarity"], a @ b / np.linalg.norm(a) / np.linalg.norm(b),
                                abs_tol=1e-5)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_imputed_product_features_rows(spark, which):
    from shopframe.plans import features

    data_dir = os.path.join(data_root(), which)
    source = {r["asin"]: r for r in read_input(spark, data_dir, "product").collect()}
    vals = float_prices(spark, data_dir)
    mean = sum(vals) / len(vals)
    medians = set()
    for r in features.imputed_product_features(spark, data_dir).collect():
        raw = source[r["asin"]]["price"]
        title = source[r["asin"]]["title"]
        assert r["unknownImputedTitle"] == ("unknown" if title in (None, "") else title)
        if raw is None:
            assert r["price"] is None
            assert math.isclose(r["meanImputedPrice"], mean, rel_tol=1e-9)
            medians.add(r["medianImputedPrice"])
        else:
            assert r["meanImputedPrice"] == r["medianImputedPrice"] == float(np.float32(raw))
    assert len(medians) == 1
    assert within_rank(vals, medians.pop(), len(vals) / 2, 0.01 * len(vals) + 1)


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_holdout_split_on_training_table(spark, which):
    data_dir = os.path.join(data_root(), which)
    parts = ml.holdout_split(spark, data_dir)
    n = read_input(spark, data_dir, "ml_features_train").count()
    stats = parts.groupBy().agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("row_id").alias("ids"),
        F.avg((F.col("part") == "validation").cast("double")).alias("share")).first()
    assert stats["rows"] == stats["ids"] == n
    assert set(r[0] for r in parts.select("part").distinct().collect()) == {"fit", "validation"}
    assert abs(stats["share"] - 0.25) <= max(0.01, 3 * math.sqrt(0.1875 / n))


def test_sketched_distinct_reviewers_within_allowance(spark, mid_dir):
    from shopframe.plans import reviews

    exact = {r["asin"]: r for r in reviews.approx_distinct_reviewers(spark, mid_dir).collect()}
    sketch = {r["asin"]: r for r in reviews.approx_distinct_reviewers(spark, mid_dir, rsd=0.02).collect()}
    assert set(exact) == set(sketch)
    for asin, r in exact.items():
        assert sketch[asin]["reviews"] == r["reviews"]
        assert abs(sketch[asin]["reviewers"] - r["reviewers"]) <= 0.15 * r["reviewers"]
