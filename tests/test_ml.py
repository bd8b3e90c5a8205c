"""Category encoding, word vectors and trees on small, planted data."""

import numpy as np
import pytest
from pyspark.ml.feature import PCA, OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from shopframe.operators import embed, encode, trees
from shopframe.plans import ml


def categories(spark, counts):
    rows = [(f"p{c}{i}", c) for c, n in counts.items() for i in range(n)]
    rows += [("pnull", None), ("pempty", "")]
    return spark.createDataFrame(rows, "asin STRING, category STRING")


def test_index_order_and_ties(spark):
    df = categories(spark, {"b": 3, "a": 3, "C": 3, "z": 5, " a": 1})
    got = {r["category"]: r["category_index"] for r in encode.category_index(df).collect()}
    # descending count, then code-point order (upper case and spaces first)
    assert got == {"z": 0, "C": 1, "a": 2, "b": 3, " a": 4}


def test_pca_matches_spark_ml(spark):
    counts = {"a": 40, "b": 25, "c": 17, "d": 9, "e": 5, "f": 3, "g": 1}
    df = categories(spark, counts)
    pca = encode.fit_category_pca(encode.category_index(df), k=4)
    assert np.isclose(pca.shares.sum(), 1.0)
    # Spark ML on materialised one-hot vectors
    kept = encode.kept_categories(df)
    idx = StringIndexer(inputCol="category", outputCol="i", handleInvalid="skip").fit(kept).transform(kept)
    hot = OneHotEncoder(inputCols=["i"], outputCols=["v"], dropLast=False).fit(idx).transform(idx)
    model = PCA(k=4, inputCol="v", outputCol="p").fit(hot)
    assert np.allclose(pca.explained, model.explainedVariance.toArray(), atol=1e-9)
    projected = model.transform(hot).select(vector_to_array("p").alias("p")).collect()
    mean = np.mean([r["p"] for r in projected], axis=0)
    assert np.isclose(np.linalg.norm(mean), np.linalg.norm(pca.mean_projection()), atol=1e-9)


def test_pca_with_fewer_categories_than_components(spark):
    pca = encode.fit_category_pca(encode.category_index(categories(spark, {"a": 2, "b": 1})), k=15)
    assert len(pca.parts) == 2
    assert np.all(pca.explained >= 0) and pca.explained.sum() <= 1 + 1e-12


@pytest.mark.parametrize("counts", [[9, 5, 5, 5, 3, 3, 1, 1, 1, 1], [4], [2, 2], [7, 7, 7, 1]])
def test_components_are_eigenvectors(spark, counts):
    index = encode.category_index(categories(spark, {f"c{i}": n for i, n in enumerate(counts)}))
    pca = encode.fit_category_pca(index, k=8)
    rows = index.select("category_index", pca.row(F.col("products"), F.col("category_index")).alias("row")).collect()
    found = np.array([r["row"] for r in sorted(rows)])
    shares = np.array(counts) / sum(counts)
    covariance = np.diag(shares) - np.outer(shares, shares)
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1][:8]
    assert np.allclose(found.T @ found, np.eye(len(values)), atol=1e-9)
    assert np.allclose(covariance @ found, found * values, atol=1e-9)
    assert np.allclose(pca.mean_projection(), found.T @ shares, atol=1e-9)


def test_many_categories(spark):
    """A table with 100,000 categories has no vector or matrix of that size."""
    rows = spark.range(250_000).select(
        F.col("id").cast("string").alias("asin"),
        F.concat(F.lit("c"), F.when(F.col("id") < 150_000, F.col("id") % 1000).otherwise(F.col("id"))).alias("category"))
    index = encode.category_index(rows)
    assert index.agg(F.count("*"), F.count_distinct("category_index"), F.max("category_index")).first() == (101_000, 101_000, 100_999)
    first = index.where("category_index in (0, 999, 1000)").orderBy("category_index").collect()
    assert [(r["category"], r["products"]) for r in first] == [("c0", 150), ("c999", 150), ("c150000", 1)]
    pca = encode.fit_category_pca(index)
    assert len(pca.parts) == 15 and np.allclose(pca.explained, 150 / 250_000 / (1 - 1000 * (150 / 250_000) ** 2), rtol=1e-3)


def test_training_tasks_follow_the_cluster(spark, monkeypatch):
    assert ml.training_tasks(spark, 1000) == 4
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 400)
    assert ml.training_tasks(spark, 10_000_000) == 100
    assert ml.training_tasks(spark, 10_000_000_000) == 400


def test_word_vectors_vocabulary_and_neighbours(spark):
    # two planted topics: words inside a topic share contexts
    rows = []
    for i in range(300):
        rows.append((f"a{i}", "red apple sweet fruit" if i % 2 else "blue sky cloud rain"))
    df = spark.createDataFrame(rows, "asin STRING, title STRING")
    tokens = embed.title_tokens(df)
    counts = embed.token_counts(tokens, min_count=100)
    vocab = {r["word"] for r in counts.where("in_vocabulary").collect()}
    model = embed.fit_word_vectors(tokens, min_count=100, partitions=1)
    vectors = {r["word"]: np.array(r["vector"]) for r in embed.vocabulary(model, spark).collect()}
    assert set(vectors) == vocab
    near = embed.nearest_words(model, ["red", "missing"], k=10)
    assert {q for q, *_ in near} == {"red"}
    assert len(near) == len(vocab) - 1
    sims = [s for *_, s in near]
    assert sims == sorted(sims, reverse=True)
    for _, _, word, sim in near:
        a, b = vectors["red"], vectors[word]
        assert np.isclose(sim, a @ b / np.linalg.norm(a) / np.linalg.norm(b), atol=1e-5)


def test_empty_vocabulary(spark):
    df = spark.createDataFrame([("a", "one two")], "asin STRING, title STRING")
    tokens = embed.title_tokens(df)
    model = embed.fit_word_vectors(tokens, min_count=100)
    assert model is None
    assert embed.vocabulary(model, spark).count() == 0
    vec = embed.title_vectors(model, tokens).first()["title_vector"]
    assert vec == [0.0] * 16


def planted(spark, n=4000, seed=3):
    rng = np.random.default_rng(seed)
    f = rng.integers(0, 10, size=(n, 3)).astype(float)
    y = np.clip(np.round(1 + f[:, 0] * 0.4 + (f[:, 1] > 5) + rng.normal(0, 0.3, n)), 1, 5)
    rows = [(i, [float(x) for x in f[i]], float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "row_id BIGINT, features ARRAY<DOUBLE>, overall DOUBLE")


def test_tree_beats_constant_and_split_is_disjoint(spark):
    data = planted(spark)
    fit, valid = trees.holdout_split(data)
    a = {r[0] for r in fit.select("row_id").collect()}
    b = {r[0] for r in valid.select("row_id").collect()}
    assert not a & b and len(a | b) == 4000
    assert abs(len(b) / 4000 - 0.25) <= 3 * (0.1875 / 4000) ** 0.5 + 0.01
    model = trees.fit_tree(fit, 5)
    pred = trees.predict(model, valid)
    err = trees.rmse(pred)
    mean = fit.agg(F.avg("overall")).first()[0]
    base = trees.rmse(valid.withColumn("prediction", F.lit(mean)))
    assert err < base
    assert pred.select("prediction").distinct().count() <= 32


def test_sweep_and_selection(spark):
    data = planted(spark, 2000)
    fit, valid = trees.holdout_split(data)
    scores = trees.depth_sweep(fit, valid, (2, 5))
    assert [d for d, _ in scores] == [2, 5] and all(s > 0 for _, s in scores)
    assert trees.select_best([(5, 0.3), (7, 0.3), (9, 0.2)]) == (9, 0.2)
    assert trees.select_best([(5, 0.3), (7, 0.3)]) == (5, 0.3)


def test_sweep_fits_one_tree_for_all_depths(spark, monkeypatch):
    fit, valid = trees.holdout_split(planted(spark, 2000))
    alone = [trees.rmse(trees.predict(trees.fit_tree(fit, depth), valid)) for depth in (1, 3, 6)]
    fitted, fit_one = [], trees._fit
    monkeypatch.setattr(trees, "_fit", lambda *given: fitted.append(1) or fit_one(*given))
    assert [score for _, score in trees.depth_sweep(fit, valid, (1, 3, 6))] == pytest.approx(alone)
    assert len(fitted) == 1


@pytest.mark.parametrize("seed", [102, 7])
def test_split_is_layout_independent(spark, seed):
    data = planted(spark, 500)
    a = trees.holdout_split(data.repartition(7), seed=seed)[1].select("row_id").collect()
    b = trees.holdout_split(data.coalesce(1), seed=seed)[1].select("row_id").collect()
    assert sorted(a) == sorted(b)


def test_vector_mean_of_one_hot_is_shares(spark, small_dir):
    from shopframe.operators.profile import vector_mean
    from shopframe.plans import ml

    one_hot = ml.category_one_hot(spark, small_dir)
    mean = vector_mean(one_hot, "one_hot").first()["mean"]
    shares = [r["share"] for r in ml.category_shares(spark, small_dir).orderBy("category_index").collect()]
    assert np.allclose(mean, shares)


def lineitem_examples(spark, data_dir):
    """Planted-signal regression rows from lineitem: four coarse features and
    a 1..5 label derived from them."""
    li = spark.read.parquet(f"{data_dir}/lineitem.parquet")
    f0 = F.ceil(F.col("l_quantity") / 2).cast("double")
    f1 = F.round(F.col("l_discount") * 100).cast("double")
    f2 = F.round(F.col("l_tax") * 100).cast("double")
    f3 = F.col("l_linenumber").cast("double")
    label = F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.ceil(
        (2 * f0 + 2 * f1 - f2 + F.pmod(F.col("l_suppkey"), F.lit(10))) / 14).cast("double")))
    return li.select("l_orderkey", F.array(f0, f1, f2, f3).alias("features"), label.alias("overall"))


def test_trees_on_planted_lineitem_signal(spark):
    import os

    from conftest import data_root

    rows = lineitem_examples(spark, os.path.join(data_root(), "sf0.01"))
    test = rows.where(F.pmod("l_orderkey", F.lit(5)) == 0)
    train = rows.where(F.pmod("l_orderkey", F.lit(5)) != 0)
    assert (test.count(), train.count()) == (12066, 47934)
    assert trees.rmse(trees.predict(trees.fit_tree(train, 5), test)) == pytest.approx(0.412737, abs=1e-6)
    valid = train.where(F.pmod("l_orderkey", F.lit(4)) == 0)
    fit = train.where(F.pmod("l_orderkey", F.lit(4)) != 0)
    scores = dict(trees.depth_sweep(fit, valid, (5, 7, 9, 12)))
    assert scores[5] == pytest.approx(0.413772, abs=1e-6)
    assert scores[7] == pytest.approx(0.371394, abs=1e-6)
    assert scores[9] == pytest.approx(0.352544, abs=1e-6)
    assert scores[12] == pytest.approx(0.377170, abs=1e-3)
    depth, _ = trees.select_best(list(scores.items()))
    assert depth == 9
    refit = trees.rmse(trees.predict(trees.fit_tree(train, depth), test))
    assert refit == pytest.approx(0.349140, abs=1e-6)


def test_empty_training_table_raises_clearly(spark):
    empty = planted(spark, 10).where(F.lit(False))
    with pytest.raises(trees.NoTrainingRows):
        trees.fit_tree(empty, 3)
    assert trees.rmse(empty.withColumn("prediction", F.lit(1.0))) is None
    assert trees.select_best([(5, None), (7, 0.4)]) == (7, 0.4)
