"""Jobs that learn from reviews and links, against brute force and the laws
their results must keep.  All rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopframe.operators import cooccurrence, history
from shopframe.operators.link_rank import link_scores
from shopframe.operators.title_categories import impute_categories
from shopframe.plans import discovery, rating_models
from shopframe.sources.schemas import PRODUCT, REVIEW

DAY = 86400


def review_rows(spark, rows):
    """Reviews from (reviewerID, asin, day, overall, text)."""
    at = dt.datetime(2014, 1, 1)
    return spark.createDataFrame(
        [(who, asin, None, [0, 0], text, overall, None, day * DAY, "", at + dt.timedelta(days=day))
         for who, asin, day, overall, text in rows], REVIEW)


def product_rows(spark, rows):
    """Products from (asin, price, categories)."""
    return spark.createDataFrame(
        [(asin, "a  title\tof words", price, None, None, paths, None, None, None) for asin, price, paths in rows], PRODUCT)


def rmse(pairs):
    return float(np.sqrt(np.mean([(a - b) ** 2 for a, b in pairs])))


# --- examples and models over time -------------------------------------------------

def test_prior_ratings_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(history, "TIME_RANGE", 10 * DAY)
    made = random.Random(1)
    rows = [(f"r{i}", "hot" if made.random() < 0.7 else f"p{made.randrange(4)}", made.randrange(60),
             made.choice([1.0, 3.0, 5.0, None]), str(i)) for i in range(400)]
    rows += rows[:30] + [("r0", "unknown", 3, 5.0, "")]
    products = product_rows(spark, [("hot", 1.0, None), *[(f"p{i}", None, [["c"]]) for i in range(4)]])
    found = rating_models.rating_examples(review_rows(spark, rows), products).collect()
    rated = [row for row in set(rows) if row[3] is not None and row[1] != "unknown"]
    want = []
    for who, asin, day, overall, _ in rated:
        past = [r[3] for r in rated if r[1] == asin and r[2] < day]
        want.append((who, asin, day * DAY, overall, len(past), round(sum(past) / len(past), 9) if past else None))
    got = [(r["reviewerID"], r["asin"], r["unixReviewTime"], r["overall"], r["priorRatings"],
            r["priorMeanRating"] and round(r["priorMeanRating"], 9)) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r["titleWords"] for r in found} == {3}


@pytest.mark.parametrize("days, want", [([1] * 10, 1), ([1, 2, 3, 4, 5], 4), ([3], 3), ([], None), ([1, 1, 1, 9], 9)])
def test_time_at_share(spark, days, want):
    rows = spark.createDataFrame([(day * DAY + 5,) for day in days], "t long")
    assert history.time_at_share(rows, "t", 80) == (None if want is None else want * DAY + 5)


def test_tree_finds_a_price_limit_and_ignores_newer_reviews(spark):
    made = random.Random(2)
    prices = {f"p{i}": round(made.uniform(1, 100), 2) for i in range(300)}
    middle = sorted(prices.values())[150]
    rows = [(f"r{i}", asin, i % 100, 5.0 if prices[asin] > middle else 1.0, str(i))
            for i, asin in enumerate(made.choices(list(prices), k=3000))]
    products = product_rows(spark, [(asin, price, [[f"c{i % 7}"]]) for i, (asin, price) in enumerate(prices.items())])
    examples = rating_models.rating_examples(review_rows(spark, rows), products).persist()
    train, test = rating_models.split_by_time(examples)
    result = rating_models.rating_model(train, test)
    assert result[:2] == (2400, 600)
    assert result[3] < result[4] / 2
    changed = test.withColumns({"overall": F.lit(1.0), "category": F.lit("new"), "price": F.lit(0.0)})
    assert rating_models.rating_model(train, changed)[2] == result[2]
    assert rating_models.rating_model(train, test.where("false"))[3:] == (None, None)
    assert rating_models.rating_model(train.where("false"), test)[2:] == (None, None, None)


def test_word_model_finds_the_deciding_word(spark):
    made = random.Random(3)
    rows = []
    for i in range(1500):
        words = made.choices([f"w{j}" for j in range(500)], k=made.randint(0, 30))
        good = made.random() < 0.5
        rows.append((f"r{i}", "p", i % 50, 5.0 if good else 1.0, " ".join(words + ["SUPERB"] * good)))
    rows.append(("none", "p", 1, 3.0, None))
    train, test = rating_models.split_by_time(rating_models.word_examples(review_rows(spark, rows)).persist())
    n_train, n_test, score, baseline = rating_models.word_model(train, test)
    assert n_train + n_test == 1501
    assert score < baseline / 2
    assert rating_models.word_model(train, test.where("false"))[2:] == (None, None)


# --- partners, links and tastes --------------------------------------------------------

@pytest.mark.parametrize("block", [8, 1024])
def test_partners_equal_brute_force(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(cooccurrence, "BLOCK_ITEMS", block)
    made = random.Random(4)
    items = [f"p{i:02}" for i in range(40)]
    pairs = [("everything", item) for item in items] + [(f"r{i}", made.choice(items[:made.randint(1, 40)])) for i in range(300)]
    pairs += [(f"r{made.randrange(60)}", "p00") for _ in range(80)] + pairs[:20] + [("lonely", "alone"), (None, "p01"), ("x", None)]
    found = cooccurrence.top_partners(spark.createDataFrame(pairs, "who string, what string"), "who", "what", 10, scratch + "/w")
    held = {}
    for who, what in pairs:
        if who and what:
            held.setdefault(who, set()).add(what)
    shared, sizes = Counter(), Counter(item for own in held.values() for item in own)
    for own in held.values():
        for a, b in combinations(sorted(own), 2):
            shared[a, b] += 1
            shared[b, a] += 1
    want = []
    for item in sizes:
        others = sorted((-n, sizes[b], b) for (a, b), n in shared.items() if a == item)[:10]
        want += [(item, rank, b, -n, size) for rank, (n, size, b) in enumerate(others, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_partner_work_follows_the_pairs_that_occur(spark):
    """Items that never meet cost nothing together, however many there are."""
    lists = spark.range(20_000).selectExpr("array(int(2 * id), int(2 * id + 1)) as members")
    dealt = cooccurrence.deal_pairs(lists)
    assert dealt.selectExpr("sum(size(left) * size(right))").first()[0] == 4 * 20_000
    assert dealt.select("part").distinct().count() == 1


def test_link_scores_equal_the_dense_solution(spark, scratch):
    made = random.Random(5)
    size = 40
    links = {i: [made.randrange(size) for _ in range(made.randint(0, 5))] for i in range(size)}
    links[1], links[2], links[3] = [1, 1, 0], [], [0, 0, 0, 4]
    nodes = spark.createDataFrame([(str(i), [*map(str, to), "unknown"] if to or i % 2 else None) for i, to in links.items()],
                                  "asin string, refs array<string>")
    step = np.full((size, size), 1 / size)
    for i, to in links.items():
        if to:
            step[:, i] = np.bincount(to, minlength=size) / len(to)
    want = np.linalg.solve(np.eye(size) - 0.85 * step, np.full(size, 0.15 / size))
    found = {int(r["asin"]): r["score"] for r in link_scores(nodes, "asin", "refs", scratch + "/w").collect()}
    assert len(found) == size
    assert all(abs(found[i] - want[i]) <= 0.005 * want[i] for i in range(size))
    assert link_scores(nodes.where("false"), "asin", "refs", scratch + "/none").count() == 0


# --- categories ----------------------------------------------------------------------------

def test_categories_follow_their_words(spark):
    made = random.Random(8)
    rows = []
    for i in range(1500):
        kind = made.choice([0, 0, 0, 1, 2])
        words = made.choices([f"w{j}" for j in range(60)], k=made.randint(0, 8)) + [f"Sign{kind}"]
        made.shuffle(words)
        rows.append((f"p{i}", " ".join(words), f"C{kind}" if made.random() < 0.8 else made.choice([None, ""]), f"C{kind}"))
    rows += [("x1", "Sign1 W3", None, None), ("x2", "sign1 w3", "", None), ("x3", "never seen", None, None), ("x4", " ", None, None)]
    table = spark.createDataFrame([row[:3] for row in rows], "asin string, title string, category string")
    found = {r["asin"]: r for r in impute_categories(table).collect()}
    assert len(found) == len(rows)
    opened = [row for row in rows if not row[2]]
    assert {asin for asin, r in found.items() if r["imputed"]} == {row[0] for row in opened}
    assert all(found[asin]["category"] == category for asin, _, category, _ in rows if category)
    right = [found[asin]["category"] == true for asin, _, _, true in opened if true]
    assert np.mean(right) >= 0.8
    assert found["x1"]["category"] == found["x2"]["category"] == "C1"
    assert found["x3"]["category"] == found["x4"]["category"] == "C0"
    empty = impute_categories(table.withColumn("category", F.lit(None).cast("string"))).collect()
    assert {r["category"] for r in empty} == {None}


def test_category_tree(spark):
    products = product_rows(spark, [
        ("a", 10.0, [["Top", "Left"], ["Top", "Right", "", "Lost"], ["Top"]]), ("b", None, [["Top", "Left", None]]),
        ("c", 4.0, [[""], [None], []]), ("d", 2.0, None), ("e", 1.0, [["top"]])])
    reviews = review_rows(spark, [("r", "a", 1, 5.0, ""), ("r", "a", 1, 5.0, ""), ("r", "b", 1, 2.0, ""), ("r", "b", 1, None, "")])
    found = {tuple(r["path"]): tuple(r)[1:] for r in discovery.category_tree(reviews, products).collect()}
    assert found == {("Top",): (2, 10.0, 3, 4.0), ("Top", "Left"): (2, 10.0, 3, 4.0), ("Top", "Right"): (1, 10.0, 2, 5.0),
                     ("top",): (1, 1.0, 0, None)}
