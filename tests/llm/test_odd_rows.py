"""Every operator on nulls, empty texts, repeated rows, clashing column names
and empty tables."""

import os

import pytest
from pyspark.sql import functions as F

from shopframe.llm import (bpe, likelihood, minhash, neighbours, packing, quality, resampling, secrets, token_counts,
                           toxicity)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PROSE = " ".join(f"the word{i} of page{i} and" for i in range(40))
# made-up rows
ROWS = [(1, PROSE), (2, None), (3, ""), (4, " \n\t "), (None, PROSE + " more"), (5, "one"), (5, "one"), (6, PROSE)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(doc_id, text, None if doc_id == 3 else "s", *[7] * 8) for doc_id, text in ROWS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, score int, kept int, id int, row int, "
              "n_words int, bands int, words int, found int")


def by_id(result, *columns):
    return sorted((tuple(row) for row in result.select(*columns).collect()), key=repr)


def operators(spark):
    labels = spark.createDataFrame([(1, 1, 0), (5, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    return {
        "tokens": lambda d: token_counts.count_tokens(d, TOKENIZER),
        "encoding": lambda d: bpe.round_trip_digests(d, TOKENIZER),
        "toxicity": lambda d: toxicity.score_texts(d, toxicity.fit(d, labels)),
        "copies": lambda d: minhash.near_duplicates(d),
        "likelihood": lambda d: likelihood.score_documents(d, F.lit(True)),
        "quality": lambda d: quality.judge(d),
        "secrets": lambda d: secrets.find_secrets(d),
        "selection": lambda d: resampling.resample(d, labels.where("quality = 1"), 0.5),
    }


NAMES = ["tokens", "encoding", "toxicity", "copies", "likelihood", "quality", "secrets", "selection"]


@pytest.mark.parametrize("name", NAMES)
def test_one_row_per_document(spark, docs, name):
    run = operators(spark)[name]
    assert run(docs).count() == len(ROWS)
    assert run(docs.where("false")).count() == 0


def test_defined_results(docs):
    tokens = dict(by_id(token_counts.count_tokens(docs, TOKENIZER).where("doc_id in (2, 3, 4, 5)").distinct(),
                        "doc_id", "n_tokens"))
    assert tokens == {2: 0, 3: 0, 4: 0, 5: 1}
    groups = by_id(minhash.near_duplicates(docs), "doc_id", "component_id", "kept")
    assert groups == sorted([(1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (5, 5, True), (5, 5, True),
                             (6, 1, False), (None, None, True)], key=repr)
    assert by_id(quality.keep_good(docs), "doc_id") == [(1,), (6,), (None,)]
    assert quality.keep_good(docs).columns == docs.columns
    assert minhash.drop_copies(docs).columns == docs.columns


def test_packing_places_every_token(docs):
    packed = packing.pack(docs, TOKENIZER, capacity=64).toPandas()
    counted = token_counts.count_tokens(docs, TOKENIZER).toPandas()
    assert packed["n_tokens"].sum() == counted["n_tokens"].sum()
    assert packed.groupby("sequence_id")["n_tokens"].sum().max() <= 64
    assert packing.pack(docs.where("false"), TOKENIZER).count() == 0


def test_vectors_that_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.9, 0.1]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]),
            (5, [1.0, None]), (6, [0.9, 0.1]), (None, [1.0, 1.0]), (7, [1.0]), (1, [0.9, 0.1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("query", F.lit(1))
    found = neighbours.nearest(vectors, F.col("vec_id") % 2 == 0)
    assert by_id(found, "query_id", "rank", "vec_id") == [(0, 1, 1), (0, 2, 6), (6, 1, 0), (6, 2, 1)]
    assert neighbours.nearest(vectors.where("false"), F.lit(True)).count() == 0
