"""Ranked search, periodic runs and byte-level encoding against brute force
and the tokenizer library.  All texts are made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from shopframe.llm import byte_bpe, ranking, repeats

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# --- ranked search -------------------------------------------------------------

def brute_ranking(docs, queries, size):
    def terms(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    lengths = [sum(c.values()) for _, c in held]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    df = Counter(t for _, c in held for t in c)
    out = []
    for query, text in queries:
        scored = []
        for (doc_id, counts), length in zip(held, lengths):
            m = 25 + 75 * length * n // max(total, 1)
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t, times in Counter(terms(text)).items() if counts[t])
            if score > 0:
                scored.append((-score, doc_id))
        out += [(query, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:size], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 500_000])
def test_ranking_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ranking, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(ranking, "PASS_TERMS", 60 if block == 7 else 500_000)
    words = [f"W{i}" for i in range(30)] + ["über", "x1", "the"]
    made = random.Random(3)
    docs = [(i, "-".join(made.choices(words, [1 / (j + 1) for j in range(33)], k=made.randint(0, 40)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, docs[0][1]), (303, docs[0][1]), (304, "the " * 20_000)]
    queries = [(i, " ".join(made.choices(words, k=made.randint(1, 12)))) for i in range(12)] + [(12, None), (13, "absent")]
    found = ranking.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                           spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_ranking(docs, queries, 10)


def test_search_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 9), (None, "a b", 9), (1, "a", 9), (2, None, 9), (3, "c", 9)],
                                 "doc_id long, text string, score int")
    queries = spark.createDataFrame([(1, "a", 9), (1, "a", 8), (None, "b c", 9)], "item_id long, text string, rank int")
    found = ranking.search(docs, queries).collect()
    assert {(r["item_id"], r["rank"], r["doc_id"]) for r in found if r["item_id"]} == {(1, 1, 1), (1, 2, 1)}
    assert {r["doc_id"] for r in found if r["item_id"] is None} == {1, 3}
    assert ranking.search(docs.where("false"), queries).count() == 0
    assert ranking.search(docs, queries.where("false")).count() == 0


# --- periodic runs ---------------------------------------------------------------

def brute_runs(words, least=6):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            length = place - start + period
            if length >= max(least, 4 * period):
                found.setdefault((start, length), period)
            place += place == start or place + period < len(words)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force():
    made = random.Random(5)
    seen = 0
    for _ in range(400):
        kinds, words = made.choice([1, 2, 3, 50]), []
        for _ in range(made.randint(0, 5)):
            period = made.randint(1, made.choice([3, 12, 40, 70]))
            words += ([made.randrange(kinds) for _ in range(period)] * 12)[:made.randint(1, 7 * period)]
            words += [made.randrange(kinds) for _ in range(made.randint(0, 4))]
        runs = repeats.runs_of(np.array(words, dtype=np.int64))
        assert runs == brute_runs(words)
        seen += len(runs)
    assert seen > 200


def test_runs_and_collapsed_texts(spark):
    long_line = " ".join(f"w{i}" for i in range(3000))
    docs = spark.createDataFrame(
        [(1, "x a b  a b\na b a b a y", "k"), (2, None, "k"), (3, " \t", "k"), (None, "a b a b", "k"),
         (4, f"start {' '.join([long_line] * 5)} end", "k"), (5, "b a b a b", "k"), (6, "b a b a b", "k")],
        "doc_id long, text string, runs string").coalesce(1)
    found = {r["doc_id"]: r for r in repeats.find_runs(docs).collect()}
    assert [tuple(run) for run in found[1]["runs"]] == [(1, 9, 2)]
    assert found[1]["collapsed"] == "x a b y"
    assert [tuple(run) for run in found[4]["runs"]] == [(1, 15000, 3000)]
    assert found[4]["collapsed"] == f"start {long_line} end"
    # a repetition that only two texts side by side would make is none
    assert all(not found[i]["runs"] for i in (2, 3, 5, 6, None))
    assert (found[2]["collapsed"], found[3]["collapsed"], found[None]["collapsed"]) == ("", "", "a b a b")
    assert repeats.find_runs(docs.where("false")).count() == 0


# --- byte-level encoding -----------------------------------------------------------

@pytest.fixture(scope="module")
def library():
    import tiktoken

    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})


def test_byte_ids_equal_the_library(library):
    encoder, decoder = (kind(byte_bpe.read_ranks(RANKS)) for kind in (byte_bpe.Encoder, byte_bpe.Decoder))
    made = random.Random(7)
    pools = ["ab", "etaoin shrdlu", "0123 ", "\n \t ", "äöñ çø", "漢字かな ", "'s't're ", "!?.,-= ", "֋꟎ab "]
    texts = ["".join(made.choice(made.choice(pools)) for _ in range(made.randint(0, 60))) for _ in range(3000)]
    texts += ["".join(made.choices("etaoinshrdlu", k=30_000)), "a" * 30_000, "<|endoftext|>"]
    texts += [f"a{chr(c)}b {chr(c)}1" for c in range(0x3000)]
    for text in texts:
        ids = encoder.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert decoder.decode(ids) == text.encode()


def test_byte_round_trip_in_spark(spark, library):
    texts = ["two words", None, "", "two words", "x" * 300_000]
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, made int")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, RANKS), RANKS)
    for row in decoded.collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    digests = {r["doc_id"]: r["n_tokens"] for r in byte_bpe.round_trip_digests(docs, RANKS).collect()}
    assert digests == {i: len(library.encode_ordinary(text or "")) for i, text in enumerate(texts)}
    assert byte_bpe.round_trip_digests(docs.where("false"), RANKS).count() == 0
