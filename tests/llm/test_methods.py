"""Operators against brute force, the tokenizer library and held-out rows."""

import collections
import math
import os
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopframe.llm import likelihood, minhash, neighbours, packing, quality, resampling, secrets, toxicity
from shopframe.llm.bpe import Encoder, _decoder
from shopframe.llm.components import components
from shopframe.llm.mixing import (GAP, OFFSETS, SIZES, SLOTS, Code, Learner, Mixer, Passage, combined, count_bits, passages,
                                  states)
from shopframe.llm.pretokens import read_tokenizer
from shopframe.llm.token_counts import Lengths
from shopframe.llm.words import range_hasher, word_hashes

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_text(rng, words=200):
    return " ".join(rng.choice(["ka", "lo", "mi", "ter", "un", "sol", "ve"]) * rng.randint(1, 2)
                    + rng.choice(["n", "st", "a", "el", "or"]) for _ in range(words))


def test_tokens_equal_the_library():
    from tokenizers import Tokenizer

    source = read_tokenizer(TOKENIZER)
    library, encoder, lengths = Tokenizer.from_str(source), Encoder(source), Lengths(source)
    decoder = _decoder(encoder.splitter)
    rng = random.Random(3)
    alphabet = "abcdeilnorst ABÉéßöñİΣσς'’.,-0189½² \n\t\x1c\x85\xa0日本😀é‍"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["a<|endoftext|> b<|startoftext|>", "it's we'll", "ha" * 500, "=" * 300, made_up_text(rng, 3000)]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        ids = encoder.encode(text)
        assert ids.tolist() == want, text
        assert lengths.of(text) == len(want)
        assert decoder.decode(ids).decode() == library.decode(want, skip_special_tokens=False)


def test_word_hashes_know_words():
    one, two, three = word_hashes("AbÉ  c\x0babÉ")
    assert one == three != two
    long = "x" * 10 + " " + "word " * 300_000
    assert len(word_hashes(long)) == 300_001 and len(set(word_hashes(long).tolist())) == 2


def test_copies_equal_brute_force(spark):
    rng = random.Random(5)
    texts = {}
    for group in range(12):
        words = made_up_text(rng, 150).split()
        for _ in range(rng.randint(1, 14)):
            copy = list(words)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts[len(texts)] = " ".join(copy)
    sets = {key: set(minhash.shingle_set(text, 3).tolist()) for key, text in texts.items()}
    lowest = {key: key for key in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and lowest[a] < lowest[b]:
                    lowest[b], changed = lowest[a], True
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = minhash.near_duplicates(docs, width=3, percent=85).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == lowest
    assert all(row["n_shingles"] == len(sets[row["doc_id"]]) for row in found)


def test_blocks_of_a_bucket_give_the_same_groups(spark, monkeypatch):
    rng = random.Random(6)
    words = made_up_text(rng, 100).split()
    rows = [(i, " ".join(words[:50] + [f"new{i}"] + words[50:])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 8)
    found = minhash.near_duplicates(docs, width=3, percent=85)
    assert [tuple(row) for row in found.select("component_id").distinct().collect()] == [(0,)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    found = {row["node"]: row["component"] for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 500 for i in range(501, 560)}}


def test_quality_measures_equal_a_plain_count(spark):
    rng = random.Random(2)
    texts = ["\n".join(" ".join(rng.choices("a b c d# e|f".split(), k=rng.randint(0, 7))) for _ in range(rng.randint(0, 9)))
             for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality.judge(docs).collect():
        text = texts[row["row"]["doc_id"]]
        words = text.split()
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_secrets_are_found_and_masked(spark):
    # made-up credentials
    rng = random.Random(4)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(60)]
    texts = [f"open the door with {key} and then close it behind you again please" for key in keys]
    texts += ["password = 'hunter2hunter2'", "AKIA" + "Q7" * 8, "beef" * 5, "token=short", "an unextraordinarily long word"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: [tuple(s) for s in row["secrets"]] for row in secrets.find_secrets(docs).collect()}
    assert [found[i] for i in (60, 61, 62, 63, 64)] == [[("assign", 0, 26)], [("access", 0, 20)], [("hex", 0, 20)], [], []]
    assert sum(found[i] == [("random", 19, 59)] for i in range(60)) >= 50
    masked = dict(secrets.mask_secrets(docs).select("doc_id", "text").collect())
    assert masked[60].startswith(secrets.MASK) and masked[64] == texts[64]


def test_a_single_random_key_is_found(spark):
    """One made-up key among ordinary texts, as long as no other string."""
    rng = random.Random(9)
    words = ("the river holds many small boats that wait for evening rain and wind while quiet people fix their nets, "
             "cook supper, judge the clouds, laugh about zebras and explain just how every journey began").replace(",", "").split()
    found = 0
    for attempt in range(10):
        texts = [" ".join(rng.choices(words, k=80)) for _ in range(50)]
        texts[7] += " donaudampfschifffahrtsgesellschaft"
        key = "".join(rng.choices(string.ascii_letters + string.digits, k=40))
        texts[30] = f"{texts[30]} {key} {texts[30]}"
        scanned = [secrets.scan(text) for text in texts]
        assert [len(spans) for spans in scanned] == [int(i in (7, 30)) for i in range(50)]
        if attempt:
            found += scanned[30][0][4] > max(scanned[30][0][5])
            continue
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        spans = {row["doc_id"]: [tuple(s) for s in row["secrets"]] for row in secrets.find_secrets(docs).collect()}
        start = texts[30].index(key)
        assert spans.pop(30) == [("random", start, start + 40)]
        assert not any(spans.values())
        masked = dict(secrets.mask_secrets(docs).select("doc_id", "text").collect())
        assert key not in masked[30] and masked[7] == texts[7]
    assert found >= 8


def test_pattern_spans_equal_a_plain_search():
    # made-up labels, keys and near misses
    rng = random.Random(10)
    parts = ["password", "API_key", "token", "=", ":", '"', " ", "AKIA", "Q7Q7Q7Q7Q7", "deadbeef", "0123", "xyz", "/+", "\n", "é"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        want = [(m.start(), 0, m.end()) for m in re.finditer(
            r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
            if len(m[1]) >= 12]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert secrets.base_spans(text) == sorted(want)


def test_toxicity_does_not_grow_with_length(spark):
    # made-up words stand for toxic ones
    rng = random.Random(11)
    plain = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    texts = [" ".join(rng.choices(plain, k=60)) + (" grobnik vilestar" if i % 3 == 0 else "") for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    harmless = " ".join(rng.choices(plain, k=150_000))
    long = [(1, harmless[:1000]), (2, harmless), (3, f"{harmless} grobnik vilestar {harmless}"), (4, None)]
    rows = spark.createDataFrame(long, "doc_id long, text string")
    scores = {row["doc_id"]: row["score"] for row in toxicity.score_texts(rows, model).collect()}
    assert len(harmless) > 1_000_000
    assert scores[1] == scores[2] == scores[4] < 0.1
    assert scores[3] > 0.7
    assert {row["doc_id"] for row in toxicity.drop_toxic(rows, model).collect()} == {1, 2, 4}


def test_toxicity_on_held_out_documents(spark):
    # made-up words stand for insults
    rng = random.Random(1)
    rows = []
    for i in range(900):
        words = made_up_text(rng, 60).split()
        if i % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(60), rng.choice(["zargol", "quixbo" + rng.choice("abcdef")]))
        rows.append((i, " ".join(words), int(i % 5 == 0), 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where(~toxicity.held_out("doc_id", 3)))
    scored = toxicity.score_texts(docs, model).join(docs, "doc_id").where(toxicity.held_out("doc_id", 3)).collect()
    assert np.mean([(row["score"] >= 0.7) == row["toxic"] for row in scored]) > 0.97
    first = next(row for row in scored if row["toxic"] and row["spans"])
    assert first["text"][first["spans"][0]["start"]:first["spans"][0]["end"]].startswith(("zargol", "quixbo"))


def test_chain_equals_enumeration():
    tokens, weights, positions = 5, np.array([1.5, -0.7]), [1, 3]
    matches = toxicity.Matches(np.array([tokens]), np.array([0, 0]), np.array(positions), np.zeros((2, 5), dtype=int))
    total, marked = 0.0, np.zeros(2)
    for labels in np.ndindex(*[2] * tokens):
        value = sum((-2.0 if before == 0 else -0.5) for before, label in zip((0, *labels), labels) if label)
        value = math.exp(value + sum(w for w, p in zip(weights, positions) if labels[p]))
        total += value
        marked += value * np.array([labels[p] for p in positions])
    log_sum, marginal = toxicity.Chain(-2.0, -0.5).run(matches, weights)
    assert log_sum[0] == pytest.approx(math.log(total)) and marginal == pytest.approx(marked / total)


def test_text_model_is_a_distribution_and_prefers_known_words():
    rng = random.Random(8)
    texts = [made_up_text(rng, 200) for _ in range(20)]
    counts = np.zeros(2 * SLOTS, dtype=np.uint32)
    for passage in passages(texts):
        count_bits(counts, passage)
    learner = Learner(Mixer(states(counts[::2], counts[1::2])))
    for passage in passages(texts):
        learner.learn(passage)
    mixer = combined(learner.mixer.table, learner.sums())
    start = texts[0][:50].encode()
    nexts = [mixer.score(Passage([(0, 0, start + bytes([value]))]))[-1] for value in range(256)]
    assert (10 ** np.array(nexts)).sum() == pytest.approx(1, abs=1e-4)

    known, unknown = (sum(mixer.score(passage).sum() for passage in passages([text])) for text in (texts[0][:60], "xqzwj " * 10))
    assert unknown < known


def test_short_codes_halve_the_bits_and_keep_a_distribution(spark):
    rng = random.Random(11)
    texts = [made_up_text(rng, 200) for _ in range(20)]
    docs = spark.createDataFrame([(text, True) for text in texts], "text string, train boolean")
    code = likelihood.spelling(likelihood.vocabulary(docs))
    pairs = collections.Counter(pair for text in texts for pair in zip(f" {text} ".encode(), f"{text} \n".encode()))
    pairs[ord("\n"), ord(" ")] = len(texts)
    counted = np.zeros((256, 256))
    counted[tuple(np.array(list(pairs)).T)] = list(pairs.values())
    assert code.turns.tolist() == Code.short(counted).turns.tolist()

    counts = np.zeros(2 * SLOTS, dtype=np.uint32)
    for passage in passages(texts, code):
        assert len(passage.bits) < 4 * len(passage.texts)
        count_bits(counts, passage)
    mixer = Mixer(states(counts[::2], counts[1::2]))
    start = texts[0][:50].encode()
    nexts = [mixer.score(Passage([(0, 0, start + bytes([value]))], code))[-1] for value in range(256)]
    assert (10 ** np.array(nexts)).sum() == pytest.approx(1, abs=1e-4)


def test_text_contexts_equal_a_plain_search():
    rng = random.Random(12)
    text = b"a  bc " + made_up_text(rng, 40).encode() + b" \n"
    passage, data = Passage([(0, 0, text), (1, 3, text)]), GAP + text
    wanted = []
    for at in range(len(GAP), len(data)):
        word = data.rfind(b" ", 0, at) + 1
        before = data.rfind(b" ", 0, word - 1) + 1
        hashes = [range_hasher(data[start:at])(np.array([0]), np.array([at - start]))[0] for start in (word, before)]
        wanted.append([(int(key) >> 64 - size) + offset for key, size, offset in zip(hashes, SIZES[-2:], OFFSETS[-3:-1])])
    assert np.transpose(passage.slots[-2:]).tolist() == wanted + wanted[3:]
    assert passage.texts.tolist() == [0] * len(text) + [1] * (len(text) - 3)
    assert passage.places(0).tolist() == [slot + ((256 | value) >> shift)
                                          for slot, value in zip(passage.slots[0].tolist(), text + text[3:])
                                          for shift in range(8, 0, -1)]


def test_likelihood_depends_on_the_order_of_words(spark):
    rng = random.Random(10)
    pairs = [("red", "apple"), ("blue", "river"), ("old", "tower"), ("wet", "grass")]
    texts = [" ".join(" ".join(rng.choice(pairs)) for _ in range(40)) for _ in range(30)]
    texts += [texts[0], " ".join(sorted(texts[0].split()))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row for row in likelihood.score_documents(docs, F.col("doc_id") < 30).collect()}
    assert found[30]["base_score"] == pytest.approx(found[31]["base_score"])
    assert found[30]["score"] > found[31]["score"] + 10


def test_likelihood_base_equals_a_plain_count(spark, monkeypatch):
    rng = random.Random(9)
    rows = [(i, made_up_text(rng, 80)) for i in range(30)]
    monkeypatch.setattr(likelihood, "TABLE_WORDS", 20)  # most words go through the join
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = likelihood.score_documents(docs, F.col("doc_id") < 20).collect()
    counts = collections.Counter(word for i, text in rows if i < 20 for word in [*text.split(), None])
    total, kinds = sum(counts.values()), len(counts)
    for row in found:
        words = [*rows[row["doc_id"]][1].split(), None]
        want = sum(math.log10((counts[word] + 0.5) / (total + 0.5 * (kinds + 1))) for word in words)
        assert row["base_score"] == pytest.approx(want)
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(counts[word] > 0 for word in words))
        assert row["train_tokens"] == total and row["score"] < 0


def test_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)).astype("float32")
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, F.col("vec_id") % 50 == 0, count=10).toPandas()
    scores = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores[query, query] = -np.inf
        hits += len(set(rows["vec_id"]) & set(np.argsort(-scores[query])[:10].tolist()))
        assert rows.sort_values("rank")["score"].is_monotonic_decreasing
    assert hits / 600 >= 0.9


def test_packing_avoids_conflicts():
    rng = random.Random(3)
    pieces = sorted(((rng.randint(1, 100), rng.randint(0, 9), rng.randint(-1, 40)) for _ in range(800)), reverse=True)
    placed = packing.best_fit(*zip(*pieces), 100)
    held = collections.defaultdict(list)
    for (size, source, group), (number, start) in zip(pieces, placed):
        assert start == sum(other[0] for other in held[number])
        assert all(source != other[1] and (group < 0 or group != other[2]) for other in held[number])
        held[number].append((size, source, group))
    assert max(sum(piece[0] for piece in pieces) for pieces in held.values()) <= 100


def test_packing_finds_the_tightest_fit():
    """Every piece goes where a search through all sequences would put it."""
    rng = random.Random(12)
    for _ in range(200):
        pieces = sorted(((rng.randint(1, 30), rng.randint(-1, 4), rng.randint(-1, 3)) for _ in range(40)), reverse=True)
        placed = packing.best_fit(*zip(*pieces), 32)
        rooms: list[list] = []
        for (size, source, group), (chosen, start) in zip(pieces, placed):
            fits = [room for room, sources, groups in rooms if room >= size
                    and (source < 0 or source not in sources) and (group < 0 or group not in groups)]
            if not fits:
                assert (chosen, start) == (len(rooms), 0)
                rooms.append([32, set(), set()])
            assert rooms[chosen][0] == min(fits, default=32) and start == 32 - rooms[chosen][0]
            assert source < 0 or source not in rooms[chosen][1]
            assert group < 0 or group not in rooms[chosen][2]
            rooms[chosen][0] -= size
            rooms[chosen][1].add(source)
            rooms[chosen][2].add(group)


def test_packing_keeps_near_copies_apart(spark):
    rng = random.Random(12)
    rows = []
    for pair in range(60):
        words = made_up_text(rng, 60).split()
        rows.append((2 * pair, " ".join(words), f"a{pair}"))
        words[rng.randrange(5, 55)] = "changed"
        rows.append((2 * pair + 1, " ".join(words), f"b{pair}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed = packing.pack(docs, TOKENIZER).collect()
    held = collections.Counter((row["sequence_id"], row["doc_id"] // 2) for row in placed)
    assert len(placed) == 120 and max(held.values()) == 1


def test_kth_largest_and_selection(spark):
    values = spark.createDataFrame([(float(x),) for x in [5, 1, 9, 9, 3, -2, 7]], "x double")
    assert [resampling.kth_largest(values, k) for k in (1, 2, 3, 7, 8)] == [9, 9, 7, -2, None]
    rng = random.Random(7)
    rows = [(i, made_up_text(rng) if i % 2 else "#~ " * 100) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = resampling.resample(docs, docs.where("doc_id % 2 = 1 and doc_id < 50"), 0.5).where("kept").collect()
    assert {row["doc_id"] for row in kept} == set(range(1, 100, 2))


def test_every_latin_letter_within_a_word():
    """Ids, counts and decoded text equal the library's, capitals whose small
    letter lies in another block included."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    source = read_tokenizer(TOKENIZER)
    encoder, lengths = Encoder(source), Lengths(source)
    decoder = _decoder(encoder.splitter)
    for text in (f"otr{chr(c)}a {chr(c)}li" for c in range(0x250)):
        want = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == want
        assert lengths.of(text) == len(want)
        assert decoder.decode(np.array(want)).decode() == library.decode(want, skip_special_tokens=False)
