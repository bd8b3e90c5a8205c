"""Find and mask secrets in text.

Three patterns find labelled credentials, access keys and long hexadecimal
strings.  Other unbroken strings are put through a battery of randomness tests
against the encoding that their characters suggest: uniform use of the
alphabet (chi-squared), runs above and below its middle, and correlation of
neighbouring characters.  Ordinary long words are told from random strings by
comparison: each string has decoys of the same length, made of the text that
follows it, and only scores that decoys hardly ever reach count as secrets.  That
is decided apart for each range of lengths and each encoding, as short strings
over a small alphabet look random more easily.  There are enough decoys per
string for a single random one to stand out, however rare its kind.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.llm.durable import keep

ASSIGN = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "random")
MASK = "[secret]"
SCORES = 100
#: Decoys per string.  A lone string that beats all of its own has a chance of
#: one in ``DECOYS + 1`` to be ordinary text.
DECOYS = 24
#: Scores that ordinary words are granted beforehand among strings of letters of
#: one case: short words reach any score, which a few texts may not show.
GRANTED = range(0, SCORES, 5)
#: Lengths of the ordinary strings that every text is sampled for besides; beyond
#: them, letters of running text never look random.
ORDINARY = (20, 20, 44, 44)

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings from the smallest alphabet to the largest.
ALPHABETS = [_DIGITS, _DIGITS + "abcdef", _DIGITS + "ABCDEF", _LOWER, _UPPER, _UPPER + "234567",
             _DIGITS + _LOWER, _DIGITS + _UPPER, _UPPER + _LOWER, _UPPER + _LOWER + _DIGITS,
             _UPPER + _LOWER + _DIGITS + "+/_-"]


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(string: str, alphabet: str) -> float:
    """Combined p-value of the battery: near zero for text, uniform on (0, 1)
    for random strings over ``alphabet``."""
    codes = [place for place in map(alphabet.find, string) if place >= 0]
    n, size = len(codes), len(alphabet)
    if n < 2 or len(set(codes)) == 1:
        return 0.0
    squares = sum(codes.count(code) ** 2 for code in set(codes))
    chi, free = squares * size / n - n, size - 1
    # normal approximation of the chi-squared tail (cube root)
    z = ((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free)) if chi > 0 else -9.0
    p_uniform = math.erfc(z / math.sqrt(2)) / 2

    high = [2 * code >= size for code in codes]
    ups = sum(high)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    mean = 2 * ups * (n - ups) / n + 1
    spread = (mean - 1) * (mean - 2) / (n - 1)
    p_runs = _two_sided((runs - mean) / math.sqrt(spread)) if spread > 0 else 0.0

    centre = sum(codes) / n
    total = sum((code - centre) ** 2 for code in codes)
    serial = sum((a - centre) * (b - centre) for a, b in zip(codes, codes[1:])) / total
    p_serial = _two_sided((serial + 1 / n) * math.sqrt(n))

    half = -math.log(max(p_uniform, 1e-300)) - math.log(max(p_runs, 1e-300)) - math.log(max(p_serial, 1e-300))
    return math.exp(-half) * (1 + half + half * half / 2)


def _decoys(text: str, end: int, length: int, count: int) -> list[str]:
    """Ordinary strings of the given length: letters of the running text after
    ``end``, and from the start again if there are too few."""
    wanted = count * length
    letters = ""
    for window in (text[end:end + 4 * wanted + 40], text[:4 * wanted + 40]):
        letters += "".join([word for word in window.split() if word.isalpha() and len(word) < 16])
        if len(letters) >= wanted:
            break
    if not letters:
        return [""] * count
    # decoys overlap where the text is too short for all of them
    letters = letters[:wanted] * (length // len(letters) + 1)
    room = len(letters) - length
    return [letters[place * room // max(count - 1, 1):][:length] for place in range(count)]


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the pattern matches, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _group(length: int, alphabet: str) -> int:
    """Number of the strings that a score is compared with: those of about the
    same length over the same alphabet."""
    return length.bit_length() * len(ALPHABETS) + ALPHABETS.index(alphabet)


def _score(string: str, alphabet: str) -> int:
    return int(randomness(string, alphabet) * (SCORES - 1))


def scan(text: str | None, decoys: int = DECOYS) -> list[tuple]:
    """All spans of a text: (kind, start, end, group, score, scores of its
    decoys); the last three are null for the spans of the base patterns."""
    if not text:
        return []
    base = base_spans(text)
    spans = [(KINDS[kind], start, end, None, None, None) for start, kind, end in base]
    for match in UNBROKEN.finditer(text):
        start, end = match.span()
        if any(s < end and start < e for s, _, e in base):
            continue
        string = match.group()
        alphabet = next((a for a in ALPHABETS if set(string) <= set(a)), ALPHABETS[-1])
        others = [_score(decoy, alphabet) for decoy in _decoys(text, end, len(string), decoys)]
        spans.append((KINDS[3], start, end, _group(end - start, alphabet), _score(string, alphabet), others))
    return spans


def ordinary(text: str | None) -> list[tuple[int, int]]:
    """Group and score of ordinary strings of small letters from a text."""
    if not text:
        return []
    made = [(length, _decoys(text, place * len(text) // len(ORDINARY), length, 1)[0].lower())
            for place, length in enumerate(ORDINARY)]
    return [(_group(length, _LOWER), _score(string, _LOWER)) for length, string in made if string]


SCANNED = ("spans array<struct<kind string, start int, end int, group int, score int, decoys array<int>>>, "
           "ordinary array<struct<group int, score int>>")


def _scan_texts(texts: pd.Series) -> pd.DataFrame:
    def structs(rows, *names):
        return [dict(zip(names, row)) for row in rows]

    return pd.DataFrame({
        "spans": pd.Series([structs(scan(text), "kind", "start", "end", "group", "score", "decoys") for text in texts],
                           dtype=object),
        "ordinary": pd.Series([structs(ordinary(text), "group", "score") for text in texts], dtype=object)})


def _scan(text: Column) -> Column:
    return F.pandas_udf(_scan_texts, SCANNED)(text)


def score_limits(scanned: DataFrame, false_share: float) -> dict[int, int]:
    """Smallest accepted score per group.

    ``scanned`` holds the ``spans`` and ``ordinary`` strings of each document.  A
    score is accepted if the share of decoys that reach it lets expect at most
    ``false_share`` of the strings that do to be ordinary.  Only counts per group
    and score leave the executors.
    """
    strings = F.filter("spans", lambda s: s.score.isNotNull())

    def entry(group: Column, score: Column, own: int) -> Column:
        return F.struct(group.alias("group"), score.alias("score"), F.lit(own).alias("own"))

    found = (scanned.select(F.explode(F.concat(
                 F.transform(strings, lambda s: entry(s.group, s.score, 1)),
                 F.flatten(F.transform(strings, lambda s: F.transform(s.decoys, lambda d: entry(s.group, d, 0)))),
                 F.transform("ordinary", lambda s: entry(s.group, s.score, 0)))).alias("s"))
             .groupBy("s.group", "s.score").agg(F.sum("s.own").alias("own"), F.sum(1 - F.col("s.own")).alias("decoys")))
    counts: dict[int, dict[int, tuple[int, int]]] = {}
    for row in found.collect():
        counts.setdefault(row["group"], {})[row["score"]] = (row["own"], row["decoys"])
    limits = {}
    for group, by_score in counts.items():
        if ALPHABETS[group % len(ALPHABETS)] in (_LOWER, _UPPER):
            for score in GRANTED:
                own, decoys = by_score.get(score, (0, 0))
                by_score[score] = own, decoys + 1
        all_own, all_decoys = map(sum, zip(*by_score.values()))
        own = decoys = 0
        for score in range(SCORES - 1, 0, -1):
            more = by_score.get(score, (0, 0))
            own, decoys = own + more[0], decoys + more[1]
            if own and all_own * (decoys + 1) / (all_decoys + 1) <= false_share * own:
                limits[group] = score
    return limits


def _accepted(spans: Column, limits: dict[int, int]) -> Column:
    """Spans of the base patterns, and random strings at or over their limit."""
    def holds(span):
        passed = F.lit(False)
        for group, score in limits.items():
            passed = passed | ((span.group == group) & (span.score >= score))
        return span.score.isNull() | passed

    return F.filter(spans, holds)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 false_share: float = 0.05) -> DataFrame:
    """One row per document: the id and ``secrets``, an array of (``kind``,
    ``start``, ``end``) in code points, end exclusive, ordered by start.

    Null and empty texts have an empty array.  Rows may repeat or lack an id;
    each gives its own row.  Other columns are not read.
    """
    scanned = keep(docs.select(docs[id_col], _scan(docs[text_col]).alias("found")).select(id_col, "found.*"))
    limits = score_limits(scanned, false_share)
    order = F.transform(_accepted(F.col("spans"), limits), lambda s: F.struct(
        s.start.alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s.kind).alias("rank"),
        s.kind.alias("kind"), s.end.alias("end")))
    return scanned.select(id_col, F.transform(F.array_sort(order), lambda s: F.struct(
        s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias("secrets"))


def _masker(limits: dict[int, int]):
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        def masked(text):
            spans = sorted((start, end) for _, start, end, group, score, _ in scan(text, 0)
                           if score is None or score >= limits.get(group, SCORES))
            parts, at = [], 0
            for start, end in spans:
                if start >= at:
                    parts += [text[at:start], MASK]
                at = max(at, end)
            return "".join([*parts, text[at:]]) if spans else text

        return texts.map(masked)

    return mask


def mask_secrets(docs: DataFrame, text_col: str = "text", false_share: float = 0.05) -> DataFrame:
    """``docs`` with every secret in its text replaced by ``MASK``.

    Keeps all rows and columns; texts without secrets, null ones included,
    stay as they are.
    """
    limits = score_limits(docs.select(_scan(docs[text_col]).alias("found")).select("found.*"), false_share)
    return docs.withColumn(text_col, _masker(limits)(docs[text_col]))
