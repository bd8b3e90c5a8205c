"""Toxic spans and document scores from a linear-chain random field.

Labels say which documents are toxic, not which words.  Word features (the
word, its beginnings and its end) that are significantly more frequent in
toxic documents form a lexicon, and the words of toxic documents that carry
one are the labelled tokens.  A two-state conditional random field learns from
them.  Its forward-backward marginals tag spans, and the chance that any of a
text's tagged tokens is toxic, calibrated on the labelled documents, is its
score.  Plain words add nothing to it, however many there are, so a long
harmless text scores like a short one.

Words without a lexicon feature all have the same potentials, so the chain
crosses a stretch of them in one step, by a closed-form matrix power.  The
result is that of the full chain at a cost that follows the lexicon's matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.llm.durable import keep, to_driver
from shopframe.llm.words import NOT_LETTER, copy_key, range_hasher, slices, word_bounds

#: Labelled documents of each class that the model is fitted on, at most.
FIT_DOCUMENTS = 10_000
#: Longest text in characters among them.
FIT_CHARACTERS = 200_000
LEXICON_SIZE = 20_000
PREFIXES = (4, 5, 6)
SUFFIX = 5


def token_features(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and feature hashes (one row per token) of letter runs.

    Features that a short token lacks repeat its whole-word hash.
    """
    starts, ends = word_bounds(data, NOT_LETTER)
    hashed = range_hasher(data)
    whole = hashed(starts, ends)
    columns = [whole]
    for kind, size in enumerate(PREFIXES, 1):
        part = hashed(starts, np.minimum(starts + size, ends)) + np.uint64(kind)
        columns.append(np.where(ends - starts > size, part, whole))
    part = hashed(np.maximum(ends - SUFFIX, starts), ends) + np.uint64(len(PREFIXES) + 1)
    columns.append(np.where(ends - starts > SUFFIX, part, whole))
    return starts, ends, np.stack(columns, axis=1)


def _copy_keys(texts: pd.Series) -> pd.Series:
    return pd.Series([copy_key(text) for text in texts], dtype="int64")


def _distinct_features(texts: pd.Series) -> pd.Series:
    return pd.Series([np.unique(token_features(text.encode())[2]).view(np.int64) for text in texts], dtype=object)


@dataclass
class Matches:
    """Tokens with lexicon features in a batch of texts, document by document."""

    tokens: np.ndarray            # number of tokens per document
    document: np.ndarray          # of each match
    position: np.ndarray          # token number within the document
    features: np.ndarray          # lexicon places, one row per match; -1: none
    start: np.ndarray = field(default=None)
    end: np.ndarray = field(default=None)


class Lexicon:
    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)
        self._maybe = np.zeros(1 << 20, dtype=bool)
        self._maybe[self._short(self.hashes)] = True

    @staticmethod
    def _short(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(44)).astype(np.int64)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Lexicon place of each hash, -1 for those it lacks."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def match(self, texts: list[str | None]) -> Matches:
        tokens = np.zeros(len(texts), dtype=np.int64)
        parts = []
        for number, text in enumerate(texts):
            before = 0
            for data in slices((text or "").encode()):
                starts, ends, features = token_features(data)
                if len(self.hashes):
                    rows = np.flatnonzero(self._maybe[self._short(features)].any(axis=1))
                    places = self.places(features[rows])
                    # a short token's repeated whole-word feature counts once
                    places[:, 1:][features[rows][:, 1:] == features[rows][:, :1]] = -1
                    held = (places >= 0).any(axis=1)
                    rows, places = rows[held], places[held]
                    if len(rows):
                        parts.append((np.full(len(rows), number), tokens[number] + rows, places,
                                      before + starts[rows], before + ends[rows]))
                tokens[number] += len(starts)
                before += len(data)
        if not parts:
            none = np.zeros(0, dtype=np.int64)
            return Matches(tokens, none, none, np.zeros((0, len(PREFIXES) + 2), dtype=np.int64), none, none)
        return Matches(tokens, *map(np.concatenate, zip(*parts)))


class Chain:
    """Two-state chain: state 1 is toxic.  Potentials of a plain token are 1
    from any state to 0, ``exp(enter)`` from 0 to 1 and ``exp(stay)`` from 1
    to 1; a match multiplies those to 1 by the exponential of its weight."""

    def __init__(self, enter: float, stay: float):
        a, b = np.exp(enter), np.exp(stay)
        root = np.sqrt((1 - b) ** 2 + 4 * a)
        self.top, low = (1 + b + root) / 2, (1 + b - root) / 2
        self._ratio = low / self.top
        step = np.array([[1, a], [1, b]])
        self._first = (step - low * np.eye(2)) / (self.top - low)
        self._second = np.eye(2) - self._first
        self._step = step / self.top

    def _power(self, lengths: np.ndarray) -> np.ndarray:
        return self._first + (self._ratio ** lengths)[:, None, None] * self._second

    def run(self, matches: Matches, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log partition sum per document, relative to the all-clean labelling,
        and the probability of state 1 at each match."""
        count = np.bincount(matches.document, minlength=len(matches.tokens))
        first = np.cumsum(count) - count
        order = np.argsort(-count, kind="stable")
        gap = matches.position.copy()
        gap[1:] -= np.where(matches.document[1:] == matches.document[:-1], matches.position[:-1] + 1, 0)
        toxic = np.exp(np.clip(weights, -30, 30))
        moves = self._power(gap) @ self._step
        moves[:, :, 1] *= toxic[:, None]

        forward = np.zeros((len(gap), 2))
        state = np.tile([1.0, 0.0], (len(count), 1))
        scale = np.zeros(len(count))
        active = [order[:k] for k in np.searchsorted(-count[order], -np.arange(1, count.max(initial=0) + 1), side="right")]
        for step, documents in enumerate(active):
            at = first[documents] + step
            new = np.einsum("di,dij->dj", state[documents], moves[at])
            total = new.sum(axis=1)
            state[documents] = forward[at] = new / total[:, None]
            scale[documents] += np.log(total)
        last = np.full(len(count), -1)
        last[matches.document] = matches.position
        tail = self._power(matches.tokens - 1 - last).sum(axis=2)
        log_sum = scale + np.log((state * tail).sum(axis=1)) + matches.tokens * np.log(self.top)

        backward = tail
        marginal = np.zeros(len(gap))
        for step in range(len(active) - 1, -1, -1):
            documents = active[step]
            at = first[documents] + step
            both = forward[at] * backward[documents]
            marginal[at] = both[:, 1] / both.sum(axis=1)
            moved = np.einsum("dij,dj->di", moves[at], backward[documents])
            backward[documents] = moved / moved.sum(axis=1)[:, None]
        return log_sum, marginal


def _log_odds(matches: Matches, marginal: np.ndarray) -> np.ndarray:
    """Log-odds that any match of each document is toxic, from the matches'
    own probabilities; chances below one in a thousand count as that."""
    clean = np.bincount(matches.document, -np.log1p(-np.minimum(marginal, 1 - 1e-12)), minlength=len(matches.tokens))
    return np.log(np.expm1(np.clip(clean, 1e-3, 30)))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -60, 60)))


@dataclass
class Model:
    """A fitted field with the calibration of its document scores."""

    hashes: np.ndarray
    weights: np.ndarray
    enter: float = -8.0
    stay: float = -4.0
    slope: float = 0.0
    offset: float = 0.0

    def lexicon(self) -> Lexicon:
        return Lexicon(self.hashes)

    def match_weights(self, features: np.ndarray) -> np.ndarray:
        return np.where(features >= 0, self.weights[features] if len(self.weights) else 0.0, 0.0).sum(axis=1)

    def score(self, matches: Matches) -> tuple[np.ndarray, np.ndarray]:
        """Score of each document and toxic probability of each match."""
        _, marginal = Chain(self.enter, self.stay).run(matches, self.match_weights(matches.features))
        return _sigmoid(self.slope * _log_odds(matches, marginal) + self.offset), marginal

    def fit(self, matches: Matches, toxic: np.ndarray, rounds: int = 60, penalty: float = 0.02) -> Model:
        """Maximise the labelled tokens' likelihood, then calibrate."""
        labels = toxic[matches.document].astype(float)
        follows = np.zeros(len(labels), dtype=bool)
        follows[1:] = ((matches.document[1:] == matches.document[:-1])
                       & (matches.position[1:] == matches.position[:-1] + 1))
        stays = float((labels[1:] * follows[1:]).sum()) if len(labels) else 0.0
        enters = float(labels.sum()) - stays
        held = matches.features >= 0
        theta = np.concatenate([[self.enter, self.stay], self.weights])
        squares = np.full(len(theta), 1e-8)
        for _ in range(rounds):
            self.enter, self.stay, self.weights = min(theta[0], -1.0), min(theta[1], 2.0), theta[2:]
            weights = self.match_weights(matches.features)
            _, marginal = Chain(self.enter, self.stay).run(matches, weights)
            slope = np.zeros(len(theta))
            for place, seen in enumerate((enters, stays)):
                sums = []
                for nudge in (0.01, -0.01):
                    moved = [self.enter, self.stay]
                    moved[place] += nudge
                    sums.append(Chain(*moved).run(matches, weights)[0].sum())
                slope[place] = seen - (sums[0] - sums[1]) / 0.02
            error = np.repeat((labels - marginal)[:, None], held.shape[1], axis=1)[held]
            slope[2:] = np.bincount(matches.features[held], error, minlength=len(self.weights))
            slope[2:] -= penalty * self.weights
            squares += slope ** 2
            theta = theta + 0.5 * slope / np.sqrt(squares)
        _, marginal = Chain(self.enter, self.stay).run(matches, self.match_weights(matches.features))
        self.slope, self.offset = _calibrate(_log_odds(matches, marginal), toxic.astype(float))
        return self


def _calibrate(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of labels on one value (Newton's method), with a
    small penalty that keeps it finite on separable data."""
    design = np.stack([values / 10, np.ones(len(values))], axis=1)
    theta, ridge = np.zeros(2), 0.01 * np.eye(2)
    for _ in range(50):
        p = _sigmoid(design @ theta)
        slope = design.T @ (labels - p) - ridge @ theta
        theta = theta + np.linalg.solve(design.T * (p * (1 - p)) @ design + ridge, slope)
    return theta[0] / 10, theta[1]


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", documents: int = FIT_DOCUMENTS, characters: int = FIT_CHARACTERS) -> Model:
    """Fit a model on labelled documents.

    At most ``documents`` texts of each class take part, the same ones on
    every run; texts over ``characters`` do not, and of near copies few
    do, as a word is no more telling for being copied.  Rows without an id,
    text or label are passed over.  Without toxic labels every score is low.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where(
        "id is not null and toxic in (0, 1)")
    order = [F.xxhash64("id"), F.col("id")]
    chosen = (known.where("toxic = 1").orderBy(*order).limit(documents)
              .union(known.where("toxic = 0").orderBy(*order).limit(documents)))
    sample = keep(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                  .where(F.length("text") <= characters)
                  .join(F.broadcast(chosen), "id")
                  .withColumn("copies", F.pandas_udf(_copy_keys, "long")("text"))
                  .groupBy("copies", "toxic").agg(F.min_by("text", "id").alias("text"))
                  .select("text", "toxic"))
    total = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    clean, toxic = total[0] - total[1], total[1]
    if not toxic or not clean:
        return Model(np.zeros(0, dtype=np.uint64), np.zeros(0), offset=-3.0 if clean or not toxic else 3.0)

    seen = (sample.select("toxic", F.explode(F.pandas_udf(_distinct_features, "array<long>")("text")).alias("feature"))
            .groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")))
    share = toxic / total[0]
    gain = (F.col("t") * F.log(F.col("t") / (F.col("t") + F.col("c")) / share)
            + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (F.col("t") + F.col("c")) / (1 - share))).otherwise(0))
    # likelihood-ratio test, held to one false feature among all that were tried
    tried = seen.agg(F.count("*")).first()[0]
    features = (seen.where((F.col("t") / (F.col("t") + F.col("c")) > (1 + share) / 2) & (gain > float(np.log(tried))))
                .orderBy(gain.desc(), "feature").limit(LEXICON_SIZE).select("feature").collect())
    hashes = np.sort(np.array([row["feature"] for row in features], dtype=np.int64).view(np.uint64))
    model = Model(hashes, np.full(len(hashes), 2.0))
    return model.fit(*_sample_matches(sample, model))


def _sample_matches(sample: DataFrame, model: Model) -> tuple[Matches, np.ndarray]:
    hashes = model.hashes

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(hashes)
        for batch in batches:
            found = lexicon.match(list(batch["text"]))
            ends = np.cumsum(np.bincount(found.document, minlength=len(batch)))[:-1]
            yield pd.DataFrame({
                "toxic": batch["toxic"], "tokens": found.tokens,
                "position": np.split(found.position, ends) if len(batch) else [],
                "features": [part.ravel() for part in np.split(found.features, ends)] if len(batch) else []})

    rows = to_driver(sample.mapInPandas(
        match, "toxic int, tokens long, position array<long>, features array<long>"))
    counts = rows["position"].map(len).to_numpy()
    joined = [np.concatenate([np.asarray(x, dtype=np.int64) for x in rows[c]]) for c in ("position", "features")]
    return (Matches(rows["tokens"].to_numpy(), np.repeat(np.arange(len(rows)), counts), joined[0],
                    joined[1].reshape(-1, len(PREFIXES) + 2)), rows["toxic"].to_numpy())


def _spans(text: str, starts: np.ndarray, ends: np.ndarray, chance: np.ndarray) -> list[dict]:
    """Spans in code points from spans in UTF-8 bytes."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    places = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return [{"start": int(places[a]), "end": int(places[b]), "probability": float(p)}
            for a, b, p in zip(starts, ends, chance)]


def scorer(docs: DataFrame, model: Model, least: float = 0.5):
    """A column function from text to (``score``, ``spans``): the toxicity
    score and the words whose toxic probability is ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lexicon = shared.value.lexicon()
        for texts in batches:
            texts = list(texts)
            found = lexicon.match(texts)
            scores, marginal = shared.value.score(found)
            spans: list[list] = [[] for _ in texts]
            sure = marginal >= least
            for number in np.unique(found.document[sure]):
                own = sure & (found.document == number)
                spans[number] = _spans(texts[number], found.start[own], found.end[own], marginal[own])
            yield pd.DataFrame({"score": scores, "spans": spans})

    return F.pandas_udf(score, "score double, spans array<struct<start int, end int, probability double>>")


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``score`` (0 to 1) and ``spans``.

    Null and empty texts have no spans and the score of a text without toxic
    words.  Ids may repeat or be null; other columns are not read.
    """
    return docs.select(docs[id_col], scorer(docs, model)(docs[text_col]).alias("found")).select(id_col, "found.*")


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """The documents that score under ``threshold``, with their own columns."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       scorer(docs, model)(docs[text_col]).alias("found"))
    return rows.where(F.col("found.score") < threshold).select("row.*")


def held_out(id_col: str, folds: int, fold: int = 1) -> Column:
    """Whether an id belongs to the fold that models must not learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))
