"""A model of running text by logistic context mixing.

A text is its words in lower case, each closed by a space, and a line break as
its end.  It is coded bit by bit, in few bits for bytes that often follow the one
before, as every bit costs the same work.  Several predictors estimate each bit from
what followed the same context in the training texts: the last bytes, which
reach back over word borders, the word so far, and that with the word before it.
Their estimates are combined in the logistic domain with weights that a gate
selects by how often the two word contexts were seen; a last table corrects
what the mix gets wrong systematically.  The product of the bits' probabilities
is the text's.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np

from shopframe.llm.words import range_hasher

#: Contexts of so many last bytes; the two word contexts come after them.
ORDERS = (1, 2, 3, 5)
#: Binary logarithm of the table slots of each context.
SIZES = (17, 22, 22, 22, 23, 23)
OFFSETS = np.cumsum([0, *(1 << size for size in SIZES)])
BLOCK = 1 << 16
#: All slots, in whole blocks; the last context's bits may reach past its part.
SLOTS = (int(OFFSETS[-1]) // BLOCK + 1) * BLOCK
INPUTS = len(SIZES) + 1
GATES = 32
CURVE = 24
#: Weight of the starting values against what the texts show.
PRIOR = 200
PASSAGE = 1 << 15
#: Bytes in view before a passage that continues a long text.
LEAD = 256
#: Stands before every part, so that no context reaches into another text.
GAP = b" " * 8
SPREAD = np.uint64(0x9E3779B97F4A7C15)

#: Counts are held as one of 256 levels: exact up to 32, then 16 an octave.
LEVELS = np.concatenate([np.arange(32), 32 * 2 ** (np.arange(224) / 16)])


def _state_tables() -> tuple[np.ndarray, np.ndarray]:
    """Logit and binary logarithm of the count for every pair of levels: as it
    is, without one zero, and without one one."""
    zeros, ones = np.repeat(LEVELS, 256), np.tile(LEVELS, 256)
    zeros = np.concatenate([zeros, np.maximum(zeros - 1, 0), zeros])
    ones = np.concatenate([ones, ones[:len(ones)], np.maximum(ones - 1, 0)])
    return (np.log((ones + 0.05) / (zeros + 0.05)).astype(np.float32),
            np.log2(zeros + ones + 1).astype(np.uint8))


LOGITS, SEEN = _state_tables()


def states(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Both counts of each slot in 16 bits; very large ones keep their ratio."""
    scale = np.maximum(np.maximum(zeros, ones) / LEVELS[-1], 1)
    middles = (LEVELS[1:] + LEVELS[:-1]) / 2
    high, low = (np.searchsorted(middles, counts / scale) for counts in (zeros, ones))
    return (high * 256 + low).astype(np.uint16)


def running(text: str | None) -> bytes:
    return b" ".join([*(text or "").encode().lower().split(), b"\n"])


class Code:
    """Bits that spell a byte, by the byte before it.

    ``ways`` has for each of the 65,536 pairs of bytes its second byte's way
    through a binary tree: the number of every inner node, below 256, times
    two plus the turn taken there.
    """

    def __init__(self, ways: list[list[int]]):
        self.lengths = np.array([len(way) for way in ways])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.turns = np.array([turn for way in ways for turn in way], dtype=np.int64)

    @classmethod
    def plain(cls) -> Code:
        """Eight bits for every byte."""
        return cls([[(256 | value) >> shift for shift in range(7, -1, -1)] for value in range(256)] * 256)

    @classmethod
    def short(cls, pairs: np.ndarray) -> Code:
        """Few bits for what often follows the byte before: a Huffman code.
        ``pairs`` counts how often each byte follows each other."""
        pairs = pairs.reshape(256, 256).astype(float)
        usual = pairs.sum(axis=0) + 1
        floor = 1e-6 * (pairs.sum(axis=1, keepdims=True) + 1)
        return cls([way for row in pairs + usual / usual.sum() + floor for way in _huffman(row.tolist())])


def _huffman(weights: list[float]) -> list[list[int]]:
    """The way to every leaf: inner nodes, from 1 at the root, times two plus the turn."""
    heap = [(weight, leaf) for leaf, weight in enumerate(weights)]
    heapq.heapify(heap)
    parents = {}
    for node in range(len(weights), 2 * len(weights) - 1):
        (first, left), (second, right) = heapq.heappop(heap), heapq.heappop(heap)
        place = 2 * len(weights) - 1 - node
        parents[left], parents[right] = (node, 2 * place), (node, 2 * place + 1)
        heapq.heappush(heap, (first + second, node))
    ways = []
    for node in range(len(weights)):
        way = []
        while node in parents:
            node, turn = parents[node]
            way.append(turn)
        ways.append(way[::-1])
    return ways


PLAIN = Code.plain()


def _at(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values[places]``, without the time to look for places out of range."""
    return np.take(values, places, mode="clip")


class Passage:
    """Parts of texts side by side: every byte with its contexts and bits."""

    def __init__(self, parts: list[tuple[int, int, bytes]], code: Code = PLAIN):
        data = b"".join(piece for _, _, part in parts for piece in (GAP, part))
        skips = np.array([len(GAP) + lead for _, lead, _ in parts])
        lengths = np.array([len(GAP) + len(part) for _, _, part in parts])
        values = np.frombuffer(data, dtype=np.uint8)
        # where the word of each byte starts, and the word before that
        space = values == ord(" ")
        starts = np.concatenate([[0, 0], np.flatnonzero(space) + 1])
        ends = np.cumsum(lengths)
        scored = np.concatenate([np.arange(end - length + skip, end) for end, length, skip in zip(ends, lengths, skips)])
        number = (np.cumsum(space) - space)[scored]
        self.texts = np.repeat([text for text, _, _ in parts], lengths - skips)

        # the eight bytes before each byte as one number, the last one on top
        recent = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))[scored - 8]
        hasher = range_hasher(data)
        keys = [(recent >> np.uint64(64 - 8 * order)) * SPREAD for order in ORDERS]
        keys += [hasher(_at(starts, number + 1), scored), hasher(_at(starts, number), scored)]
        #: First table slot of every context.
        self.slots = [(key >> np.uint64(64 - size)).view(np.int64) + offset
                      for key, size, offset in zip(keys, SIZES, OFFSETS)]

        pairs = values[scored - 1].astype(np.int64) << 8 | values[scored]
        lengths = _at(code.lengths, pairs)
        #: Where the bits of every byte start.
        self.starts = np.cumsum(lengths) - lengths
        self._byte = np.repeat(np.arange(len(pairs)), lengths)
        turns = _at(_at(code.starts, pairs) - self.starts, self._byte)
        turns += np.arange(len(turns))
        turns = _at(code.turns, turns)
        self.nodes, self.bits = turns >> 1, turns & 1

    def places(self, context: int) -> np.ndarray:
        """Table slot of every bit in a context."""
        places = _at(self.slots[context], self._byte)
        places += self.nodes
        return places


def passages(texts: Iterable[str | None], code: Code = PLAIN) -> Iterator[Passage]:
    """The texts in portions of bounded size; long ones continue in the next."""
    parts, held = [], 0
    for number, text in enumerate(texts):
        stream = running(text)
        for start in range(0, len(stream), PASSAGE):
            lead = min(start, LEAD)
            parts.append((number, lead, stream[start - lead:start + PASSAGE]))
            held += len(parts[-1][2])
            if held >= PASSAGE:
                yield Passage(parts, code)
                parts, held = [], 0
    if parts:
        yield Passage(parts, code)


def count_bits(counts: np.ndarray, passage: Passage) -> None:
    """Add what follows every context to ``counts`` (zeros and ones in turn)."""
    one = counts.dtype.type(1)
    for context in range(len(SIZES)):
        places = passage.places(context)
        places *= 2
        places += passage.bits
        np.add.at(counts, places, one)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _start_weights() -> np.ndarray:
    weights = np.full((GATES, INPUTS), 1 / len(SIZES))
    weights[:, -1] = 0
    return weights


@dataclass
class Mixer:
    """``table`` holds the state of every slot; it may be added later."""

    table: np.ndarray | None
    weights: np.ndarray = field(default_factory=_start_weights)
    curve: np.ndarray = field(default_factory=lambda: np.zeros((GATES, CURVE)))

    def score(self, passage: Passage, learner: Learner | None = None) -> np.ndarray:
        """Log10 probability of each byte.  A ``learner`` gathers what the
        weights are to learn; each byte is then taken out of the counts before
        it is predicted."""
        found = [_at(self.table, passage.places(context)) for context in range(len(SIZES))]
        if learner:
            without = (passage.bits + 1) << 16
            found = [state + without for state in found]
        gate = np.minimum(_at(SEEN, found[-2]), 7) * np.uint8(4) + np.minimum(_at(SEEN, found[-1]), 3)
        # bits of one gate side by side, as they share their weights
        order = np.argsort(gate, kind="stable")
        ends = np.cumsum(np.bincount(gate, minlength=GATES))
        gates = [(number, slice(low, high)) for number, (low, high) in enumerate(zip([0, *ends], ends)) if low < high]
        inputs = np.full((INPUTS, len(order)), 0.3, dtype=np.float32)
        for context, state in enumerate(found):
            np.take(LOGITS, _at(state, order), out=inputs[context], mode="clip")
        bit = _at(passage.bits, order).astype(np.float32)
        weights, curve = self.weights.astype(np.float32), self.curve.astype(np.float32).ravel()
        mixed, row = np.empty(len(order), dtype=np.float32), np.empty(len(order), dtype=np.int64)
        for number, those in gates:
            np.dot(weights[number], inputs[:, those], out=mixed[those])
            row[those] = number * CURVE
        np.clip(mixed, -11, 11, out=mixed)
        place = mixed + np.float32((CURVE - 1) / 2)
        step = place.astype(np.int64)
        part = place - step.astype(np.float32)
        cell = row + step
        final = mixed + (1 - part) * _at(curve, cell) + part * _at(curve, cell + 1)
        if learner:
            learner.see(gates, inputs, bit, _squash(mixed), _squash(final), cell + (part > 0.5))
        doubt = np.empty(len(order), dtype=np.float32)
        doubt[order] = np.log1p(np.exp(final * (1 - 2 * bit)))
        return np.add.reduceat(doubt, passage.starts, dtype=float) / -np.log(10)


class Learner:
    """Fits weights and curve in one pass: after every passage a Newton step
    with the curvature of all passages so far."""

    def __init__(self, mixer: Mixer):
        self.mixer = Mixer(mixer.table)
        self.bend = np.tile(PRIOR * np.eye(INPUTS), (GATES, 1, 1))
        self.settled = np.full((GATES, CURVE), float(PRIOR))

    def see(self, gates, inputs, bit, chance, final, cell) -> None:
        error, doubt = bit - chance, chance * (1 - chance)
        for number, those in gates:
            values = inputs[:, those]
            self._slope[number] += values @ error[those]
            self.bend[number] += (values * doubt[those]) @ values.T
        size = GATES * CURVE
        self._error += np.bincount(cell, bit - final, minlength=size).reshape(GATES, CURVE)
        self.settled += np.bincount(cell, final * (1 - final), minlength=size).reshape(GATES, CURVE)

    def learn(self, passage: Passage) -> None:
        self._slope, self._error = np.zeros((GATES, INPUTS)), np.zeros((GATES, CURVE))
        self.mixer.score(passage, self)
        self.mixer.weights += np.linalg.solve(self.bend, self._slope[:, :, None])[:, :, 0]
        self.mixer.curve += self._error / self.settled

    def sums(self) -> np.ndarray:
        """Curvatures and what they weigh, to be added up over learners."""
        weighed = (self.bend @ self.mixer.weights[:, :, None])[:, :, 0]
        return np.concatenate([part.ravel() for part in (
            self.bend, weighed, self.settled, self.settled * self.mixer.curve)])


def combined(table: np.ndarray | None, sums: np.ndarray) -> Mixer:
    """The mixer that several learners' added ``sums`` agree on."""
    sizes = np.cumsum([GATES * INPUTS ** 2, GATES * INPUTS, GATES * CURVE])
    bend, weighed, settled, curve = np.split(sums, sizes)
    weights = np.linalg.solve(bend.reshape(GATES, INPUTS, INPUTS), weighed.reshape(GATES, INPUTS, 1))[:, :, 0]
    return Mixer(table, weights, (curve / settled).reshape(GATES, CURVE))
