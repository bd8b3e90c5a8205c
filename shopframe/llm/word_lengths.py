"""Token counts of texts whose words are hashed anyway.

White space always ends a pre-token, so a text has as many tokens as its words
have, each on its own.  A word's count is looked up by its hash, all words of a
text at once.
"""

from __future__ import annotations

import numpy as np

from shopframe.llm.token_counts import Lengths
from shopframe.llm.words import range_hasher, slices, word_bounds

#: Binary logarithm of the number of words remembered.
SLOT_BITS = 21


class WordLengths:
    """Hashes and token counts of words for one tokenizer, given as JSON.

    A word's hash says where its count is kept.  A word that finds another one
    there is encoded and takes its place, so memory is bounded and frequent
    words stay at hand.
    """

    def __init__(self, source: str):
        self._source = source
        self._lengths = Lengths(source, cache_size=1 << 16)
        if any(len(token.split()) != 1 for token in self._lengths.splitter.special):
            raise ValueError("a special token holds white space")
        self._hashes = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self._counts = np.zeros(1 << SLOT_BITS, dtype=np.int32)

    def __reduce__(self):
        return WordLengths, (self._source,)

    def _encoded(self, word: bytes) -> int:
        # ASCII letters are one pre-token, which no other word shares
        plain = word.isalpha() and word.isascii()
        return self._lengths.encoded(word.lower().decode()) if plain else self._lengths.of(word.decode())

    def of(self, text: str | None) -> tuple[int, np.ndarray]:
        """Number of tokens, and the hashes of the words in order."""
        total, parts = 0, [np.empty(0, dtype=np.uint64)]
        for piece in slices((text or "").encode()):
            starts, ends = word_bounds(piece)
            hashes = range_hasher(piece)(starts, ends)
            slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            counts = self._counts[slots]
            missed = np.flatnonzero(self._hashes[slots] != hashes)
            if len(missed):
                found: dict[int, int] = {}
                for word, start, end in zip(hashes[missed].tolist(), starts[missed].tolist(), ends[missed].tolist()):
                    if word not in found:
                        found[word] = self._encoded(piece[start:end])
                counts[missed] = [found[word] for word in hashes[missed].tolist()]
                self._hashes[slots[missed]], self._counts[slots[missed]] = hashes[missed], counts[missed]
            total += int(counts.sum(dtype=np.int64))
            parts.append(hashes)
        return total, parts[1] if len(parts) == 2 else np.concatenate(parts)
