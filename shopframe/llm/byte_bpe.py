"""Byte-level byte-pair encoding with a rank queue, and decoding.

A pre-token's bytes form a linked list.  Every neighbouring pair that is a
token waits in the bucket of that token's rank, and a two-level bitmap marks the
buckets in use, so its lowest set bit names the next merge.  A merge relinks the
list and files the two new pairs; entries that an earlier merge has overtaken
are skipped when their turn comes.  Each merge costs a few bit operations, so
the time grows with a pre-token's length and not with its square.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.pretokens import Recent

CACHE_SIZE = 600_000
#: Pre-tokens up to this many bytes are worth remembering.
CACHED_BYTES = 64
#: Pre-tokens from this many bytes on keep their lists in compact arrays.
LONG = 1 << 12

_MARK_BITS = 8
_MARK = (1 << _MARK_BITS) - 1
_BITS = [1 << bit for bit in range(1 << _MARK_BITS)]
_COUNTS = list(range(-1, LONG + 1))

#: Letters and numbers that Unicode has taken in since version 16, by which
#: rank files split their texts.  Until then they were neither.
NEWER_LETTERS = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    r"\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee"
    r"\U00011b0a\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    r"\U00016ff2-\U00016ff3\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    r"\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    r"\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    r"\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    r"\U000323b0-\U00033479\U0003d000-\U0003fc3f")
NEWER_NUMBERS = r"\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ff4-\U00016ff6"

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?[^\s{letter}{number}]+|\s+(?!\S)|\s+"


def splitter():
    """A function from a text to its pre-tokens."""
    import regex

    plain = regex.compile(_SPLIT.format(letter=r"\p{L}", number=r"\p{N}"))
    dated = regex.compile("(?V1)" + _SPLIT.format(
        letter=rf"[\p{{L}}--[{NEWER_LETTERS}]]", number=rf"[\p{{N}}--[{NEWER_NUMBERS}]]"))
    newer = regex.compile(f"[{NEWER_LETTERS}{NEWER_NUMBERS}]")

    def split(text: str) -> list[str]:
        return (plain if text.isascii() or not newer.search(text) else dated).findall(text)

    return split


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one of each per line, the token
    in base 64."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Encoder:
    """Token ids of texts by a table of ranks, which are the ids.

    A copy sent to a worker stays there for all of its tasks and remembers the
    pre-tokens that it has met.
    """

    def __init__(self, ranks: dict[bytes, int], cache_size: int = CACHE_SIZE):
        self._ranks = ranks
        self._two_bytes = [ranks.get(bytes(divmod(pair, 256)), -1) for pair in range(1 << 16)]
        self._split = splitter()
        self._known = Recent(self._packed, cache_size)
        #: The lower level of the bitmap; all zero between pre-tokens.
        self._marks = [0] * ((max(ranks.values()) >> _MARK_BITS) + 1)

    def __reduce__(self):
        return Encoder, (self._ranks,)

    def encode_part(self, data: bytes) -> list[int]:
        """Token ids of one pre-token."""
        rank_of, marks, size = self._ranks.get, self._marks, len(data)
        whole = rank_of(data)
        if whole is not None:
            return [whole]
        # the piece at i reaches up to ends[i]; the one before it begins at before[i]
        if size < LONG:
            ends, before = _COUNTS[2:size + 2], _COUNTS[:size]
        else:
            ends, before = array("q", range(1, size + 1)), array("q", range(-1, size - 1))
        # the rank under which the piece at i waits to be joined with the next one
        pairs = self._two_bytes
        waits = [pairs[a << 8 | b] for a, b in zip(data, data[1:])]
        waits.append(-1)
        buckets: dict[int, list[int]] = {}
        used = 0  # bit m: marks[m] has a bit set
        fresh = range(size - 1)
        while True:
            for place in fresh:
                rank = waits[place]
                if rank in buckets:
                    heappush(buckets[rank], place)
                elif rank >= 0:
                    buckets[rank] = [place]
                    mark = rank >> _MARK_BITS
                    marks[mark] |= _BITS[rank & _MARK]
                    used |= _BITS[mark]
            # the lowest rank; entries that another merge has overtaken are stale
            left = -1
            while used and left < 0:
                low = used & -used
                mark = low.bit_length() - 1
                bits = marks[mark]
                lowest = bits & -bits
                rank = (mark << _MARK_BITS) + lowest.bit_length() - 1
                bucket = buckets[rank]
                if len(bucket) > 1:
                    left = heappop(bucket)
                else:
                    left = bucket[0]
                    del buckets[rank]
                    marks[mark] = bits ^ lowest
                    if bits == lowest:
                        used ^= low
                if waits[left] != rank:
                    left = -1
            if left < 0:
                break
            right = ends[left]
            end = ends[left] = ends[right]
            waits[right] = -1
            if end < size:
                before[end] = left
                waits[left] = rank_of(data[left:ends[end]], -1)
            else:
                waits[left] = -1
            last = before[left]
            if last >= 0:
                waits[last] = rank_of(data[last:end], -1)
                fresh = (last, left)
            else:
                fresh = (left,)
        ids, place = [], 0
        while place < size:
            ids.append(self._ranks[data[place:ends[place]]])
            place = ends[place]
        return ids

    def _packed(self, part: str) -> bytes:
        return array("I", self.encode_part(part.encode())).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text, as unsigned 32-bit integers."""
        known = self._known
        return np.frombuffer(b"".join([known[part] if len(part) <= CACHED_BYTES else self._packed(part)
                                       for part in self._split(text or "")]), dtype="<u4")


class Decoder:
    def __init__(self, ranks: dict[bytes, int]):
        self._tokens = dict(zip(ranks.values(), ranks))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids.tolist()))


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id and ``ids``, its token ids.

    ``ranks`` is the path of a rank file, which is read once, on the driver.
    There are no special tokens: their strings are ordinary text.  Null and
    empty texts give an empty array.  Ids may repeat or be null, and other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(read_ranks(ranks)))

    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.encode(text).astype("int32") for text in texts], dtype=object)

    return docs.select(docs[id_col], F.pandas_udf(encode, "array<int>")(docs[text_col]).alias("ids"))


def decode_ids(encoded: DataFrame, ranks: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that the ids stand for
    (none for a null or empty array)."""
    shared = encoded.sparkSession.sparkContext.broadcast(Decoder(read_ranks(ranks)))

    def decode(arrays: pd.Series) -> pd.Series:
        return arrays.map(lambda ids: b"" if ids is None else shared.value.decode(np.asarray(ids)))

    return encoded.withColumn("decoded", F.pandas_udf(decode, "binary")(encoded[ids_col]))


def round_trip_digests(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text and keep only what proves the result.

    Per row: the id, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    32-bit integers) and ``decoded_sha256`` (of the decoded bytes).  The ids
    never leave the worker that made them.  Nulls and repeats are treated as in
    ``encode_texts``.
    """
    table = read_ranks(ranks)
    shared = docs.sparkSession.sparkContext.broadcast((Encoder(table), Decoder(table)))

    def digest(texts: pd.Series) -> pd.DataFrame:
        encoder, decoder = shared.value
        rows = []
        for text in texts:
            ids = encoder.encode(text)
            rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoder.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    kind = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    made = docs.select(docs[id_col], F.pandas_udf(digest, kind)(docs[text_col]).alias("made"))
    return made.select(id_col, "made.*")
