"""Exact byte-pair encoding by backtracking, and decoding by offset table.

A sequence of tokens is the one that BPE's merges give exactly if every two
neighbours are compatible: encoding just their joined text gives them back.
So the encoder takes the longest token at each position (one Aho-Corasick pass
finds all tokens in a word), checks it against its predecessor, and steps back
when nothing fits.  Each position fails at most once, which keeps the time
linear in the word's length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.pretokens import Recent, Splitter, byte_symbols, read_tokenizer

CACHE_SIZE = 300_000
PAIR_CACHE_SIZE = 1_000_000
WORD_END = "</w>"
#: Added to the last symbol of a word, which merges apart from inner ones.
_LAST = 0x1000


def _symbols(token: str) -> str:
    if token.endswith(WORD_END) and len(token) > len(WORD_END):
        token = token[:-len(WORD_END)]
        return token[:-1] + chr(ord(token[-1]) + _LAST)
    return token


class Encoder:
    """Ids of pre-tokens and texts for one tokenizer, given as JSON."""

    def __init__(self, source: str, cache_size: int = CACHE_SIZE):
        import ahocorasick

        self.splitter = Splitter(source)
        model = self.splitter.spec["model"]
        vocabulary = model["vocab"]
        self._byte_symbols = byte_symbols()
        self._matcher = ahocorasick.Automaton()
        for token, number in vocabulary.items():
            if token not in self.splitter.special:
                symbols = _symbols(token)
                self._matcher.add_word(symbols, (len(symbols), number))
        self._matcher.make_automaton()

        self._rank: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (vocabulary[half] for half in pair)
            self._rank[left, right] = rank
            self._halves[vocabulary["".join(pair)]] = (left, right, rank)
        self._compatible = Recent(self._check_pair, PAIR_CACHE_SIZE)
        self.known = Recent(self._encoded, cache_size)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces at one edge of a token while it is merged, each with the
        rank of the merge that ends it."""
        pieces, until = [(token, float("inf"))], self._halves.get(token)
        while until:
            piece = until[side]
            pieces.append((piece, until[2]))
            until = self._halves.get(piece)
        return pieces

    def _check_pair(self, pair: tuple[int, int]) -> bool:
        """Whether no merge joins the two tokens' texts across their border.

        Two edge pieces merge if their merge comes before either piece is
        merged inwards; of equal merges the left one comes first.
        """
        right_edge = self._edge(pair[1], 0)
        for left, left_ends in self._edge(pair[0], 1):
            for right, right_ends in right_edge:
                rank = self._rank.get((left, right))
                if rank is not None and rank < left_ends and rank <= right_ends:
                    return False
        return True

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one pre-token."""
        data = word.encode()
        symbols = "".join([self._byte_symbols[byte] for byte in data])
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + _LAST)
        at: list[list[tuple[int, int]]] = [[] for _ in symbols]
        for end, (length, number) in self._matcher.iter(symbols):
            at[end + 1 - length].append((length, number))

        # at[i] is ordered by length; chosen holds (token, start, choices left)
        chosen: list[tuple[int, int, int]] = []
        dead = set()
        start, choice = 0, len(at[0])
        while start < len(symbols):
            before = chosen[-1][0] if chosen else None
            while choice:
                choice -= 1
                length, number = at[start][choice]
                if start + length not in dead and (before is None or self._compatible[before, number]):
                    chosen.append((number, start, choice))
                    start += length
                    choice = len(at[start]) if start < len(symbols) else 0
                    break
            else:
                dead.add(start)
                _, start, choice = chosen.pop()
        return [number for number, _, _ in chosen]

    def _encoded(self, word: str) -> bytes:
        return np.array(self.encode_word(word), dtype="<u4").tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text, as unsigned 32-bit integers."""
        parts, known = [], self.known
        for part in self.splitter.parts(text or ""):
            if isinstance(part, str):
                parts.append(self.splitter.special[part].to_bytes(4, "little"))
            else:
                parts.extend(map(known.__getitem__, part))
        return np.frombuffer(b"".join(parts), dtype="<u4")


class Decoder:
    """Text of token ids: all token strings lie in one buffer, and a table of
    offsets says where each begins."""

    def __init__(self, vocabulary: dict[str, int]):
        strings = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            strings[number] = token.encode() + b" "
        self._buffer = np.frombuffer(b"".join(strings), dtype=np.uint8)
        self._offsets = np.cumsum([0, *map(len, strings)])

    def decode(self, ids: np.ndarray, block: int = 1 << 18) -> bytes:
        """The tokens' strings in UTF-8, separated by single spaces."""
        parts = []
        for first in range(0, len(ids), block):
            starts = self._offsets[ids[first:first + block]]
            sizes = self._offsets[ids[first:first + block] + 1] - starts
            ends = np.cumsum(sizes)
            places = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
            parts.append(self._buffer[places].tobytes())
        return b"".join(parts)[:-1]


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: the id and ``ids``, its token ids.

    ``tokenizer`` is the path of a lower-casing word tokenizer file.  Ids are those of the ``tokenizers`` library without
    added special tokens; special strings inside a text become their own id.
    Null and empty texts give an empty array.  Row ids may repeat or be null,
    and other columns are not read.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(source.value)
        for texts in batches:
            yield pd.Series([encoder.encode(text).astype("int32") for text in texts], dtype=object)

    return docs.select(docs[id_col], F.pandas_udf(encode, "array<int>")(docs[text_col]).alias("ids"))


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the ids' tokens as text (empty
    for a null or empty array)."""
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = _decoder(Splitter(source.value))
        for arrays in batches:
            yield arrays.map(lambda ids: "" if ids is None else decoder.decode(np.asarray(ids)).decode())

    return encoded.withColumn("decoded", F.pandas_udf(decode, "string")(encoded[ids_col]))


def _decoder(splitter: Splitter) -> Decoder:
    return Decoder(splitter.spec["model"]["vocab"] | splitter.special)


def round_trip_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Encode and decode every text and keep only what proves the result.

    Per row: the id, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    32-bit integers) and ``decoded_sha256`` (of the decoded UTF-8 text).  The
    ids never leave the worker that made them.  Nulls and repeats are treated
    as in ``encode_texts``.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(source.value)
        decoder = _decoder(encoder.splitter)
        for texts in batches:
            rows = []
            for text in texts:
                ids = encoder.encode(text)
                rows.append((len(ids), hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(decoder.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    kind = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    made = docs.select(docs[id_col], F.pandas_udf(digest, kind)(docs[text_col]).alias("made"))
    return made.select(id_col, "made.*")
