"""Split text the way a lower-casing word tokenizer file says.

Such a file (``tokenizers`` JSON: Unicode composition, lower case, one split
pattern that drops white space, byte-level BPE with word ends) cuts a text
into pre-tokens that are then encoded one by one.  ``Splitter`` gives those
pre-tokens quickly; ``Recent`` remembers what was computed for them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

#: Characters that composition leaves alone and that ``_FAST`` lists in lower
#: case: ASCII and Latin letters, but for the dotted capital I and capitals
#: whose small letter lies further on.
_PLAIN = [chr(c) for c in (*range(0x80), *range(0xA0, 0x250)) if c != 0x130 and chr(c).lower() < "\u0250"]
_LATIN = re.compile("[" + re.escape("".join(_PLAIN)) + "]*")
_LETTER = r"a-z\xaa\xb5\xba\xdf-\xf6\xf8-ɏ"
_NUMBER = r"0-9\xb2\xb3\xb9\xbc-\xbe"
_FAST = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^\t-\r \x85\xa0{_LETTER}{_NUMBER}]+")
_FAST_SOURCE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON.  Operators read it once on the driver and
    send it along, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Splitter:
    """Pre-tokens of a text for one tokenizer, given as JSON."""

    def __init__(self, source: str):
        from tokenizers import Regex, Tokenizer, pre_tokenizers

        self.spec = json.loads(source)
        steps = self.spec["pre_tokenizer"].get("pretokenizers", [])
        pattern = steps[0].get("pattern", {}).get("Regex") if steps else None
        if pattern != _FAST_SOURCE or self.spec["model"].get("end_of_word_suffix") != "</w>":
            raise ValueError("not a lower-casing word tokenizer")
        self.tokenizer = Tokenizer.from_str(source)
        self._split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.special = {token["content"]: token["id"] for token in self.spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def parts(self, text: str) -> Iterator[list[str] | str]:
        """Lists of pre-tokens, and special tokens (as strings) between them."""
        if "<|" not in text:
            yield self.words(text)
            return
        for place, part in enumerate(self._special.split(text)):
            if place % 2:
                yield part
            elif part:
                yield self.words(part)

    def words(self, text: str) -> list[str]:
        if _LATIN.fullmatch(text):
            return _FAST.findall(text.lower())
        plain = self.tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in self._split.pre_tokenize_str(plain)]


class Recent(dict):
    """A cache of bounded size: ``compute`` fills misses, and what was not
    used since the last time it was full is forgotten."""

    def __init__(self, compute: Callable, size: int):
        super().__init__()
        self._compute, self._size, self._old = compute, size, {}

    def __missing__(self, key):
        value = self._old.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._size:
            self._old = dict(self)
            self.clear()
        self[key] = value
        return value


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level BPE:
    itself where it prints, else the next one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    symbols, spare = [], 0x100
    for byte in range(256):
        symbols.append(chr(byte) if byte in prints else chr(spare))
        spare += byte not in prints
    return symbols
