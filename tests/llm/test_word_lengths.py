"""Token counts by word hash against the count of whole texts."""

import os
import random

import numpy as np
import pytest

from shopframe.llm import minhash, word_lengths
from shopframe.llm.pretokens import read_tokenizer
from shopframe.llm.token_counts import Lengths
from shopframe.llm.words import word_hashes


@pytest.mark.parametrize("bits", [2, 21])
def test_words_add_up_to_the_text(monkeypatch, bits):
    monkeypatch.setattr(word_lengths, "SLOT_BITS", bits)
    source = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole, words = Lengths(source), word_lengths.WordLengths(source)
    made = random.Random(1)
    pieces = [*"aZb'sS. <|>0\t\n\x85\xa0　́eΣİ\x1c\U0001f600", "<|endoftext|>", "ll", "'re", "token", " "]
    texts = ["".join(made.choices(pieces, k=made.randint(0, 20))) for _ in range(3000)]
    for text in [None, "", " ", "word " * 300_000, "x" * 50_000, *texts]:
        count, hashes = words.of(text)
        assert count == whole.of(text)
        assert (hashes == word_hashes(text)).all()


def test_two_sets_are_linked_like_many():
    made = np.random.default_rng(2)
    lone = np.array([10 ** 6], dtype=np.uint64)
    for _ in range(200):
        one, other = (np.unique(made.integers(0, 12, made.integers(1, 12)).astype(np.uint64)) for _ in range(2))
        assert (minhash.linked_rows([one, other], 60) == minhash.linked_rows([one, other, lone], 60)[:2]).all()
