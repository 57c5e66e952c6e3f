"""Ids by pieces, against the tokenizer on whole texts."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from batchlens.llm.tokens import Encoder
from batchlens.llm.words import SPACED, words_of

PARTS = [" ", "  ", "\n", "\n\n", "\t", "\r\n", " ", "　", " ", "a", "The", "don't", "'s", "'", ".", "!?",
         "42", "É", "é", "ΑΣ", "“x”", "日本", "🙂", "<|endoftext|>", "\x00", "\x1c", "x" * 300]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_same_ids_as_on_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    random.seed(1)
    texts = ["".join(random.choice(PARTS) for _ in range(random.randint(0, 12))) for _ in range(4000)]
    texts += [" Été.", "\nÑandú,", "Ça", " ÿ.", "straße", " Ærø\nÞ"] * 3
    texts += [None, "", " ", "word " * 300000]
    with open(path, encoding="utf-8") as file:
        made = Encoder(file.read())
    for _ in range(2):  # the second time from the table
        got = []
        for _, ids, edges in made.encode(pa.array(texts), 7):
            got += [ids[a:b].tolist() for a, b in zip(edges[:-1], edges[1:])]
        assert got == [plain.encode(t or "", add_special_tokens=False).ids + [7] for t in texts]


def test_long_words_of_a_regular_pattern():
    """Two words for which a polynomial modulo 2**64 gives the same value whatever its base."""
    signs = [bin(i).count("1") % 2 for i in range(2048)]
    texts = ["".join("ab"[s] for s in signs), "".join("ba"[s] for s in signs)]
    hashes = [next(words_of(pa.array([t]), SPACED)).hashes[0] for t in texts]
    assert hashes[0] != hashes[1]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        make = Encoder(plain.to_str())
        found = [next(make.encode(pa.array([t]), 0))[1][:-1].tolist() for t in texts]
        assert found == [plain.encode(t, add_special_tokens=False).ids for t in texts]
