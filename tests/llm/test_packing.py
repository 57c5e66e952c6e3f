"""Packed sequences hold every token once, without gaps and with little padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from batchlens.llm import packing as p
from batchlens.llm.tokens import broadcast_tokenizer


def test_first_fit_takes_the_first_bin_with_room():
    random.seed(2)
    for n in (0, 1, 2, 9, 200):
        sizes, free, expected = [random.randint(1, 50) for _ in range(n)], [], []
        for s in sizes:
            at = next((i for i, f in enumerate(free) if f >= s), len(free))
            free += [50] * (at == len(free))
            expected.append((at, 50 - free[at]))
            free[at] -= s
        assert p.first_fit(sizes, 50) == expected


@pytest.mark.parametrize("group", [8192, 50])
def test_every_token_once(spark, documents, monkeypatch, group):
    monkeypatch.setattr(p, "GROUP", group)
    random.seed(3)
    rows = [(i, "Some words, été " * random.randint(0, 60)) for i in range(400)]
    rows += [(500, None), (501, ""), (None, "no id"), (502, "long word " * 30000), rows[1]]
    packed = p.pack(documents(rows).selectExpr("*", "0 AS start", "0 AS ids"),
                    broadcast_tokenizer(spark, "byte_bpe_50k.json"), 0, 64).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in dict(rows).items():
        expected = plain.encode(text or "", add_special_tokens=False).ids + [0]
        found = sorted(pieces[doc])
        if doc == 1:
            found = found[::2]
        assert sum((ids for _, ids in found), []) == expected
    total = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
        total += end
    if group > 1000:
        assert total > 0.97 * 64 * (len(sequences) - 8)


def test_empty_table(spark, documents):
    assert p.pack(documents([]), broadcast_tokenizer(spark, "byte_bpe_50k.json"), 0).count() == 0
