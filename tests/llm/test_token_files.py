"""Token files: exact round trips, order, and damage."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from batchlens.llm import entropy_coding as c
from batchlens.llm.token_files import read_token_files, write_token_files
from batchlens.llm.tokens import broadcast_tokenizer


@pytest.mark.parametrize("n, kinds", [(0, 1), (1, 1), (7, 3), (300, 1), (5000, 4000), (300_001, 900)])
def test_round_trip(n, kinds):
    ids = np.random.default_rng(n).geometric(3 / (kinds + 2), n) % kinds * 5
    known, counts = np.unique(ids, return_counts=True)
    table = c.FrequencyTable(known, c.FrequencyTable.scale(counts))
    block = c.encode(ids, table)
    parts = [c.decode(block, table, i) for i in reversed(range(c.n_parts(block)))][::-1]
    assert np.array_equal(np.concatenate([np.zeros(0), *parts]), ids)
    if n > 100_000:
        p = counts / n
        assert len(block) * 8 < 1.1 * n * -(p * np.log2(p)).sum()
        damaged = bytearray(block)
        damaged[-1] ^= 1
        with pytest.raises(ValueError):
            c.decode(bytes(damaged), table, c.n_parts(block) - 1)


def test_documents_come_back_in_order(spark, documents, scratch):
    rows = [(i * 7 % 500, f"Text {i}, été\n" * (i % 9)) for i in range(500)]
    rows += [(3, None), (3, ""), (None, "no id"), (700, "long word " * 40000), rows[1], rows[1]]
    write_token_files(documents(rows).selectExpr("*", "0 AS start", "0 AS ids"),
                      broadcast_tokenizer(spark, "word_bpe_49k.json"), 2, scratch)
    got = read_token_files(spark, scratch).orderBy("start").collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = sorted(((i, plain.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows), key=repr)
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got), key=repr) == expected
    order = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert order == sorted(order)
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got]])[:-1].tolist()


def test_empty_table(spark, documents, scratch):
    write_token_files(documents([]), broadcast_tokenizer(spark, "word_bpe_49k.json"), 2, scratch)
    assert read_token_files(spark, scratch).count() == 0
