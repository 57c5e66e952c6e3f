"""Token ids of whole texts, with every distinct piece of text tokenized once per worker.

The tokenizers here never join text across the start of white space, so a text is cut into pieces,
each a word with the white space before it, and each piece's ids are looked up in a table that a
worker keeps from task to task. Texts with rarer kinds of white space are one piece.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from batchlens.llm.words import chunks, hash_long, mix, powers, text_buffer

SLOTS_BITS = 22
MOST_IDS = 1 << 24  # kept ids; the table starts anew beyond that
RARE_SPACES = [0x09, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F]
WIDE_SPACES = [c.encode() for c in "\x85\xa0           "
                                   "     　"]
LETTERS = "".join(chr(c) for c in [*range(65, 91), *range(97, 123), *range(0xC0, 0x100)] if c not in (0xD7, 0xF7))
PLAIN = re.compile(f"([ \\n]?)([{LETTERS}]+)([.,]?)")


class Encoder:
    """A tokenizer from its JSON text, with a table of the pieces that it has seen."""

    def __init__(self, json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(json)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._learn_letters()
        self.clear()

    def _learn_letters(self) -> None:
        """What the tokenizer makes of a letter, and of the characters around a plain word.

        A plain word then goes straight to the model, which saves most of the time.
        """
        def parts(text: str) -> list[str]:
            t = self.tokenizer
            text = t.normalizer.normalize_str(text) if t.normalizer else text
            return [p for p, _ in t.pre_tokenizer.pre_tokenize_str(text)]

        self.letters = {ord(c): parts(c)[0] for c in LETTERS}
        self.around = {}
        for space in ("", " ", "\n"):
            *alone, joined = parts(f"{space}a")
            self.around[space] = [i.id for p in alone for i in self.tokenizer.model.tokenize(p)], joined[:-1]
        self.marks = {m: [i.id for p in parts(m) for i in self.tokenizer.model.tokenize(p)] if m else []
                      for m in ("", ".", ",")}

    def _ids(self, pieces: list[str]) -> list[list[int]]:
        found, others, model = [], [], self.tokenizer.model
        for piece in pieces:
            if plain := PLAIN.fullmatch(piece):
                space, word, mark = plain.groups()
                alone, joined = self.around[space]
                found.append([*alone, *[t.id for t in model.tokenize(joined + word.translate(self.letters))],
                              *self.marks[mark]])
            else:
                others.append(len(found))
                found.append([])
        for i, e in zip(others, self.tokenizer.encode_batch_fast([pieces[i] for i in others],
                                                                 add_special_tokens=False)):
            found[i] = e.ids
        return found

    def clear(self) -> None:
        self.keys = np.zeros(1 << SLOTS_BITS, np.uint64)
        self.places = np.zeros(1 << SLOTS_BITS, np.int32)
        self.lengths = np.zeros(1 << SLOTS_BITS, np.int32)
        self.ids, self.used = np.zeros(1 << 20, self.kind), 0

    def encode(self, column: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """By chunk: its first text, all ids with ``end_id`` after each text, and the texts' edges."""
        data, offsets = text_buffer(column)
        for first, last in chunks(offsets):
            edges = offsets[first:last + 1] - offsets[first]
            ids, lengths, cuts = self._pieces(data[offsets[first]:offsets[last]], edges)
            bounds = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(cuts, edges)]
            yield first, np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _pieces(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        space = (data == 32) | (data == 10)
        ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        whole = np.searchsorted(edges, _rare_spaces(data), "right") - 1
        if len(whole):
            ends = ends[~np.isin(np.searchsorted(edges, ends, "right") - 1, whole)]
        cuts = np.unique(np.concatenate([edges, ends]))
        up, down = powers(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
        keys = mix((total[cuts[1:]] - total[cuts[:-1]]) * down[cuts[:-1]])
        hash_long(keys, data, cuts[:-1], cuts[1:])
        keys |= np.uint64(1)
        slots = keys >> np.uint64(64 - SLOTS_BITS)
        places, lengths = self.places[slots].astype(np.int64), self.lengths[slots]
        new = np.flatnonzero(self.keys[slots] != keys)
        if len(new):
            distinct, sample, same = np.unique(keys[new], return_index=True, return_inverse=True)
            text = data.tobytes()
            found = self._ids([text[cuts[i]:cuts[i + 1]].decode() for i in new[sample]])
            sizes = np.fromiter(map(len, found), np.int32, len(found))
            start = self._keep(np.fromiter((i for ids in found for i in ids), self.kind, int(sizes.sum())))
            at = start + np.cumsum(sizes) - sizes
            places[new], lengths[new] = at[same], sizes[same]
            slots = distinct >> np.uint64(64 - SLOTS_BITS)
            # Of pieces that meet in a slot the last stays, in all three arrays.
            self.keys[slots], self.places[slots], self.lengths[slots] = distinct, at, sizes
        before = np.cumsum(lengths) - lengths
        ids = self.ids[np.repeat(places - before, lengths) + np.arange(int(lengths.sum()))]
        if self.used > MOST_IDS:
            self.clear()
        return ids, lengths, cuts

    def _keep(self, ids: np.ndarray) -> int:
        start, self.used = self.used, self.used + len(ids)
        if self.used > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), self.kind)])
        self.ids[start:self.used] = ids
        return start


def _rare_spaces(data: np.ndarray) -> np.ndarray:
    """Where white space other than blanks and line feeds stands."""
    rare = np.zeros(256, bool)
    rare[RARE_SPACES] = True
    found = [np.flatnonzero(rare[data])]
    for lead in {c[0] for c in WIDE_SPACES}:
        at = np.flatnonzero(data == lead)
        for c in WIDE_SPACES:
            if c[0] == lead:
                inside = at[at + len(c) <= len(data)]
                found.append(inside[np.all([data[inside + i] == b for i, b in enumerate(c)], axis=0)])
    return np.concatenate(found)


_encoders: dict[int, Encoder] = {}


def encoder(json: Broadcast) -> Encoder:
    """This worker's encoder for a broadcast tokenizer."""
    key = hash(json.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(json.value)
    return _encoders[key]


def broadcast_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """The tokenizer file ``name`` in ``folder`` (default: TOKENIZER_DIR), for all workers."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
