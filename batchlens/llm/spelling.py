"""Spelling variants: words one character apart, and the more common form that each stands for.

Every prefix of a word is a node of a trie, and every suffix one of a trie of reversed words. A word
with one character left out is a pair of nodes, the prefix before the gap and the suffix after it.
Words with a common pair differ in that character alone. A word's own two halves at any place are such a
pair as well; it is shared with the words that have one more character there. So two integers stand
for each place of a word, and near words meet in one shuffle, with none missed.

Nodes are numbered by a hash of their path, 64 bits each, so that no task needs a whole trie.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.working import ship_package
from batchlens.working_tables import WorkingTables

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
MOST_COUNTED = 1 << 20  # distinct words that a task counts before it hands them on


def _count(respell: Callable[[int | None, str], str]):
    def handed_on(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = Counter(word.translate(LOWER) for word in LETTERS.findall(text.as_py() or ""))
                for word, n in found.items():
                    counts[respell(doc_id, word)] += n
                if len(counts) > MOST_COUNTED:
                    yield handed_on(counts)
                    counts.clear()
        yield handed_on(counts)
    return run


def as_written(doc_id: int | None, word: str) -> str:
    return word


def count_words(documents: DataFrame, respell: Callable[[int | None, str], str] = as_written) -> DataFrame:
    """``word, n``: runs of Latin letters in all whole texts, with A-Z in lower case.

    ``respell`` may change a word, given the document's id; null texts have no words.
    """
    ship_package(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(_count(respell), "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def _node_pairs(word: Column) -> Column:
    """(front, back, longer, last): the pairs of trie nodes under which ``word`` meets its near words.

    ``longer`` marks pairs with a character left out. Leaving out any of several equal characters in a
    row gives the same word; ``last`` marks the last of them, so that each such word is met once.
    """
    def pair(at: Column, skipped: int) -> list[Column]:
        return [F.xxhash64(F.substr(word, F.lit(1), at)).alias("front"),
                F.xxhash64(F.substr(word, at + 1 + skipped)).alias("back")]
    whole = F.transform(F.sequence(F.lit(0), F.length(word)), lambda at: F.struct(
        *pair(at, 0), F.lit(False).alias("longer"), F.lit(False).alias("last")))
    gaps = F.transform(F.sequence(F.lit(0), F.length(word) - 1), lambda at: F.struct(
        *pair(at, 1), F.lit(True).alias("longer"),
        (F.substr(word, at + 1, F.lit(1)) != F.substr(word, at + 2, F.lit(1))).alias("last")))
    return F.concat(whole, gaps)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, nearest``: how many words are one character away, and the most common of them.

    ``words`` has distinct, non-empty ``word`` and ``n``. ``nearest`` is a struct (less, word) with ``less``
    the negative count; the smallest word of equally common ones. Words without near ones are left out.

    All words of a pair differ in one character, so a group has at most one for each character of the
    alphabet, besides the one word without it. Each word takes its numbers from the group's sorted list;
    pairs of words are never written out.
    """
    entry = F.struct((-F.col("n")).alias("less"), "word", "last")
    groups = words.select("word", "n", F.inline(_node_pairs(F.col("word")))).groupBy("front", "back").agg(
        F.array_sort(F.collect_list(F.when(F.col("longer"), entry))).alias("longer"),
        F.max(F.when(~F.col("longer"), entry)).alias("whole")).filter(
        (F.size("longer") > 1) | ((F.size("longer") == 1) & F.col("whole").isNotNull()))

    def name(found: Column) -> Column:
        return F.when(found.isNotNull(), F.struct(found["less"].alias("less"), found["word"].alias("word")))

    def numbers(member: Column) -> Column:
        shorter = F.when(member["last"], F.col("whole"))
        other = F.when(F.get("longer", F.lit(0))["word"] == member["word"], F.get("longer", F.lit(1))).otherwise(
            F.get("longer", F.lit(0)))
        return F.struct(member["word"].alias("word"),
                        (F.size("longer") - 1 + shorter.isNotNull().cast("int")).alias("n_near"),
                        F.least(name(other), name(shorter)).alias("nearest"))

    one_more = F.filter("longer", lambda member: member["last"])
    of_whole = F.struct(F.col("whole.word").alias("word"), F.size(one_more).alias("n_near"),
                        name(F.get(one_more, F.lit(0))).alias("nearest"))
    members = F.concat(F.transform("longer", numbers), F.array(of_whole))
    return groups.select(F.inline(members)).filter("word IS NOT NULL AND n_near > 0").groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest"))


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``words`` (``word, n``, distinct).

    ``form`` is the most common word one character away, if it is at least ``times`` as common, else null.
    ``root`` is the last word when forms are followed from word to word. Counts at least double on the
    way, so this takes few steps, and each step doubles the distance.
    """
    tables = WorkingTables(words.sparkSession, "spelling")
    words = tables.save("words", words.select("word", "n"))
    near = words.join(near_words(words), "word", "left")
    follows = -F.col("nearest.less") >= F.col("n") * times
    forms = tables.save("forms", near.select(
        "word", F.when(follows, F.col("nearest.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(follows, -F.col("nearest.less")).alias("form_n")))
    roots, step = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step += 1
        moved = tables.save(f"roots-{step}", roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
