"""Letter-token positions and word co-occurrence within a token window.

A file is one document. Its letter tokens are numbered ``0..n-1`` across lines in offset order.
With ``w = min(window, 20)``, positions ``i < j`` pair when ``j - i < w``; by default only
``i <= max(0, n - w + 1)`` takes part (at the end of a file only one more token gets its pairs),
and ``full_tail=True`` drops that bound. ``w <= 1`` gives no pairs.

Plan (:func:`lines_with_following`): each line is tokenized where it is read, and its tokens are
shuffled once, joined to one string, by ``(path, block)`` with ``block = offset // 1 MiB``, so a file
holding a large share of the corpus still spreads over many tasks. Two branches read that one shuffle
(both use all of its columns, so Spark reuses the exchange):

* per block, a small summary -- its token count and its first ``w - 1`` tokens -- is aggregated
  without a further shuffle and turned, per file, into the block's starting position, the
  file's token count and the ``w - 1`` tokens that follow the block;
* the lines of each block are sorted once; in that order re-delivered copies are dropped (a copy
  sits next to its original), tokens are counted up to each line, and each line gets the first
  ``w - 1`` tokens of the lines after it.

Joined with the (small) block summaries, every line knows its starting position and the tokens
that follow it, so all pairs -- inside a line or across line breaks -- come from array slices of
one row, with no join on positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.text import letter_tokens as letters_expr
from batchlens.session import ensure_checkpoint_dir

MAX_WINDOW = 20
# Lines are grouped into blocks of this many bytes of file offset; a block is the unit one task
# orders.
BLOCK_BYTES = 1 << 20


def effective_window(window: int) -> int:
    """The window actually used: at most 20 tokens."""
    return min(int(window), MAX_WINDOW)


def _block_summaries(shuffled: DataFrame, reach: int) -> DataFrame:
    """``path, block, block_start, file_total, after`` for blocks holding tokens.

    ``after`` is the first ``reach`` tokens of the file after the block. A block's lines are
    collected as a set (copies are identical rows, so they collapse), which is bounded by the
    block's bytes.
    """
    entry = F.when(F.col("ntok") > 0, F.struct(
        "offset", "line_id", F.col("ntok").alias("n"),
        F.slice(F.split("joined", " ", reach + 1), 1, reach).alias("head")))
    blocks = (shuffled.groupBy("path", "block")
              .agg(F.array_sort(F.collect_set(entry)).alias("lines")))
    blocks = blocks.select(
        "path", "block",
        F.aggregate("lines", F.lit(0).cast("long"), lambda acc, x: acc + x["n"]).alias("items"),
        F.slice(F.flatten(F.transform(F.slice("lines", 1, reach), lambda x: x["head"])),
                1, reach).alias("head"),
    ).filter(F.col("items") > 0)
    in_file = Window.partitionBy("path").orderBy("block")
    return blocks.select(
        "path", "block",
        F.coalesce(F.sum("items").over(in_file.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("long").alias("block_start"),
        F.sum("items").over(Window.partitionBy("path")).cast("long").alias("file_total"),
        F.slice(F.flatten(F.collect_list("head").over(in_file.rowsBetween(1, reach))),
                1, reach).alias("after"),
    )


def numbered_lines(raw: DataFrame, window: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The letter tokens of each line, with as many after it as a window of ``window`` reaches."""
    return lines_with_following(raw, effective_window(window) - 1, letters_expr, block_bytes)


def lines_with_following(raw: DataFrame, reach: int, tokenize: Callable[[str], Column],
                         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Lines holding tokens, once each: ``line_id, path, offset, tokens, ntok, start, file_total, follow``.

    ``start`` is the file position of the line's first token, ``file_total`` the file's token
    count and ``follow`` the first ``reach`` tokens after the line in its file (fewer at the end).
    The tokens that ``tokenize`` finds must not hold blanks.
    """
    reach = max(reach, 1)
    shuffled = raw.select(
        "line_id", "path", F.col("byte_offset").alias("offset"),
        # Non-nullable, so both branches below keep identical plans and share the shuffle.
        F.coalesce(F.floor(F.col("byte_offset") / F.lit(block_bytes)).cast("long"),
                   F.lit(0).cast("long")).alias("block"),
        # An array takes about twice the shuffled bytes of a string, so tokens are split after the shuffle.
        F.array_join(tokenize("text"), " ").alias("joined"),
        F.size(tokenize("text")).cast("long").alias("ntok"),
    ).filter(F.col("path").isNotNull()).repartition("path", "block")
    summaries = _block_summaries(shuffled, reach)

    in_block = Window.partitionBy("path", "block").orderBy("offset", "line_id")
    once = (shuffled.withColumn("prev", F.lag("line_id").over(in_block))
            .filter(F.col("prev").isNull() | (F.col("prev") != F.col("line_id")))
            .filter(F.col("ntok") > 0)
            .withColumn("tokens", F.split("joined", " ")))
    lines = once.select(
        "line_id", "path", "offset", "block", "tokens", "ntok",
        F.coalesce(F.sum("ntok").over(in_block.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("long").alias("local_start"),
        F.flatten(F.collect_list(F.slice("tokens", 1, reach))
                  .over(in_block.rowsBetween(1, reach))).alias("next_in_block"),
    )
    return lines.join(summaries, ["path", "block"]).select(
        "line_id", "path", "offset", "tokens", "ntok",
        (F.col("block_start") + F.col("local_start")).alias("start"),
        "file_total",
        F.slice(F.concat("next_in_block", F.coalesce("after", F.array().cast("array<string>"))),
                1, reach).alias("follow"),
    )


def letter_tokens(raw: DataFrame) -> DataFrame:
    """``path, pos, word``: letter tokens numbered across each file from 0."""
    lines = numbered_lines(raw)
    return lines.select("path", "start", F.posexplode("tokens").alias("k", "word")).select(
        "path", (F.col("start") + F.col("k")).cast("long").alias("pos"), "word")


def _pair_sources(raw: DataFrame, window: int, full_tail: bool) -> DataFrame:
    """``path, start, reach, sources``: the first ``sources`` tokens of ``reach`` pair with those after them."""
    lines = numbered_lines(raw, window)
    if full_tail:
        sources = F.col("ntok")
    else:
        # Positions start .. bound of this line are pair sources.
        bound = F.greatest(F.lit(0), F.col("file_total") - F.lit(effective_window(window) - 1))
        sources = F.least(F.col("ntok"), F.greatest(F.lit(0), bound - F.col("start") + 1))
    return lines.select("path", "start", F.concat("tokens", "follow").alias("reach"), sources.alias("sources")) \
        .filter(F.col("sources") > 0)


def window_pairs(raw: DataFrame, window: int = 2, full_tail: bool = False) -> DataFrame:
    """``path, pos, word, neighbor, distance`` for every pair inside the window."""
    w = effective_window(window)
    lines = _pair_sources(raw, window, full_tail)
    if w <= 1:
        return lines.select(
            "path", F.lit(0).cast("long").alias("pos"), F.lit("").alias("word"),
            F.lit("").alias("neighbor"), F.lit(0).alias("distance")).filter(F.lit(False))
    # Each source k of the line pairs with reach[k + d], d = 1 .. w-1; built as one array per
    # line, so no row ever carries a copy of the whole line.
    per_line = F.flatten(F.transform(
        F.sequence(F.lit(0), F.col("sources").cast("int") - 1),
        lambda k: F.transform(
            F.sequence(F.lit(1), F.lit(w - 1)),
            lambda d: F.struct(k.alias("k"), d.alias("distance"),
                               F.get(F.col("reach"), k).alias("word"),
                               F.get(F.col("reach"), k + d).alias("neighbor")))))
    pairs = lines.select("path", "start", F.inline(per_line))
    return pairs.filter(F.col("neighbor").isNotNull()).select(
        "path", (F.col("start") + F.col("k")).cast("long").alias("pos"), "word", "neighbor",
        F.col("distance").cast("int").alias("distance"))


def _counted_pairs(window: int):
    """Unordered pairs inside the window, counted for each batch of lines with ``reach`` and ``sources``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("reach").flatten().dictionary_encode()
            order = pc.sort_indices(words.dictionary)
            names, place = words.dictionary.take(order), np.empty(len(order), np.int64)
            place[order.to_numpy()] = np.arange(len(order))
            codes = place[words.indices.to_numpy()]  # ascend as the words do
            lengths = batch.column("reach").value_lengths().to_numpy()
            left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))  # tokens of the line from here on
            source = np.repeat(lengths - batch.column("sources").to_numpy(), lengths) < left
            pairs = [np.zeros(0, np.int64)]
            for distance in range(1, min(window, len(codes))):
                inside = source[:-distance] & (left[:-distance] > distance)
                one, other = codes[:-distance][inside], codes[distance:][inside]
                pairs.append(np.minimum(one, other) * len(names) + np.maximum(one, other))
            pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
            first, second = np.divmod(pairs, max(len(names), 1))
            pair = pc.binary_join_element_wise(names.take(pa.array(first)), names.take(pa.array(second)), " ")
            yield pa.record_batch([pair, pa.array(counts, pa.int64())], names=["pair", "count"])
    return run


def cooccurrence(raw: DataFrame, window: int = 2, full_tail: bool = False) -> DataFrame:
    """Unordered pair counts: ``word_a, word_b, count`` with ``word_a <= word_b`` (binary).

    Each batch of lines is counted where it is read, so that no pair becomes a row of its own. Until the
    counts are summed, a pair is one string, its words parted by a blank, which is smaller to shuffle than two.
    """
    return (_pair_sources(raw, window, full_tail).select("reach", "sources")
            .mapInArrow(_counted_pairs(effective_window(window)), "pair string, count long")
            .groupBy("pair").agg(F.sum("count").alias("count"))
            .select(F.substring_index("pair", " ", 1).alias("word_a"),
                    F.substring_index("pair", " ", -1).alias("word_b"), "count"))


def top_neighbors(counts: DataFrame, k: int = 5) -> DataFrame:
    """``word, position, neighbor, count``: each word's ``k`` most frequent co-occurring words.

    Each unordered count is read once and turned into both of its directions by one generator
    (a pair of equal words only once). Ranked by count descending, ties by neighbour; the
    ``row_number() <= k`` filter lets Spark keep only ``k`` rows per word in each task before the
    shuffle (window group limit).
    """
    forward = F.struct(F.col("word_a").alias("word"), F.col("word_b").alias("neighbor"))
    backward = F.struct(F.col("word_b").alias("word"), F.col("word_a").alias("neighbor"))
    directions = F.when(F.col("word_a") == F.col("word_b"), F.array(forward)).otherwise(
        F.array(forward, backward))
    both = counts.select(F.explode(directions).alias("d"), "count").select(
        "d.word", "d.neighbor", "count")
    w = Window.partitionBy("word").orderBy(F.desc("count"), "neighbor")
    return (both.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= k)
            .select("word", F.col("position").cast("int").alias("position"), "neighbor",
                    "count"))


def relative_frequency(pairs: DataFrame) -> DataFrame:
    """``word, neighbor, count, share``: share of each follower among all followers of a word.

    The pair counts are needed twice (as rows and for the per-word totals), so they are
    checkpointed once to the session's shared folder and both uses read that copy. Totals are an
    aggregate of the counts (one row per word), and the join of the two stays skew-proof: a word
    with very many followers meets a single total row, which adaptive execution can split.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    counts = (pairs.groupBy("word", "neighbor").agg(F.count("*").alias("count"))
              .checkpoint(eager=True))
    totals = counts.groupBy("word").agg(F.sum("count").alias("followers"))
    return (counts.join(totals, "word")
            .select("word", "neighbor", "count",
                    (F.col("count") / F.col("followers")).alias("share")))
