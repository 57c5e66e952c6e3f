"""Chat formatting: every branch of a reply tree as one conversation to train on.

Messages name the message that they reply to. Self-joins double the distance between a message and
the ancestors that it knows, so all paths from a root to its leaves are found in a number of joins
that grows with the logarithm of the longest. Branches are ranked by score, and each chosen one is
written as one text, with the spans that a model should learn to write. All of it is Spark SQL.

A turn reads ``<|start|>role<|message|>text<|end|>`` and a line feed. Inside roles and texts a
backslash goes into each ``<|``, and one more where backslashes stand there already, so that markers
are told from text, and every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.working_tables import WorkingTables


START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """``text`` without the two characters that open a marker."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_paths(messages: DataFrame, tables: WorkingTables) -> DataFrame:
    """(tree, leaf, node, up): every message on the way from each leaf up to its root.

    ``messages`` has ``tree``, ``node`` and ``parent``. A parent that isn't there makes a root.
    Messages whose parents lead in a circle have no root, and neither have replies to them: they
    are on no path. As soon as a step finds no further message near its root, only such are left.
    """
    nodes = messages.select("tree", "node")
    jumps = tables.save("jumps-0", messages.select("tree", "node", F.col("parent").alias("to")).join(
        nodes.withColumnRenamed("node", "to"), ["tree", "to"], "left_semi").select("tree", "node", "to"))
    replied = jumps.select("tree", F.col("to").alias("node")).distinct()
    paths = tables.save("paths-0", nodes.join(replied, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up")))
    def replies_left() -> int:
        return jumps.select("tree", "node").distinct().count()

    step, before, left = 0, None, replies_left()
    while left and left != before:
        further = tables.save(f"paths-{step + 1}", paths.join(jumps, ["tree", "node"]).select(
            "tree", "leaf", F.col("to").alias("node"), (F.col("up") + (1 << step)).alias("up")))
        paths = paths.union(further)
        doubled = jumps.select("tree", "node", F.col("to").alias("by")).join(
            jumps.withColumnRenamed("node", "by"), ["tree", "by"]).select("tree", "node", "to")
        step += 1
        jumps = tables.save(f"jumps-{step}", doubled)
        before, left = left, replies_left()
    if left:
        paths = paths.join(jumps.select("tree", F.col("node").alias("leaf")), ["tree", "leaf"], "left_anti")
    return paths


def format_trees(messages: DataFrame, branches: int | None = None, learn: str = "assistant") -> DataFrame:
    """The best branches of each reply tree, one conversation each.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Columns: ``tree_id``, ``leaf_id``, ``score`` (mean of the branch's messages), ``rank`` (1 is the
    best; equals by leaf), ``n_turns``, ``formatted``, and ``learn_spans``, (start, length) in
    characters of the texts by the role ``learn``. ``branches`` keeps so many per tree, None all.
    A null role or text is empty and a null score 0. Messages without id can't be placed and are
    left out; of repeated ids the first by role and text counts. Null is a tree id like others.
    """
    tables = WorkingTables(messages.sparkSession, "chat")
    source = tables.save("messages", messages.filter("message_id IS NOT NULL").groupBy(
        F.struct("tree_id").alias("tree"), F.col("message_id").alias("node")).agg(F.min(F.struct(
            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
            F.col("parent_id").alias("parent"), F.coalesce("score", F.lit(0)).cast("double").alias("score"))).alias("m"))
        .select("tree", "node", "m.*"))
    turns = reply_paths(source, tables).join(source.drop("parent"), ["tree", "node"])
    path = ["tree", "leaf"]
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE))
    body = escape(F.col("text"))
    turns = turns.select(*path, "up", "score", "role", head.alias("head"), body.alias("body")) \
        .withColumn("turn", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy(*path).orderBy(F.desc("up"))
    turns = turns.withColumn("start", F.sum(F.length("turn")).over(before) - F.length("turn") + F.length("head"))
    span = F.when(F.col("role") == learn, F.struct(F.col("start"), F.length("body").cast("long").alias("length")))
    whole = turns.groupBy(*path).agg(
        F.avg("score").alias("score"), F.count("*").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "turn", span.alias("span")))).alias("turns"))
    ranked = whole.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
    if branches is not None:
        ranked = ranked.filter(F.col("rank") <= branches)
    return ranked.select(
        "tree.tree_id", F.col("leaf").alias("leaf_id"), "score", "rank", "n_turns",
        F.array_join("turns.turn", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("learn_spans"))


def turns_as_replies(conversations: DataFrame) -> DataFrame:
    """Rows by turn as reply trees: each turn replies to the one before it.

    Of turns with the same number, or none, those with the smaller role and text come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    return conversations.select(
        F.col("conv_id").alias("tree_id"), number.alias("message_id"), (number - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def read_turns(formatted: str) -> Column:
    """The (role, text) turns that a formatted conversation was made from."""
    def turn(part: Column) -> Column:
        return F.struct(
            unescape(F.substring_index(part, MESSAGE, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(part, MESSAGE, -1), END, 1)).alias("text"))
    return F.transform(F.filter(F.split(formatted, r"<\|start\|>"), lambda p: p != ""), turn)


def read_learned(formatted: str, spans: str) -> Column:
    """All text inside ``spans``, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(
        F.col(formatted), s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats ``conversations`` (conv_id, turn, role, text) and digests what can be read back."""
    said = F.array_join(F.transform(read_turns("formatted"), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = read_learned("formatted", "learn_spans")
    return format_trees(turns_as_replies(conversations)).select(
        F.col("tree_id").alias("conv_id"), F.size(read_turns("formatted")).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
