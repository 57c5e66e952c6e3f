"""All branches of reply trees as lists of chat messages, ranked by the readers' scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.llm.chat_format import reply_paths
from batchlens.sources.tables import table
from batchlens.working_tables import WorkingTables


def ranked_branches(messages: DataFrame) -> DataFrame:
    """One row per branch: ``conv_id, position, leaf_id, messages`` (role and text from the opening one on).

    ``messages`` has ``conv_id, message_id, parent_id, role, text, score``. A message without parent opens a
    tree, and a branch leads from it to a message without replies. Messages that no branch reaches are
    left out: their parent is missing, or they reply to each other in a ring. Null and empty texts stay.
    Two branches rank by the first messages in which they differ: higher scores first, null last, then
    the smaller id.

    Branches are sorted over all tasks and numbered there, so one very large conversation doesn't have to
    fit a task.
    """
    tables = WorkingTables(messages.sparkSession, "branches")
    nodes = tables.save("messages", messages.select(
        F.struct("conv_id").alias("tree"), F.col("message_id").alias("node"), F.col("parent_id").alias("parent"),
        "role", "text", "score"))
    said = reply_paths(nodes, tables).join(nodes, ["tree", "node"])
    message = F.struct((-F.col("up")).alias("at"), F.struct(
        F.col("score").isNull().alias("unscored"), (-F.col("score")).alias("less"), "node").alias("key"),
        F.struct("role", "text").alias("message"), F.col("parent").isNull().alias("opens"))
    branches = said.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(message)).alias("path")) \
        .filter(F.col("path")[0]["opens"])
    placed = tables.save("sorted", branches.select(
        "tree.conv_id", F.col("leaf").alias("leaf_id"), F.col("path.key").alias("key"),
        F.col("path.message").alias("messages")).orderBy("conv_id", "key").withColumn(
        "at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)).drop("key"))
    parts = placed.groupBy("conv_id", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return placed.join(parts, ["conv_id", "part"]).select(
        "conv_id", (F.col("before") + F.col("at") - F.col("first") + 1).cast("int").alias("position"), "leaf_id", "messages")


def reply_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every branch of the conversations in ``reply_messages``."""
    return ranked_branches(table(spark, tables_dir, "reply_messages"))
