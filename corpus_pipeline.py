"""From raw documents to training sequences: each stage takes the documents that the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.decontamination import remove_contaminated
from batchlens.llm.near_duplicates import keep_one_of_each_group
from batchlens.llm.packing import pack
from batchlens.llm.quality_classifier import keep_good
from batchlens.llm.repeated_text import remove_repeated_text
from batchlens.llm.tokens import broadcast_tokenizer
from batchlens.session import fresh_dir
from batchlens.sources.tables import table


def good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that look like those labelled good."""
    return keep_good(docs, table(spark, tables_dir, "labels"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One of all documents that share four fifths of their runs of five words."""
    return keep_one_of_each_group(docs)


def new_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 50 words and more that an earlier one has."""
    return remove_repeated_text(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return remove_contaminated(docs, table(spark, tables_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents' tokens, packed in sequences of 1024."""
    return pack(docs, broadcast_tokenizer(spark, "byte_bpe_50k.json"), 0)


STAGES = [
    ("quality classifier", good_text),
    ("near duplicates", one_of_near_copies),
    ("substring dedup", new_passages),
    ("benchmark decontamination", without_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written, and read by the next."""
    folder, docs = fresh_dir(spark, "corpus-pipeline"), table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
