"""Named tables in a folder: ``<root>/<name>.parquet``, or plain text files below ``<root>/<name>/``.

Jobs receive the folder as an argument; only the columns a job uses are read, and filters on
them reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from batchlens.sources.lines import read_text_files

TEXT_LINES = "text_lines"
STOPWORD_LINES = "stopword_lines"
WIKI_DUMP_LINES = "wiki_dump_lines"
RANK_SNAPSHOT_LINES = "rank_snapshot_lines"
LEFT_MATRIX_LINES = "left_matrix_lines"
RIGHT_MATRIX_LINES = "right_matrix_lines"
PERSON_LINES = "person_lines"
MEASURE_LINES = "measure_lines"
CHAIN_MATRIX_LINES = "chain_matrix_lines"

# The columns of tables made from the lines of text files; others have line_id, path and line.
TEXT_LAYOUTS = {
    TEXT_LINES: ["line_id", "path", "offset AS byte_offset", "text", "CAST(NULL AS timestamp) AS loaded_at"],
    STOPWORD_LINES: ["line_id AS line_no", "text"],
    WIKI_DUMP_LINES: ["line_id", "path AS dump_file", "text AS line"],
}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``; without one, the lines of the text files of that name."""
    folder = f"{root.rstrip('/')}/{name}"
    try:
        return spark.read.parquet(f"{folder}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    layout = TEXT_LAYOUTS.get(name, ["line_id", "path", "text AS line"])
    return read_text_files(spark, folder, with_offsets=name == TEXT_LINES).selectExpr(*layout)
