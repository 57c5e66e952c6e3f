"""Relation jobs over Relation A (``person_lines``) and Relation B (``measure_lines``) files.

Every job parses the delivered lines first (:mod:`batchlens.sources.relations`); rows that do
not parse never reach the algebra, and :func:`relation_rejects` reports them. Relation names are
file base names: ``left.csv`` and ``right.csv`` are the two operands of the binary operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchlens.functions import formats
from batchlens.operators import relational as rel
from batchlens.session import fresh_dir
from batchlens.sources import relations as src
from batchlens.sources.sinks import write_lines, write_rejects, write_result
from batchlens.sources.tables import MEASURE_LINES, PERSON_LINES, table

TUPLE = ["id", "name", "age", "weight"]
LEFT_NAME = "left.csv"
RIGHT_NAME = "right.csv"


def _persons(spark: SparkSession, root: str) -> DataFrame:
    return src.read_relation(table(spark, root, PERSON_LINES))


def _named(spark: SparkSession, root: str, name: str) -> DataFrame:
    return _persons(spark, root).filter(F.col("relation") == F.lit(name))


def read_relation(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Accepted Relation A rows: ``line_id, relation, id, name, age, weight``.

    Rejected lines are written as Parquet (``line_id, path, line, reason``) to ``quarantine``, or
    else to a new folder; the job never fails on bad lines.
    """
    lines = table(spark, root, PERSON_LINES)
    write_rejects(lines, src.relation_rejects(lines), quarantine)
    return src.read_relation(lines)


def relation_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Relation A lines that fail parsing: ``line_id, path, line, reason``."""
    return src.relation_rejects(table(spark, root, PERSON_LINES))


def read_measures(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Accepted Relation B rows: ``line_id, id, gender, height``."""
    lines = table(spark, root, MEASURE_LINES)
    write_rejects(lines, src.measure_rejects(lines), quarantine)
    return src.read_measures(lines)


def select_equal(spark: SparkSession, root: str, column="name", value: str = "") -> DataFrame:
    """Rows whose column equals the literal: ``line_id, id, name, age, weight``."""
    rows = _persons(spark, root).drop("relation")
    return rel.select_equal(rows, column, value, key_columns=("line_id",))


def selection_job(spark: SparkSession, root: str, column="age", value: str = "30",
                  output: str | None = None) -> DataFrame:
    """Selected rows plus their ``id,name,age,weight`` line, written to a new folder."""
    chosen = select_equal(spark, root, column, value)
    result = chosen.withColumn("line", formats.comma_record(*TUPLE))
    return write_result(result, "line", output)


def project_column(spark: SparkSession, root: str, column="weight") -> DataFrame:
    """One column per accepted line, duplicates kept: ``line_id, <column>``."""
    rows = _persons(spark, root).select("line_id", *TUPLE)
    name = rel.resolve_column(rows.drop("line_id"), column)
    return rows.select("line_id", name)


def projection_job(spark: SparkSession, root: str, column="age",
                   output: str | None = None) -> DataFrame:
    """One column's typed values, one per line: ``line_id, value``."""
    result = project_column(spark, root, column)
    result = result.select("line_id", F.col(result.columns[1]).alias("value"))
    return write_result(result, formats.text("value"), output)


def project_distinct(spark: SparkSession, root: str, columns: list[str] = ("name", "age")) -> DataFrame:
    """Distinct combinations of the chosen columns."""
    return rel.project_distinct(_persons(spark, root).select(*TUPLE), list(columns))


def distinct_projection_job(spark: SparkSession, root: str, column="name",
                            output: str | None = None) -> DataFrame:
    """Distinct values of one column: ``value``, written one per line to a new folder."""
    rows = _persons(spark, root).select(*TUPLE)
    result = rel.project_distinct(rows, [column])
    result = result.select(F.col(result.columns[0]).alias("value"))
    return write_result(result, formats.text("value"), output)


def project_except(spark: SparkSession, root: str, column="weight") -> DataFrame:
    """All columns but one: ``line_id`` and the others in their order."""
    rows = _persons(spark, root).select("line_id", *TUPLE)
    name = rel.resolve_column(rows.drop("line_id"), column)
    return rows.drop(name)


def equi_join(spark: SparkSession, root: str, on="id") -> DataFrame:
    """``left.csv`` rows joined with ``right.csv`` rows on one column (many-to-many)."""
    left = _named(spark, root, LEFT_NAME).select(*TUPLE)
    right = _named(spark, root, RIGHT_NAME).select(*TUPLE)
    return rel.equi_join(left, right, on)


def natural_join_job(spark: SparkSession, root: str, on="id", left_name: str = LEFT_NAME,
                     output: str | None = None) -> DataFrame:
    """The left file (name matched ignoring case) joined with all other files on one column."""
    rows = _persons(spark, root)
    is_left = F.lower(F.col("relation")) == F.lit(left_name.lower())
    left = rows.filter(is_left).select(*TUPLE)
    right = rows.filter(~is_left).select(*TUPLE)
    result = rel.equi_join(left, right, on)
    return write_result(result, formats.comma_record(*result.columns), output)


def union_all_relations(spark: SparkSession, root: str) -> DataFrame:
    """Bag union of ``left.csv`` and ``right.csv``: ``relation, id, name, age, weight``."""
    return rel.union_all(_named(spark, root, LEFT_NAME).select("relation", *TUPLE),
                         _named(spark, root, RIGHT_NAME).select("relation", *TUPLE))


def intersect_relations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tuples present in both ``left.csv`` and ``right.csv``."""
    return rel.intersect(_named(spark, root, LEFT_NAME).select(*TUPLE),
                         _named(spark, root, RIGHT_NAME).select(*TUPLE))


def intersection_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Each tuple occurring exactly twice over all files, once; comma-separated lines."""
    result = rel.rows_occurring(_persons(spark, root).select(*TUPLE), 2)
    return write_result(result, formats.comma_record(*TUPLE), output)


def difference_relations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``left.csv`` tuples absent from ``right.csv``."""
    return rel.difference(_named(spark, root, LEFT_NAME).select(*TUPLE),
                          _named(spark, root, RIGHT_NAME).select(*TUPLE))


def difference_job(spark: SparkSession, root: str, left_name: str = LEFT_NAME,
                   output: str | None = None) -> DataFrame:
    """Distinct tuples of the named file (case-sensitive) absent from every other file."""
    rows = _persons(spark, root)
    is_left = F.col("relation") == F.lit(left_name)
    result = rel.difference(rows.filter(is_left).select(*TUPLE),
                            rows.filter(~is_left).select(*TUPLE))
    return write_result(result, formats.comma_record(*TUPLE), output)


def person_measure_join(spark: SparkSession, root: str) -> DataFrame:
    """Relation A rows joined with Relation B rows on id: ``id, name, age, weight, gender,
    height``."""
    persons = _persons(spark, root).select(*TUPLE)
    measures = src.read_measures(table(spark, root, MEASURE_LINES)).select("id", "gender",
                                                                             "height")
    return persons.join(measures, "id").select("id", "name", "age", "weight", "gender", "height")


def write_records(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """``line_id, line``: each accepted row rendered as ``id,name,age,weight``.

    Writes to ``output`` (or a fresh folder below the shared folder) and fails if it exists or if
    a field is NULL.
    """
    rows = _persons(spark, root)
    result = rows.select("line_id", formats.comma_record(*TUPLE).alias("line"))
    write_lines(result, "line", output or fresh_dir(spark, "records"))
    return result


def relation_group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows per name over all files, with mean age and weight: ``name, count, mean_age, mean_weight``.

    A NaN weight makes its name's mean NaN.
    """
    return _persons(spark, root).groupBy("name").agg(
        F.count("*").alias("count"), F.avg("age").alias("mean_age"), F.avg("weight").alias("mean_weight"))


def relation_merge_job(spark: SparkSession, root: str, master_name: str = LEFT_NAME,
                       delivery_name: str = RIGHT_NAME, output: str | None = None) -> DataFrame:
    """Bring a master relation up to date by id: ``id, name, age, weight, change``.

    The delivery's row counts where there is one, else the master's, always as a whole; of several
    rows of an id on one side, the one with the largest line_id. ``change`` is ``inserted``, ``updated``
    or ``unchanged``, by parsed values: NaN equals NaN. The merged rows are written as
    ``id,name,age,weight`` lines. Both sides meet in one aggregation by id, without a join.
    """
    def latest(relation: str):
        return F.max_by(F.when(F.col("relation") == relation, F.struct("name", "age", "weight")),
                        F.when(F.col("relation") == relation, F.col("line_id")))
    sides = (_persons(spark, root).filter(F.col("relation").isin(master_name, delivery_name))
             .groupBy("id").agg(latest(master_name).alias("old"), latest(delivery_name).alias("new")))
    change = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "unchanged")
              .when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("updated"))
    result = sides.select("id", F.coalesce("new", "old").alias("row"), change.alias("change")).select(
        "id", "row.*", "change")
    return write_result(result, formats.comma_record(*TUPLE), output)


def join_declared(left: DataFrame, right: DataFrame, left_schema: StructType, right_schema: StructType,
                  on: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Join two relations given as lines (``line_id, path, line``) of any declared schemas.

    One row per pair of a left and a right line with the same value in the column ``on``: the left
    one's other columns, the key, the right one's. The rows are also written as comma-separated lines
    to ``output``, and rejected lines with their reason as Parquet to ``quarantine``; each goes to a new
    folder where none is given.
    """
    parsed = [src.parse_lines(lines.select("line_id", "path", "line"), schema)
              for lines, schema in ((left, left_schema), (right, right_schema))]
    write_rejects(left.select("line_id").union(right.select("line_id")),
                  rel.union_all(*map(src.rejected, parsed)), quarantine)
    result = rel.equi_join(*[src.accepted(side).select("row.*") for side in parsed], on)
    return write_result(result, formats.comma_record(*result.columns), output)


def declared_schema_join_job(spark: SparkSession, root: str, left: str, right: str, left_schema: str,
                             right_schema: str, on: str, output: str | None = None,
                             quarantine: str | None = None) -> DataFrame:
    """:func:`join_declared` for the lines of the tables or folders ``left`` and ``right`` below ``root``.

    Schemas read like ``id bigint, name string``.
    """
    return join_declared(table(spark, root, left), table(spark, root, right), StructType.fromDDL(left_schema),
                         StructType.fromDDL(right_schema), on, output, quarantine)
