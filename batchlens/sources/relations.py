"""Relation files: unquoted comma-separated lines parsed by position.

Relation A lines are ``id,name,age,weight``; Relation B lines are ``id,gender,height``; any other
schema can be declared. A line is split on commas, trailing empty fields are dropped and fields past
the schema are ignored. Numbers may carry surrounding spaces; texts are kept exactly (``""`` stays
``""``). Lines that do not parse are not dropped silently: :func:`parse_lines` tags each with a
``reason`` so a job can write accepted rows and a quarantine table from one scan.

The CSV reader is avoided on purpose: it turns ``""`` into NULL and handles extra fields and
short rows differently.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from batchlens.functions.text import base_name

# A decimal integer, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal or exponent number, optionally signed, or NaN.
DOUBLE_PATTERN = r"^[+-]?(NaN|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"

RELATION_A = StructType([
    StructField("id", IntegerType()), StructField("name", StringType()),
    StructField("age", IntegerType()), StructField("weight", DoubleType()),
])
RELATION_B = StructType([
    StructField("id", IntegerType()), StructField("gender", BooleanType()),
    StructField("height", DoubleType()),
])


def split_fields(line) -> Column:
    """Comma-separated fields with trailing empty fields dropped."""
    col = F.col(line) if isinstance(line, str) else line
    return F.split(F.regexp_replace(col, r",+\z", ""), ",", -1)


def parse_int(field: Column) -> Column:
    """A 32-bit integer from a decimal field with optional surrounding spaces, else NULL."""
    t = F.trim(field)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_long(field: Column) -> Column:
    """A 64-bit integer from a decimal field with optional surrounding spaces, else NULL."""
    t = F.trim(field)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def parse_double(field: Column) -> Column:
    """A double from a decimal, exponent or NaN field with optional surrounding spaces, else NULL."""
    t = F.trim(field)
    return F.when(t.rlike(DOUBLE_PATTERN), t.try_cast("double"))


def parse_bool(field: Column) -> Column:
    """True exactly when the field is ``true`` ignoring case; anything else is false."""
    return F.lower(field) == F.lit("true")


PARSERS = {StringType(): lambda field: field, BooleanType(): parse_bool, DoubleType(): parse_double,
           IntegerType(): parse_int, LongType(): parse_long}


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Each line as a ``row`` of ``schema``, with a ``reason``: NULL, or why the line was rejected.

    Input: ``line_id, path, line``. Output: ``line_id, path, line, relation, row, reason``, where
    ``relation`` is the file's base name and ``reason`` is ``short_row`` (fewer fields than the schema
    has) or ``bad_number`` (a number does not parse, or is empty). Columns may be strings, booleans,
    doubles, and integers of 32 or 64 bits.
    """
    unknown = [f.name for f in schema if f.dataType not in PARSERS]
    if unknown:
        raise ValueError(f"can't parse the types of {unknown}; use string, boolean, double, int or bigint")
    fields = split_fields("line")
    values = [PARSERS[f.dataType](F.get(fields, at)) for at, f in enumerate(schema)]
    enough = F.size(fields) >= len(schema)
    numbers = [v.isNull() for v, f in zip(values, schema) if f.dataType not in (StringType(), BooleanType())]
    reason = F.when(~enough, F.lit("short_row")).when(reduce(or_, numbers, F.lit(False)), F.lit("bad_number"))
    row = F.struct(*[F.when(enough, v).alias(f.name) for v, f in zip(values, schema)])
    return lines.select("line_id", "path", "line", base_name("path").alias("relation"),
                        row.alias("row"), reason.alias("reason"))


def accepted(parsed: DataFrame) -> DataFrame:
    """The rows of :func:`parse_lines` that parsed."""
    return parsed.filter(F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected lines: ``line_id, path, line, reason``."""
    return parsed.filter(F.col("reason").isNotNull()).select("line_id", "path", "line", "reason")


def read_relation(lines: DataFrame) -> DataFrame:
    """Accepted Relation A rows: ``line_id, relation, id, name, age, weight``."""
    return accepted(parse_lines(lines, RELATION_A)).select("line_id", "relation", "row.*")


def relation_rejects(lines: DataFrame) -> DataFrame:
    """Rejected Relation A lines: ``line_id, path, line, reason``."""
    return rejected(parse_lines(lines, RELATION_A))


def read_measures(lines: DataFrame) -> DataFrame:
    """Accepted Relation B rows: ``line_id, id, gender, height``.

    ``gender`` is true exactly when the field equals ``true`` ignoring case, so ``yes``, ``1``,
    ``no`` and an empty field are false; a cast would wrongly accept some of them.
    """
    return accepted(parse_lines(lines, RELATION_B)).select("line_id", "row.*")


def measure_rejects(lines: DataFrame) -> DataFrame:
    """Rejected Relation B lines: ``line_id, path, line, reason``."""
    return rejected(parse_lines(lines, RELATION_B))
