"""Relations with declared schemas, the keyed merge and statistics by name."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.types import StructType

from batchlens.plans import relation_jobs
from batchlens.sources.relations import parse_lines

SHOPS, SALES = "id bigint, town string", "shop bigint, id bigint, price double, paid boolean"


def lines(spark, texts: list[str], path: str = "/in/t.csv"):
    return spark.createDataFrame([(n, path, t) for n, t in enumerate(texts)], "line_id long, path string, line string")


def test_parse_lines(spark):
    parsed = parse_lines(lines(spark, ["1,a,2.5,true", " 2 ,,NaN,yes,extra,,", "3,b", "x,b,1,true", "4,b,,true", "",
                                       "9999999999,c,1e3,TRUE,\r", "5,d,1,"]), StructType.fromDDL(
        "id bigint, line string, price double, reason boolean"))
    found = {r.line_id: (r.reason, r.row) for r in parsed.collect()}
    assert {n: reason for n, (reason, _) in found.items()} == {
        0: None, 1: None, 2: "short_row", 3: "bad_number", 4: "bad_number", 5: "short_row", 6: None, 7: "short_row"}
    assert tuple(found[0][1]) == (1, "a", 2.5, True)
    assert found[1][1].line == "" and math.isnan(found[1][1].price) and found[1][1].reason is False
    assert tuple(found[6][1]) == (9999999999, "c", 1000.0, True)
    with pytest.raises(ValueError, match="day"):
        parse_lines(lines(spark, []), StructType.fromDDL("day date"))


def test_join_declared(spark, scratch):
    shops = lines(spark, ["1,Bern", "1,Basel", "2,", "3,Genf", "no,Chur"])
    sales = lines(spark, ["1,10,5,true", "1,11,7.25,no", "2,12,1,true", "9,13,1,true", "3,14"])
    found = relation_jobs.join_declared(
        shops, sales, StructType.fromDDL(SHOPS.replace("id", "shop")),
        StructType.fromDDL(SALES), "shop", f"{scratch}/out", f"{scratch}/rejects")
    assert found.columns == ["town", "shop", "id", "price", "paid"]
    expected = ["Basel,1,10,5.0,true", "Basel,1,11,7.25,false", "Bern,1,10,5.0,true", "Bern,1,11,7.25,false"]
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out").collect()) == expected
    assert found.count() == 4
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert {(r.line, r.reason) for r in rejects.collect()} == {
        ("2,", "short_row"), ("no,Chur", "bad_number"), ("3,14", "short_row")}


def test_join_of_text_folders(spark, tmp_path):
    for name, text in (("shops", "1,Bern\r\n2,Chur\n"), ("sales", "1,7,2.5,true\n")):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part 1.csv").write_text(text, newline="")
    found = relation_jobs.declared_schema_join_job(
        spark, str(tmp_path), "shops", "sales", "shop bigint, town string", SALES, "shop")
    assert [tuple(r) for r in found.collect()] == [("Bern", 1, 7, 2.5, True)]


def persons(spark, tmp_path, rows: list[tuple[str, str]]) -> str:
    spark.createDataFrame([(n, f"/d/{file}", line) for n, (file, line) in enumerate(rows)],
                          "line_id long, path string, line string").write.parquet(f"{tmp_path}/person_lines.parquet")
    return str(tmp_path)


def test_merge(spark, tmp_path):
    root = persons(spark, tmp_path, [
        ("left.csv", "1,ann,20,50"), ("left.csv", "1,ann,21,50"), ("left.csv", "2,bob,30,NaN"), ("left.csv", "3,cy,40,70"),
        ("left.csv", "4,dee,5,6"), ("right.csv", "5,eve,1,2"), ("right.csv", "4,,5,6"), ("right.csv", "1,ann,21,50.0"),
        ("right.csv", "2,bob,30,NaN"), ("Left.csv", "6,no,1,1"), ("right.csv", "3,bad,x,1"), ("right.csv", "5,Eve,1,2")])
    found = relation_jobs.relation_merge_job(spark, root, output=f"{tmp_path}/merged")
    assert found.columns == ["id", "name", "age", "weight", "change"]
    assert sorted(map(str, map(tuple, found.collect()))) == [
        "(1, 'ann', 21, 50.0, 'unchanged')", "(2, 'bob', 30, nan, 'unchanged')", "(3, 'cy', 40, 70.0, 'unchanged')",
        "(4, '', 5, 6.0, 'updated')", "(5, 'Eve', 1, 2.0, 'inserted')"]
    written = [r.value for r in spark.read.text(f"{tmp_path}/merged").collect()]
    assert sorted(written) == ["1,ann,21,50.0", "2,bob,30,NaN", "3,cy,40,70.0", "4,,5,6.0", "5,Eve,1,2.0"]
    (tmp_path / "again").mkdir()
    again = persons(spark, tmp_path / "again", [("left.csv", line) for line in written] + [
        ("right.csv", "5,Eve,1,2"), ("right.csv", "4,,5,6"), ("right.csv", "2,bob,30,NaN")])
    merged = relation_jobs.relation_merge_job(spark, again)
    assert {r.change for r in merged.collect()} == {"unchanged"} and merged.count() == 5


def test_group_stats(spark, tmp_path):
    root = persons(spark, tmp_path, [("a.csv", "1,ann,20,50"), ("b.csv", "1,ann,20,50"), ("a.csv", "2,ann,23,NaN"),
                                     ("a.csv", "3,,1,2"), ("a.csv", "4,,4,2.5"), ("a.csv", "5,Ann,1,x")])
    found = {r.name: tuple(r)[1:] for r in relation_jobs.relation_group_stats(spark, root).collect()}
    assert found[""] == (2, 2.5, 2.25) and found["ann"][:2] == (3, 21.0) and math.isnan(found["ann"][2]) and len(found) == 2
