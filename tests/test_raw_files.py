"""Reading landed files: every line is a document with its own number."""

from __future__ import annotations

from chainloom.operators.documents import parse_documents
from chainloom.sources.raw_blocks import read_text_objects


def test_lines_are_numbered_in_order_across_splits(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text("".join(f'{{"n": {i}}}\n' for i in range(2000)))
    (tmp_path / "b.json").write_text("{}")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_text_objects(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    numbered = {r["line_no"]: r["body"] for r in rows if r["path"].endswith("a.jsonl")}
    assert numbered == {i: f'{{"n": {i}}}' for i in range(2000)}
    assert [r["line_no"] for r in rows if r["path"].endswith("b.json")] == [0]


def test_only_a_body_of_one_value_is_a_document(spark):
    bodies = ['{"a": 1}', ' {"a": 1}\n', '{"a": 1} {"a": 2}', '{"a": 1} rest', '{"a": 1}] rest', '{"a": 1},', "", None]
    docs = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    got = [r["n"] for r in parse_documents(docs).where("doc is not null").orderBy("n").collect()]
    assert got == [0, 1]
