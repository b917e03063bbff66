"""Strict JSON line parsing, schema inference and corrupt-line detection."""

import json

from pyspark.sql import functions as F

from tidemark.functions.jsonfields import infer_field_types, parse_json_objects

FIELDS = [("transaction_id", "string"), ("user_id", "bigint"), ("amount", "double")]


def parse(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "n int, line string")
    return {r["n"]: r for r in parse_json_objects(df, FIELDS, "line", ["n"]).collect()}


def test_worked_dirty_lines(spark):
    lines = [
        '{"transaction_id":"t1","user_id":1001,"amount":10.5}',
        '{"transaction_id":"t2","user_id":1002,"amount":"n/a"}',
        '{"transaction_id":"t3","user_id":1003,"amount":7.25,"coupon":"X"}',
        '{"transaction_id":"t4",',
        '{"transaction_id":"t5","user_id":1005}',
    ]
    out = parse(spark, lines)
    assert (out[0]["amount"], out[0]["_corrupt_record"], out[0]["_rescued_data"]) == (10.5, None, None)
    assert out[1]["amount"] is None and json.loads(out[1]["_rescued_data"]) == {"amount": "n/a"}
    assert json.loads(out[2]["_rescued_data"]) == {"coupon": "X"} and out[2]["amount"] == 7.25
    assert out[3]["_corrupt_record"] == lines[3] and out[3]["transaction_id"] is None
    assert out[4]["amount"] is None and out[4]["_rescued_data"] is None


def test_odd_lines(spark):
    # Made-up lines for the test: JSON null, an array, a number as text, a boolean, a fractional id, unicode.
    lines = [
        "null",
        "[1, 2]",
        '{"transaction_id": 42, "user_id": 7, "amount": 3}',
        '{"transaction_id": true, "user_id": 1.5, "amount": null}',
        '{"transaction_id": "Ž\\u0151 ミア", "user_id": "u-77", "extra": null}',
        '  {"transaction_id": "sp"}  ',
    ]
    out = parse(spark, lines)
    assert out[0]["_corrupt_record"] == "null" and out[1]["_corrupt_record"] == "[1, 2]"
    assert (out[2]["transaction_id"], out[2]["user_id"], out[2]["amount"]) == ("42", 7, 3.0)
    assert out[2]["_rescued_data"] is None
    assert out[3]["transaction_id"] is None and out[3]["user_id"] is None
    assert json.loads(out[3]["_rescued_data"]) == {"transaction_id": True, "user_id": 1.5}
    assert out[4]["transaction_id"] == "Žő ミア" and json.loads(out[4]["_rescued_data"]) == {"user_id": "u-77"}
    assert out[5]["transaction_id"] == "sp" and out[5]["_corrupt_record"] is None


def test_infer_types(spark):
    lines = [
        '{"a": 1, "b": 1.5, "c": true, "d": "x", "e": null, "f": 1}',
        '{"a": 2, "b": 2, "c": false, "d": 3, "e": null, "f": "2"}',
        "not json",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r["field"]: (r["spark_type"], r["rows_present"]) for r in infer_field_types(df).collect()}
    assert got == {
        "a": ("bigint", 2),
        "b": ("double", 2),
        "c": ("boolean", 2),
        "d": ("string", 2),
        "e": ("string", 0),
        "f": ("string", 2),
    }


def test_landing_reports_on_odd_tables(spark, data_dir):
    from tidemark.plans import reports

    folder = data_dir.rstrip("/") + "/odd"
    parsed = reports.landing_parse_lines(spark, folder)
    corrupt = reports.landing_corrupt_lines(spark, folder)
    n_corrupt = parsed.where(F.col("_corrupt_record").isNotNull()).count()
    assert corrupt.count() == n_corrupt
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    blank = lines.where(F.col("line").rlike(r"^\s*$")).count()
    assert parsed.count() == lines.count() - blank


def test_filters_do_not_parse_lines_again(spark):
    """Made-up lines: a filter on the error columns works on finished values."""
    lines = spark.range(3).selectExpr("id AS n", """concat('{"a": ', id, '}') AS line""")
    parsed = parse_json_objects(lines, [("a", "bigint"), ("b", "string"), ("c", "double")], "line", ["n"])
    clean = parsed.where("_corrupt_record IS NULL AND _rescued_data IS NULL AND a > 0").drop("_corrupt_record", "_rescued_data")
    assert clean._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
    assert sorted(map(tuple, clean.collect())) == [(1, 1, None, None), (2, 2, None, None)]


def test_rescued_values_beside_nulls_and_missing_fields(spark):
    """Made-up lines: only mistyped values and unknown fields with a value are rescued."""
    texts = ['{"a": 1, "b": null}', '{"a": null, "new": null}', '{"a": "x", "new": {"k": [1]}}', '{"new": 2}', "{}", "[1]"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, line string")
    rows = parse_json_objects(df, [("a", "bigint"), ("b", "string")], "line", ["n"]).orderBy("n").collect()
    assert [r["_rescued_data"] for r in rows] == [None, None, '{"a":"x","new":{"k":[1]}}', '{"new":2}', None, None]
    assert [r["_corrupt_record"] for r in rows] == [None, None, None, None, None, "[1]"]
