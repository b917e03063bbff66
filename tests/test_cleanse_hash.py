"""Latest row per key, casts and the change hash."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.hashing import plain_double_text, row_hash, with_row_hash
from tidemark.operators.cleanse import apply_types, dedup_latest, since_mark


def test_dedup_worked_case(spark):
    rows = [("a", 1, 10), ("a", 2, 20), ("b", None, 30), ("b", 1, 40), (None, 1, 50), (None, 2, 60)]
    df = spark.createDataFrame(rows, "k string, o int, amount int")
    got = sorted((r["k"] or "", r["o"], r["amount"]) for r in dedup_latest(df, ["k"], "o").collect())
    assert got == [("", 2, 60), ("a", 2, 20), ("b", 1, 40)]


def test_dedup_ties_and_idempotence(spark):
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("x", t, 1.0), ("x", t, 2.0), ("x", t, 2.0), ("y", None, 5.0)]
    df = spark.createDataFrame(rows, "transaction_id string, _bronze_ingested_at timestamp, amount double")
    once = dedup_latest(df)
    twice = dedup_latest(once)
    a = sorted(map(tuple, once.collect()), key=str)
    assert a == sorted(map(tuple, twice.collect()), key=str)
    winner = [r for r in a if r[0] == "x"][0]
    expected = with_row_hash(df).orderBy(F.col("_silver_hash").desc()).first()
    assert winner[2] == expected["amount"]


def test_dedup_plans_group_limit(spark):
    df = spark.createDataFrame([("a", 1)], "transaction_id string, _bronze_ingested_at int")
    plan = dedup_latest(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_plain_double_text(spark):
    vals = [12.5, 120.0, -3.25, 1.0e7, 123456789.25, 0.1, 2185154.56]
    df = spark.createDataFrame([(v,) for v in vals], "d double")
    got = [r[0] for r in df.select(plain_double_text(F.col("d"))).collect()]
    assert got == ["12.5", "120.0", "-3.25", "10000000.0", "123456789.25", "0.1", "2185154.56"]


def test_hash_laws(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    typed = [r[0] for r in df.select(row_hash(df)).collect()]
    concat = [r[0] for r in df.select(row_hash(df, "concat")).collect()]
    assert typed[0] != typed[1] and concat[0] == concat[1]
    more = df.withColumn("_meta", F.lit(1)).withColumn("w", F.lit(None).cast("string"))
    assert [r[0] for r in more.select(row_hash(more)).collect()] == typed
    swapped = df.select("z", "x", "y")
    assert [r[0] for r in swapped.select(row_hash(swapped)).collect()] == typed


def test_hash_text_format(spark):
    import hashlib

    df = spark.createDataFrame([("é", 7, 12.5)], "b string, a bigint, c double")
    got = df.select(row_hash(df)).first()[0]
    assert got == hashlib.sha256("a:1:7b:1:éc:4:12.5".encode()).hexdigest()


def test_apply_types(spark):
    rows = [("1", "12.5", "2025-12-08T13:58:08.989544"), ("u-1", "n/a", "2025-12-08 13:58:08"), (None, None, "2025-13-01T00:00:00")]
    df = spark.createDataFrame(rows, "user_id string, amount string, timestamp string")
    out = apply_types(df, {"user_id": "bigint", "amount": "double", "timestamp": "timestamp_ntz", "missing": "int"}).collect()
    assert out[0]["user_id"] == 1 and out[0]["amount"] == 12.5
    assert out[0]["timestamp"] == dt.datetime(2025, 12, 8, 13, 58, 8, 989544)
    assert out[1]["user_id"] is None and out[1]["amount"] is None and out[1]["timestamp"] is None
    assert out[2]["timestamp"] is None


def test_mark_reaches_scan(spark, tmp_path):
    path = str(tmp_path / "b")
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([("a", t)], "transaction_id string, _bronze_ingested_at timestamp").write.parquet(path)
    df = since_mark(spark.read.parquet(path), t)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(_bronze_ingested_at" in plan
