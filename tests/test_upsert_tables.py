"""SCD type 1 upsert and table appends with schema growth and type checks."""

import uuid

import pytest

from tidemark.operators.upsert import DuplicateKeyError, upsert
from tidemark.sources import tables


def db(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/{name}'")
    return name


def test_upsert_worked_case(spark, tmp_path):
    d = db(spark, tmp_path)
    target = spark.createDataFrame([("a", 10, 1), ("b", 20, 1), ("c", 30, 1), (None, 1, 1)], "key string, amount int, _run int")
    source = spark.createDataFrame([("a", 10, 2), ("b", 25, 2), ("d", 40, 2), (None, 1, 2)], "key string, amount int, _run int")
    tables.create_table(target, f"{d}.t", bucket_by=["key"], num_buckets=4)
    counts = upsert(spark, f"{d}.t", source, ["key"], num_buckets=4)
    got = sorted((r["key"] or "", r["amount"], r["_run"]) for r in spark.table(f"{d}.t").collect())
    assert got == [("", 1, 1), ("", 1, 2), ("a", 10, 1), ("b", 25, 2), ("c", 30, 1), ("d", 40, 2)]
    assert counts == {"inserted": 2, "updated": 1, "unchanged": 1, "kept": 2}
    again = upsert(spark, f"{d}.t", source.where("key IS NOT NULL"), ["key"], num_buckets=4)
    assert again["updated"] == 0 and again["inserted"] == 0


def test_upsert_rejects_duplicate_source_keys(spark, tmp_path):
    d = db(spark, tmp_path)
    src = spark.createDataFrame([("a", 1), ("a", 2)], "key string, amount int")
    with pytest.raises(DuplicateKeyError):
        upsert(spark, f"{d}.t", src, ["key"])


def test_append_grows_and_widens(spark, tmp_path):
    d = db(spark, tmp_path)
    tables.create_table(spark.createDataFrame([(1, 1.0)], "user_id bigint, amount double"), f"{d}.b")
    n = tables.append(spark, spark.createDataFrame([(2, 2.5, "gold")], "user_id int, amount float, tier string"), f"{d}.b")
    assert n == 1
    rows = sorted(spark.table(f"{d}.b").collect(), key=lambda r: r["user_id"])
    assert rows[0]["tier"] is None and rows[1]["tier"] == "gold"
    assert dict(spark.table(f"{d}.b").dtypes)["user_id"] == "bigint"
    with pytest.raises(tables.SchemaConflictError):
        tables.append(spark, spark.createDataFrame([("u-77", 1.0)], "user_id string, amount double"), f"{d}.b")
    assert spark.table(f"{d}.b").count() == 2
