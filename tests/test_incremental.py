"""New loads, late files and new fields all arrive, on small files made up for the tests."""

import datetime as dt
import os
import uuid

import pytest

from tidemark.plans.bronze import ingest_batch
from tidemark.plans.gold import compact_clustered
from tidemark.sources import tables

UTC = dt.timezone.utc


def write(path, lines, age_days=0):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")
    then = 1_760_000_000 - age_days * 86_400
    os.utime(path, (then, then))


@pytest.fixture
def db(spark, tmp_path):
    name = f"i_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/wh'")
    return name


def test_documents_load_whole(spark, db, tmp_path):
    land = tmp_path / "land"
    texts = {"one": '{"transaction_id": "a", "extra": "x"}', "many": '[{"transaction_id": "b"},\n {"transaction_id": "b"}]', "none": "[]", "blank": " \n", "numbers": "[1, 2]", "broken": '{"transaction_id":\n'}
    for name, text in texts.items():
        write(land / f"{name}.json", [text])
    assert ingest_batch(spark, f"{db}.bronze", str(land), file_format="json_document") == 5
    rows = spark.table(f"{db}.bronze").collect()
    assert sorted((r["transaction_id"], r["extra"]) for r in rows if r["transaction_id"]) == [("a", "x"), ("b", None), ("b", None)]
    assert sorted(r["_corrupt_record"] for r in rows if not r["transaction_id"]) == ["[1, 2]\n", '{"transaction_id":\n\n']


def test_save_modes(spark, db, tmp_path):
    write(tmp_path / "land" / "a.json", ['{"transaction_id": "a"}', '{"transaction_id": "b"}'])
    load = lambda table, mode: ingest_batch(spark, f"{db}.{table}", str(tmp_path / "land"), mode=mode)
    assert [load(m, m) for m in ("append", "overwrite", "ignore", "error")] == [2, 2, 2, 2]
    assert [load(m, m) for m in ("append", "overwrite", "ignore")] == [2, 2, 0]
    with pytest.raises(tables.TableExistsError):
        load("error", "error")
    assert [spark.table(f"{db}.{m}").count() for m in ("append", "overwrite", "ignore", "error")] == [4, 2, 2, 2]
    with pytest.raises(ValueError):
        load("append", "upsert")


def test_numbers_that_a_field_cannot_hold_are_rescued(spark, db, tmp_path):
    table = f"{db}.bronze"
    for day, value in enumerate(["7L", "7.5d"]):
        spark.sql(f"SELECT 't{day}' AS transaction_id, {value} AS score").write.parquet(str(tmp_path / f"land{day}"))
        ingest_batch(spark, table, str(tmp_path / f"land{day}"), dt.datetime(2025, 12, 1 + day, tzinfo=UTC), file_format="parquet")
    found = {r["transaction_id"]: (r["score"], r["_rescued_data"]) for r in spark.table(table).collect()}
    assert found == {"t0": (7, None), "t1": (None, '{"score":7.5}')}


def test_partitioned_table_is_not_compacted(spark, db):
    spark.range(3).selectExpr("id", "id % 2 as p").write.partitionBy("p").saveAsTable(f"{db}.parted")
    with pytest.raises(ValueError, match="partitioned"):
        compact_clustered(spark, f"{db}.parted", "id", 1)
