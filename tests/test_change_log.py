"""Merges that append their changes end in the same rows as merges that rewrite the table; rows are made up."""

import random
import uuid

import pytest

from tidemark.operators import change_log
from tidemark.operators.change_log import changes_table, current_rows, fold_changes, merge_by_appending, read_changes
from tidemark.operators.upsert import upsert, without_outdated

KEYS = ["id"]


@pytest.fixture
def db(spark, tmp_path):
    name = f"c_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/wh'")
    return name


def rows(df):
    return sorted(map(repr, (tuple(r[c] for c in sorted(df.columns)) for r in df.collect())))


def test_appended_merges_equal_rewriting_ones(spark, db):
    rng = random.Random(1)
    start = [(f"k{i}", i % 7, 0) for i in range(200)] + [(None, 1, 0), ("twice", 1, 0), ("twice", 2, 0)]
    for name in ("appended", "rewritten"):
        spark.createDataFrame(start, "id string, v long, _run long").write.saveAsTable(f"{db}.{name}")
    for run in range(1, 5):
        batch = [(f"k{i}", rng.randrange(7), run) for i in rng.sample(range(230), 40)] + [(None, 9, run), ("twice", 2, run)]
        schema = "id string, v long, _run long"
        if run == 3:  # a new column arrives
            batch, schema = [(*r, "x") for r in batch], schema + ", extra string"
        source = spark.createDataFrame(batch, schema)
        number = merge_by_appending(spark, f"{db}.appended", source, KEYS)
        upsert(spark, f"{db}.rewritten", source, KEYS)
        assert number == run
        assert read_changes(spark, f"{db}.appended", run - 1).where("_change = 'added'").count() <= len(batch) + 1
        assert rows(current_rows(spark, f"{db}.appended", KEYS)) == rows(spark.table(f"{db}.rewritten"))
        if run == 2:
            fold_changes(spark, f"{db}.appended", KEYS, 2)
            assert rows(spark.table(f"{db}.appended")) == rows(spark.table(f"{db}.rewritten"))
            assert spark.table(changes_table(f"{db}.appended")).count() == 0
    fold_changes(spark, f"{db}.appended", KEYS, 2)
    fold_changes(spark, f"{db}.appended", KEYS, 2)
    assert rows(spark.table(f"{db}.appended")) == rows(spark.table(f"{db}.rewritten"))


def test_merges_left_behind_by_a_broken_fold_count_once(spark, db, monkeypatch):
    table = f"{db}.t"
    spark.createDataFrame([("a", 1)], "id string, v long").write.saveAsTable(table)
    merge_by_appending(spark, table, spark.createDataFrame([("a", 2), (None, 3)], "id string, v long"), KEYS)
    real = type(spark).sql

    def fails(self, query, *args, **kwargs):
        if "DROP IF EXISTS PARTITION" in query:
            raise RuntimeError("lost")
        return real(self, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", fails)
    with pytest.raises(RuntimeError):
        fold_changes(spark, table, KEYS, 2)
    monkeypatch.undo()
    assert sorted(r["v"] for r in current_rows(spark, table, KEYS).collect()) == [2, 3]


@pytest.mark.parametrize("or_equal, left", [(False, ["b", "c", None]), (True, ["c", None])])
def test_outdated_rows_do_not_take_part(spark, or_equal, left):
    source = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), (None, 0)], "id string, at long")
    held = spark.createDataFrame([("a", 2), ("a", 0), ("b", 2), ("c", 2), (None, 5)], "id string, at long")
    got = [r["id"] for r in without_outdated(source, held, KEYS, or_equal, "at").collect()]
    assert sorted(got, key=str) == sorted(left, key=str)


def test_a_merge_takes_up_only_rows_of_its_keys(spark, db, monkeypatch):
    """The other rows are neither shuffled nor compared, also when earlier merges hold some of them."""
    schema = "id string, v long"
    spark.createDataFrame([(f"k{i}", 0) for i in range(50)], schema).write.saveAsTable(f"{db}.t")
    taken, conform = [], change_log.conform

    def watched(df, columns, types):
        taken.append(df.count())
        return conform(df, columns, types)

    monkeypatch.setattr(change_log, "conform", watched)
    merge_by_appending(spark, f"{db}.t", spark.createDataFrame([("k1", 1), ("k2", 1), ("new", 1)], schema), KEYS)
    assert max(taken) == 3
    taken.clear()
    merge_by_appending(spark, f"{db}.t", spark.createDataFrame([("k1", 2)], schema), KEYS)
    assert max(taken) == 1
    monkeypatch.undo()
    now = {r["id"]: r["v"] for r in current_rows(spark, f"{db}.t", KEYS).collect()}
    assert (len(now), now["k1"], now["k2"], now["k3"], now["new"]) == (51, 2, 1, 0, 1)
