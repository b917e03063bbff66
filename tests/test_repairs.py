"""Rescued fields, replayed quarantine, rules over other rows, and gold corrected from changes; all rows are made up."""

import datetime as dt
import uuid

import pytest

from tidemark.operators import quality as q
from tidemark.operators.marts import category_summary, products_bought_together
from tidemark.operators.change_log import current_rows, merge_by_appending
from tidemark.operators.row_rules import RowRule, gate_rows, listed_once, not_repeated
from tidemark.plans import bronze, gold
from tidemark.plans.bronze import ingest_batch
from tidemark.sources import tables

UTC = dt.timezone.utc
KEYS = ["transaction_id"]
RUN = dt.datetime(2026, 1, 1, tzinfo=UTC)


@pytest.fixture
def db(spark, tmp_path):
    name = f"r_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/wh'")
    return name


def land(spark, db, tmp_path, day, lines):
    folder = tmp_path / f"land{day}"
    folder.mkdir()
    (folder / "a.json").write_text("\n".join(lines))
    ingest_batch(spark, f"{db}.bronze", str(folder), dt.datetime(2025, 12, day, tzinfo=UTC), evolve=False)


def test_row_rules_divide_the_input_exactly(spark, db):
    rows = [(1, 10), (1, 10), (1, 10), (2, 20), (3, None), (3, None), (4, 30), (5, 99)]
    lines = spark.createDataFrame(rows, "id long, product_id long")
    products = spark.createDataFrame([(10,), (20,), (30,), (30,), (None,)], "product_id long")
    rules = lambda least: [RowRule("listed", listed_once("product_id", products), 1.0), RowRule("single", not_repeated, least)]
    got = gate_rows(spark, lines, rules(1.0), f"{db}.clean", f"{db}.bad")
    assert sorted((r["id"], *r["_failed_rules"]) for r in got.quarantined.collect()) == [
        (1, "single"), (1, "single"), (3, "listed"), (3, "listed", "single"), (4, "listed"), (5, "listed"),
    ]
    assert sorted(r["id"] for r in got.clean.collect()) == [1, 2]
    assert [(r["rule"], r["failed_rows"]) for r in got.report] == [("listed", 4), ("single", 3)]
    within = gate_rows(spark, lines, rules(0.5), f"{db}.clean", f"{db}.bad").quarantined
    assert sorted((r["id"], *r["_failed_rules"]) for r in within.collect()) == [(3, "listed"), (3, "listed"), (4, "listed"), (5, "listed")]
    with pytest.raises(q.DataQualityError):
        gate_rows(spark, lines, [RowRule("listed", listed_once("product_id", products), 1.0, critical=True)], f"{db}.c2", f"{db}.b2")
    assert gate_rows(spark, lines.limit(0), rules(1.0), f"{db}.clean", f"{db}.bad").clean.count() == 0


def test_corrected_gold_equals_a_full_summary(spark, db):
    """Rows move between categories and customers, and rows that hold the first or last date are replaced."""
    table, schema = f"{db}.silver", "transaction_id string, category string, user_id long, amount double, timestamp string"
    start = [(f"t{i}", ["food", "toys", None][i % 3], i % 5 or None, i + 0.1, f"2025-12-{i + 1:02}T00") for i in range(20)] + [(None, "food", 1, None, None)]
    tables.create_table(spark.createDataFrame(start, schema), table)
    gold.start_category_sums(spark, spark.table(table), f"{db}.sums")
    runs = [
        [("t0", "food", 3, 5.0, "2025-12-09T00"), ("t19", "toys", 4, None, "2025-12-01T00")],
        [(f"t{i}", "toys", 1, 1.0, "2025-12-10T00") for i in range(0, 20, 3)] + [(None, None, None, 2.5, "2024-01-01T00")],
        [("new", "rare", 8, 0.3, "2026-01-01T00"), ("t1", "toys", 1, 1.1, "2025-12-02T00")],
        [("new", "food", 8, 0.3, "2026-01-01T00")],
    ]
    for rows in runs:
        merge = merge_by_appending(spark, table, spark.createDataFrame(rows, schema), KEYS)
        got = gold.refresh_category_gold(spark, table, KEYS, merge, f"{db}.sums", f"{db}.gold")
        want = category_summary(current_rows(spark, table, KEYS))
        show = lambda df: sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.na.fill("none", ["category"]).collect())
        assert show(got) == show(want)


def test_large_orders_are_paired_in_slices(spark):
    lines = spark.createDataFrame([(1, p, 1) for p in range(12)] + [(2, 3, None), (2, 4, 1), (2, 5, -1)], "order_id long, product_id long, quantity long")
    whole, sliced = (sorted(map(tuple, products_bought_together(lines, n).collect())) for n in (1000, 4))
    assert whole == sliced and len(whole) == 66
    assert (3, 4, 2, 2, 2, 1.0) in whole and (3, 5, 1, 2, 1, 1.0) in whole
