"""Bringing back rows that were kept out of silver: rescued fields and quarantined rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import quality as q
from tidemark.operators.cleanse import add_silver_metadata, apply_types, dedup_latest, drop_bad_rows
from tidemark.operators.upsert import upsert, without_outdated
from tidemark.schema import BATCH_ID, RESCUED
from tidemark.sources import tables


def _without_field(rescued: Column, field: str) -> Column:
    """A rescued JSON object without one of its fields, NULL when nothing else is left."""
    others = F.map_filter(F.try_variant_get(F.try_parse_json(rescued), "$", "map<string,variant>"), lambda k, _: k != field)
    return F.when(F.size(others) > 0, F.to_json(others))


def promote_rescued_field(spark: SparkSession, bronze_table: str, field: str) -> int:
    """Move ``field`` from ``_rescued_data`` into a string column of its own; returns the rows changed.

    A JSON string gives its text, null gives NULL, and anything else its JSON text. Only the
    load partitions that hold the field are rewritten, by way of a staged table, and running
    it again rewrites none.
    """
    if field not in tables.table_schema(spark, bronze_table).fieldNames():
        tables.add_columns(spark, bronze_table, [(field, "string")])
    bronze = spark.table(bronze_table)
    held = F.from_json(RESCUED, "map<string,string>")
    has_field = F.coalesce(F.map_contains_key(held, field), F.lit(False))
    touched = bronze.where(has_field).groupBy(BATCH_ID).agg(F.count(F.lit(1)).alias("_n"))
    stage = f"{bronze_table}__promoted"
    rows = bronze.alias("b").join(touched.alias("t"), F.col(f"b.{BATCH_ID}").eqNullSafe(F.col(f"t.{BATCH_ID}")), "left_semi")
    moved = rows.withColumns(
        {
            field: F.when(has_field, held[field]).otherwise(F.col(f"`{field}`")),
            RESCUED: F.when(has_field, _without_field(F.col(RESCUED), field)).otherwise(F.col(RESCUED)),
        }
    )
    changed = touched.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    if not changed:
        return 0
    tables.create_table(moved.hint("rebalance", BATCH_ID), stage)
    try:
        tables.overwrite_partitions(spark, spark.table(stage), bronze_table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {stage}")
    return changed


def merge_unless_newer(spark: SparkSession, silver_table: str, rows: DataFrame, keys: list[str], run_time: dt.datetime, seen: DataFrame | None = None) -> dict[str, int]:
    """Merge the latest of ``rows`` for each non-NULL key, but none that silver has a later load of.

    ``seen`` (the keys and ``_bronze_ingested_at``) names further loads that count as merged;
    given it, a load of the same time stands in the way too.
    """
    latest = dedup_latest(rows.where(F.col(keys[0]).isNotNull()), keys)
    latest = without_outdated(latest, spark.table(silver_table), keys, or_equal=seen is not None)
    if seen is not None:
        latest = without_outdated(latest, seen, keys, or_equal=True)
    return upsert(spark, silver_table, add_silver_metadata(apply_types(latest), run_time), keys)


def backfill_rescued_field(spark: SparkSession, bronze_table: str, silver_table: str, field: str, keys: list[str], run_time: dt.datetime) -> dict[str, int]:
    """Give ``field`` a bronze column and merge the rows that it kept out of silver."""
    promote_rescued_field(spark, bronze_table, field)
    return merge_unless_newer(spark, silver_table, drop_bad_rows(spark.table(bronze_table)), keys, run_time)


def replay_quarantine(
    spark: SparkSession, silver_table: str, quarantine_table: str, seen: DataFrame, rules: list[q.QualityRule], keys: list[str], run_time: dt.datetime
) -> dict[str, int]:
    """Test quarantined rows by changed ``rules`` and merge those that pass all of them.

    The others stay quarantined with the rules that they fail now. Rows leave quarantine only
    after the merge, and a row merged already changes nothing, so a run that broke off can be
    repeated. ``seen`` holds the keys and load times of rows merged by earlier runs.
    """
    quarantined = spark.table(quarantine_table)
    passed, failed = q.quarantine_split(quarantined.drop(q.FAILED_RULES), rules, [r.name for r in rules])
    outcomes = merge_unless_newer(spark, silver_table, passed.drop("_quarantined_at"), keys, run_time, seen)
    tables.replace_via_stage(spark, failed.select(*quarantined.columns), quarantine_table)
    return outcomes
