"""SCD type 1 merges that append what they change instead of rewriting the table.

A table ``t`` keeps its folded rows, and ``t__changes`` one partition for each merge since.
A merge writes only the rows it adds and the rows these replace, so its output follows the
size of the new data. Readers see, for each key, the rows of the last merge that touched it.
Once in a while :func:`fold_changes` rewrites ``t`` and drops the merges that it then holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import row_hash
from tidemark.operators.upsert import all_not_null, conform, merged_columns
from tidemark.schema import ROW_HASH
from tidemark.sources import tables

MERGE_NO = "_merge_no"
CHANGE = "_change"
ADDED, REPLACED = "added", "replaced"
FOLDED_PROPERTY = "tidemark.folded"


def changes_table(table: str) -> str:
    return f"{table}__changes"


def read_changes(spark: SparkSession, table: str, after: int | None = None) -> DataFrame | None:
    """Rows that merges added or replaced, after merge ``after`` (default: the last one folded in); None before any merge."""
    if not tables.table_exists(spark, changes_table(table)):
        return None
    after = tables.number_property(spark, table, FOLDED_PROPERTY) if after is None else after
    return spark.table(changes_table(table)).where(F.col(MERGE_NO) > after)


def current_rows(spark: SparkSession, table: str, keys: list[str], among: DataFrame | None = None) -> DataFrame:
    """The rows of ``table`` after all merges, each with its change hash; given ``among``, only rows of its keys.

    Rows of other keys are left out where they are read, before anything is shuffled.
    """
    base = spark.table(table)
    if among is not None:
        base = base.join(among.select(*keys), keys, "left_semi").select(*base.columns)
    if ROW_HASH not in base.columns:
        base = base.withColumn(ROW_HASH, row_hash(base))
    changes = read_changes(spark, table)
    if changes is None:
        return base
    if among is not None:
        changes = changes.join(among.select(*keys), keys, "left_semi").select(*changes.columns)
    added = changes.where(F.col(CHANGE) == ADDED)
    keyed = added.where(all_not_null(keys))
    last = Window.partitionBy(*keys).orderBy(F.desc(MERGE_NO))
    latest = keyed.withColumn("_rank", F.rank().over(last)).where("_rank = 1").drop("_rank")
    latest = latest.unionByName(added.where(~all_not_null(keys))).drop(MERGE_NO, CHANGE)
    columns = merged_columns(base.columns, latest.columns)
    types = {**dict(latest.dtypes), **dict(base.dtypes)}
    untouched = base.join(keyed.select(*keys).distinct(), keys, "left_anti")
    return conform(untouched, columns, types).unionByName(conform(latest, columns, types))


def _merges(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the merges whose rows are still held apart."""
    if not tables.table_exists(spark, changes_table(table)):
        return []
    return [int(r[0].partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {changes_table(table)}").collect()]


def _next_merge(spark: SparkSession, table: str) -> int:
    return max([tables.number_property(spark, table, FOLDED_PROPERTY), *_merges(spark, table)]) + 1


def merge_by_appending(spark: SparkSession, table: str, source: DataFrame, keys: list[str]) -> int:
    """Merge ``source`` (one row for each non-NULL key) by the rules of ``upsert``; returns the merge's number.

    NULL keys never match and are added. A source row replaces the rows of its key that have
    another change hash. If some rows of a key are replaced, the merge holds all of its rows.
    Merges of one application take turns; others need an external lock.
    """
    if ROW_HASH not in source.columns:
        source = source.withColumn(ROW_HASH, row_hash(source))
    source = tables.written_once(source, "merge-source")  # read several times below
    with tables.writer_lock(changes_table(table)):
        number = _next_merge(spark, table)
        target = current_rows(spark, table, keys, among=source)
        columns = merged_columns(target.columns, source.columns)
        types = {**dict(source.dtypes), **dict(target.dtypes)}
        new = conform(source.where(all_not_null(keys)), columns, types).select(*keys, F.struct(*columns).alias("_new"))
        old = conform(target.where(all_not_null(keys)), columns, types).select(*keys, F.struct(*columns).alias("_old"))
        differs = F.col("_old").isNull() | ~F.col(f"_old.{ROW_HASH}").eqNullSafe(F.col(f"_new.{ROW_HASH}"))
        touched = F.max(differs).over(Window.partitionBy(*keys))
        pairs = new.join(old, keys, "left").withColumn("_touched", touched).where("_touched")
        after = F.struct(F.lit(ADDED).alias(CHANGE), F.when(differs, F.col("_new")).otherwise(F.col("_old")).alias("row"))
        before = F.when(F.col("_old").isNotNull(), F.struct(F.lit(REPLACED).alias(CHANGE), F.col("_old").alias("row")))
        changed = pairs.select(F.explode(F.array_compact(F.array(after, before))).alias("c")).select("c.row.*", f"c.{CHANGE}")
        unkeyed = conform(source.where(~all_not_null(keys)), columns, types).withColumn(CHANGE, F.lit(ADDED))
        rows = changed.unionByName(unkeyed).withColumn(MERGE_NO, F.lit(number))
        if tables.table_exists(spark, changes_table(table)):
            tables.append(spark, rows, changes_table(table))
        else:
            tables.create_table(rows, changes_table(table), partition_by=[MERGE_NO])
    return number


def fold_changes(spark: SparkSession, table: str, keys: list[str], num_buckets: int | None = None) -> None:
    """Rewrite ``table`` with all merges so far and drop them; does nothing without any.

    The new table names the last merge it holds before it is swapped in, so a run that breaks
    off before the merges are dropped leaves nothing counted twice.
    """
    with tables.writer_lock(changes_table(table)):
        merges = _merges(spark, table)
        if not merges:
            return
        version, _ = tables.read_versioned(spark, table)
        tables.replace_via_stage(
            spark, current_rows(spark, table, keys), table, keys, num_buckets, expected_version=version, properties={FOLDED_PROPERTY: str(max(merges))}
        )
        dropped = ", ".join(f"PARTITION ({MERGE_NO} = {n})" for n in merges)
        spark.sql(f"ALTER TABLE {changes_table(table)} DROP IF EXISTS {dropped}")
