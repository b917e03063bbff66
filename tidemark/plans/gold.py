"""Silver to gold: fully recomputed aggregates, written clustered or partitioned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import gold_state, marts
from tidemark.operators.change_log import current_rows, read_changes
from tidemark.sources import tables


def clustered(df: DataFrame, column: str, n_files: int) -> DataFrame:
    """At most ``n_files`` partitions, each a contiguous, disjoint range of ``column``, sorted inside."""
    return df.repartitionByRange(n_files, F.col(column).asc_nulls_first()).sortWithinPartitions(F.col(column).asc_nulls_first())


def build_category_gold(spark: SparkSession, silver: DataFrame, gold_table: str, n_files: int = 4) -> DataFrame:
    """Replace the gold category table (rows and schema) with clustered files; returns it read back."""
    summary = marts.category_summary(silver)
    tables.create_table(clustered(summary, "category", n_files), gold_table)
    return spark.table(gold_table)


def compact_clustered(spark: SparkSession, table: str, column: str, n_files: int) -> DataFrame:
    """Rewrite an unpartitioned table into at most ``n_files`` files with disjoint ``column`` ranges."""
    if tables.partition_columns(spark, table):
        raise ValueError(f"{table} is partitioned; rewriting it this way would lose its partitions")
    tables.replace_via_stage(spark, clustered(spark.table(table), column, n_files), table)
    return spark.table(table)


def build_daily_revenue_gold(spark: SparkSession, orders: DataFrame, products: DataFrame, table: str) -> DataFrame:
    """Replace the daily revenue table, one partition per order date; returns it read back.

    Rows are shuffled by date once, so each date's partition is written by one task.
    The table is created for dynamic partition overwrite, so later refreshes replace
    only the dates they touch.
    """
    daily = marts.daily_revenue(orders, products)
    tables.create_table(
        daily.repartition("order_date"), table, partition_by=["order_date"], options={"partitionOverwriteMode": "dynamic"}
    )
    return spark.table(table).select(*daily.columns)


def refresh_daily_revenue(spark: SparkSession, table: str, orders: DataFrame, products: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Recompute and replace only the date partitions that ``new_lines`` touch."""
    dates = new_lines.select("order_date").distinct()
    touched = orders.join(dates, "order_date", "left_semi")
    daily = marts.daily_revenue(touched, products)
    cols = tables.table_schema(spark, table).fieldNames()
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        daily.select(*cols).repartition("order_date").write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return spark.table(table).select(*daily.columns)


def start_category_sums(spark: SparkSession, silver: DataFrame, sums_table: str) -> None:
    """Store the sums that :func:`refresh_category_gold` keeps up to date."""
    tables.create_table(gold_state.customer_sums(silver), sums_table)


def refresh_category_gold(spark: SparkSession, silver_table: str, keys: list[str], merge: int, sums_table: str, gold_table: str) -> DataFrame:
    """Correct the category table for the rows that one appended merge into silver added and replaced."""
    changes = read_changes(spark, silver_table, merge - 1)
    gold_state.correct_sums(spark, sums_table, changes, current_rows(spark, silver_table, keys))
    tables.create_table(gold_state.summary_from_sums(spark.table(sums_table)).coalesce(1), gold_table)
    return spark.table(gold_table)
