"""The category summary kept up to date from changed rows, by stored sums of each category and customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.change_log import ADDED, CHANGE
from tidemark.sources import tables

GROUP = ["category", "user_id"]
SUMS = ["rows", "transactions", "amounts", "revenue"]


def _measures(sign: Column) -> list[Column]:
    amount = F.col("amount").try_cast("decimal(28,8)")  # exact, so that taking a row away leaves no rounding
    return [
        F.sum(sign).alias("rows"),
        F.sum(F.when(F.col("transaction_id").isNotNull(), sign).otherwise(0)).alias("transactions"),
        F.sum(F.when(amount.isNotNull(), sign).otherwise(0)).alias("amounts"),
        F.coalesce(F.sum(amount * sign), F.lit(0)).cast("decimal(38,8)").alias("revenue"),
    ]


def _same_group(a: str, b: str) -> list[Column]:
    return [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in GROUP]


def customer_sums(silver: DataFrame) -> DataFrame:
    """Counts, revenue, first and last event of each category and customer; NULLs are groups."""
    return silver.groupBy(*GROUP).agg(*_measures(F.lit(1)), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))


def correct_sums(spark: SparkSession, table: str, changes: DataFrame, silver: DataFrame) -> None:
    """Bring the ``customer_sums`` stored in ``table`` up to date.

    ``changes`` has the rows that a merge added and those they replaced; ``silver`` all rows
    after it. Sums and counts are corrected by both. The first and last event follow too,
    unless the row that held one is gone and no new row takes its place: only such groups are
    worked out again from ``silver``.
    """
    added = F.col(CHANGE) == ADDED
    delta = changes.groupBy(*GROUP).agg(
        *_measures(F.when(added, 1).otherwise(-1)),
        F.min(F.when(added, F.col("timestamp"))).alias("first"),
        F.max(F.when(added, F.col("timestamp"))).alias("last"),
        F.min(F.when(~added, F.col("timestamp"))).alias("gone_first"),
        F.max(F.when(~added, F.col("timestamp"))).alias("gone_last"),
    )
    joined = spark.table(table).alias("s").join(delta.alias("d"), _same_group("s", "d"), "full")
    known = F.col("s.rows").isNotNull()
    zero = F.lit(0)
    lost_first = (F.col("gone_first") <= F.col("s.first")) & F.coalesce(F.col("d.first") > F.col("s.first"), F.lit(True))
    lost_last = (F.col("gone_last") >= F.col("s.last")) & F.coalesce(F.col("d.last") < F.col("s.last"), F.lit(True))
    corrected = joined.select(
        *[F.when(known, F.col(f"s.{c}")).otherwise(F.col(f"d.{c}")).alias(c) for c in GROUP],
        *[(F.coalesce(f"s.{c}", zero) + F.coalesce(f"d.{c}", zero)).cast("decimal(38,8)" if c == "revenue" else "long").alias(c) for c in SUMS],
        F.least("s.first", "d.first").alias("first"),
        F.greatest("s.last", "d.last").alias("last"),
        F.coalesce(lost_first | lost_last, F.lit(False)).alias("unsure"),
    )
    stage = f"{table}__corrected"
    tables.create_table(corrected.where("rows > 0"), stage)
    try:
        sums = spark.table(stage)
        unsure = sums.where("unsure")
        if not unsure.isEmpty():
            events = silver.alias("v").join(unsure.select(*GROUP).alias("u"), _same_group("v", "u"), "left_semi")
            events = events.groupBy(*GROUP).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
            again = unsure.alias("u").join(events.alias("e"), _same_group("u", "e")).select(*[f"u.{c}" for c in [*GROUP, *SUMS]], "e.first", "e.last")
            sums = sums.where("NOT unsure").drop("unsure").unionByName(again)
        tables.replace_via_stage(spark, sums.select(*GROUP, *SUMS, "first", "last"), table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {stage}")


def summary_from_sums(sums: DataFrame) -> DataFrame:
    """The category summary, with the columns of ``marts.category_summary``."""
    amounts, revenue = F.sum("amounts"), F.sum("revenue").cast("double")
    return sums.groupBy("category").agg(
        F.when(amounts > 0, revenue).alias("total_revenue"),
        F.sum("transactions").alias("total_transactions"),
        F.when(amounts > 0, revenue / amounts).alias("avg_value_by_category"),
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
        F.count("user_id").alias("unique_customers"),
    )
