"""Jobs that write layer tables, each taking ``(spark, folder)`` of source tables.

Each run starts from the given tables: ``bronze_txn`` and ``silver_txn`` become writable
tables in a fresh database under the shared folder (``spark.checkpoint.dir``), the job
runs, and the written table is returned as read back from the catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timetext import utc_day, written_day
from tidemark.operators import marts
from tidemark.operators import quality as q
from tidemark.operators.cleanse import add_silver_metadata, apply_types, dedup_latest, drop_bad_rows, since_mark, until
from tidemark.operators.change_log import current_rows, merge_by_appending
from tidemark.operators.row_rules import RowRule, gate_rows, listed_once, not_repeated
from tidemark.operators.upsert import OUTCOME, merge_scd1, outcome_counts, upsert
from tidemark.plans import gold, layout, repairs, silver
from tidemark.plans.bronze import create_bronze
from tidemark.plans.tableset import DEFAULT_MARK, DEFAULT_RUN_TIME, table
from tidemark.schema import INGESTED_AT
from tidemark.session import new_database
from tidemark.sources import tables

SILVER_KEYS = ["transaction_id"]


class Workspace:
    """Table names of one run, all inside one fresh database."""

    def __init__(self, spark: SparkSession, label: str):
        self.db = new_database(spark, label)

    def __getattr__(self, name: str) -> str:
        return f"{self.db}.{name}"


def start_bronze(spark: SparkSession, folder: str, ws: Workspace) -> str:
    """A writable bronze table holding ``bronze_txn``."""
    create_bronze(spark, ws.bronze, table(spark, folder, "bronze_txn"))
    return ws.bronze


def start_silver(spark: SparkSession, folder: str, ws: Workspace, num_buckets: int | None = None) -> str:
    """A writable silver table holding ``silver_txn``, bucketed on the transaction id."""
    tables.create_table(table(spark, folder, "silver_txn"), ws.silver, bucket_by=SILVER_KEYS, num_buckets=num_buckets)
    return ws.silver


def silver_source(bronze: DataFrame, mark: dt.datetime | None, run_time: dt.datetime) -> DataFrame:
    """Deduplicated, typed and hashed rows of one silver run, before the merge."""
    deduped = dedup_latest(drop_bad_rows(since_mark(bronze, mark)), SILVER_KEYS)
    return add_silver_metadata(apply_types(deduped), run_time)


# ---- upserts -------------------------------------------------------------------------------------


def upsert_scd1(spark: SparkSession, folder: str, mark: dt.datetime = DEFAULT_MARK, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Merge the deduplicated bronze rows after the mark into silver (SCD type 1)."""
    ws = Workspace(spark, "upsert")
    start_silver(spark, folder, ws)
    upsert(spark, ws.silver, silver_source(table(spark, folder, "bronze_txn"), mark, run_time), SILVER_KEYS)
    return spark.table(ws.silver)


def upsert_change_summary(spark: SparkSession, folder: str, mark: dt.datetime = DEFAULT_MARK, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """What the silver merge does: inserted, updated, unchanged and kept rows (always all four)."""
    source = silver_source(table(spark, folder, "bronze_txn"), mark, run_time)
    return outcome_counts(merge_scd1(table(spark, folder, "silver_txn"), source, SILVER_KEYS))


def upsert_initial_load(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Create silver from the first deduplicated load of all clean bronze rows."""
    ws = Workspace(spark, "initial")
    upsert(spark, ws.silver, silver_source(table(spark, folder, "bronze_txn"), None, run_time), SILVER_KEYS)
    return spark.table(ws.silver)


# Cut-off dates of the corrected order-line feed: the target holds lines before the first,
# the correction resends every line from the second on.
ORDERS_TARGET_BEFORE = dt.date(2025, 12, 1)
ORDERS_FEED_FROM = dt.date(2025, 11, 24)


def order_line_state(lines: DataFrame) -> DataFrame:
    """Current state per (order_id, product_id): date and region of its rows, exactly summed amount and quantity."""
    return lines.groupBy("order_id", "product_id").agg(
        F.max("order_date").alias("order_date"),
        F.max("region").alias("region"),
        F.sum(F.col("total_amount").cast("decimal(20,4)")).cast("double").alias("total_amount"),
        F.sum("quantity").alias("quantity"),
    )


def upsert_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a corrected order-line feed into a current-state table keyed on (order_id, product_id)."""
    orders = table(spark, folder, "store_orders")
    target = order_line_state(orders.where(F.col("order_date") < F.lit(ORDERS_TARGET_BEFORE)).distinct())
    source = order_line_state(orders.where(F.col("order_date") >= F.lit(ORDERS_FEED_FROM)))
    merged = merge_scd1(target, source, ["order_id", "product_id"])
    origin = F.when(F.col(OUTCOME).isin("inserted", "updated"), "source").otherwise("target")
    return merged.select("order_id", "product_id", "order_date", "region", "total_amount", "quantity", origin.alias("origin"))


# ---- silver runs ---------------------------------------------------------------------------------


def _silver_run(spark: SparkSession, folder: str, label: str, mark, run_time, **kwargs):
    ws = Workspace(spark, label)
    start_silver(spark, folder, ws)
    bronze = table(spark, folder, "bronze_txn")
    result = silver.run_silver(spark, bronze, ws.silver, mark, run_time, marks_table=ws.silver_marks, **kwargs)
    return ws, result


def bronze_to_silver(spark: SparkSession, folder: str, mark: dt.datetime = DEFAULT_MARK, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The silver job: after the mark, clean, dedup, gate (report only), cast, hash, upsert."""
    ws, _ = _silver_run(spark, folder, "silver", mark, run_time)
    return spark.table(ws.silver)


def silver_with_quarantine(spark: SparkSession, folder: str, mark: dt.datetime = DEFAULT_MARK, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The silver job merging only rows that pass every breached rule; the rest go to quarantine."""
    ws = Workspace(spark, "quarantine")
    start_silver(spark, folder, ws)
    bronze = table(spark, folder, "bronze_txn")
    silver.run_silver(
        spark, bronze, ws.silver, mark, run_time, on_breach="quarantine", quarantine_table=ws.silver_quarantine,
        marks_table=ws.silver_marks,
    )
    return spark.table(ws.silver)


def quality_critical_halt(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Run silver over all bronze rows; a breached critical rule halts it before any write."""
    ws = Workspace(spark, "halt")
    start_silver(spark, folder, ws)
    before = spark.table(ws.silver).count()
    try:
        result = silver.run_silver(spark, table(spark, folder, "bronze_txn"), ws.silver, None, run_time)
        report, halted = result.report, False
        written = sum(result.outcomes.get(k, 0) for k in ("inserted", "updated"))
    except q.DataQualityError as err:
        report, halted, written = err.report, True, 0
    after = spark.table(ws.silver).count()
    if halted and after != before:
        raise RuntimeError("silver changed although the run halted")
    rows = [tuple(r[c] for c in ("position", "rule", "pass_rate", "threshold", "passed", "critical", "failed_rows")) + (halted, written) for r in report]
    return spark.createDataFrame(rows, q.REPORT_SCHEMA + ", halted boolean, rows_written bigint")


# Rows loaded up to this instant belong to the first of the two runs before the replay.
REPLAY_SPLIT = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


def quarantine_replay(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Two quarantining silver runs, then a replay of their quarantine under a higher amount limit."""
    ws = Workspace(spark, "replay")
    start_silver(spark, folder, ws)
    bronze = table(spark, folder, "bronze_txn").where(F.col("transaction_id").isNotNull())
    for rows, mark in ((until(bronze, REPLAY_SPLIT), DEFAULT_MARK), (bronze, REPLAY_SPLIT)):
        silver.run_silver(
            spark, rows, ws.silver, mark, run_time, on_breach="quarantine", quarantine_table=ws.silver_quarantine, merged_table=ws.silver_merged
        )
    if tables.table_exists(spark, ws.silver_quarantine):
        amount = F.col("amount").try_cast("double")
        relaxed = [q.QualityRule("order_amount_positive", amount > 0, 0.99), q.QualityRule("valid_order_date", amount.between(0, 9_999_999), 0.995)]
        repairs.replay_quarantine(spark, ws.silver, ws.silver_quarantine, spark.table(ws.silver_merged), relaxed, SILVER_KEYS, run_time)
    return spark.table(ws.silver)


def rescued_field_backfill(spark: SparkSession, folder: str, field: str = "tip", run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Turn a rescued field into a bronze column and bring the rows that it kept out into silver."""
    ws = Workspace(spark, "backfill")
    start_bronze(spark, folder, ws)
    start_silver(spark, folder, ws)
    repairs.backfill_rescued_field(spark, ws.bronze, ws.silver, field, SILVER_KEYS, run_time)
    return spark.table(ws.silver)


def order_lines_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that have no single product or repeat another line, kept out of the daily revenue."""
    ws = Workspace(spark, "lines")
    rules = [
        RowRule("product_listed_once", listed_once("product_id", table(spark, folder, "products")), 0.995),
        RowRule("line_not_repeated", not_repeated, 0.995),
    ]
    return gate_rows(spark, table(spark, folder, "store_orders"), rules, ws.order_lines, ws.order_lines_quarantine).quarantined


def silver_cluster_by_columns(spark: SparkSession, folder: str, n_files: int = 100) -> DataFrame:
    """Silver rewritten so that a filter on a customer and one on an event day each read few files."""
    ws = Workspace(spark, "clustered")
    start_silver(spark, folder, ws)
    return layout.cluster_by_columns(spark, ws.silver, F.col("user_id"), written_day(F.col("timestamp")), n_files)


# ---- gold ----------------------------------------------------------------------------------------


def silver_to_gold_category(spark: SparkSession, folder: str, mark: dt.datetime = DEFAULT_MARK, run_time: dt.datetime = DEFAULT_RUN_TIME, n_files: int = 4) -> DataFrame:
    """Gold category table from the freshly merged silver table: replaced, clustered, read back."""
    ws, _ = _silver_run(spark, folder, "gold", mark, run_time)
    return gold.build_category_gold(spark, spark.table(ws.silver), ws.gold_category, n_files)


def gold_refresh_from_changes(spark: SparkSession, folder: str, mark: dt.datetime = DEFAULT_MARK, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Merge each load day into silver and correct the gold category table after it; returns the table as of each day."""
    ws = Workspace(spark, "refreshed")
    start_silver(spark, folder, ws)
    gold.start_category_sums(spark, spark.table(ws.silver), ws.category_sums)
    fresh = drop_bad_rows(since_mark(table(spark, folder, "bronze_txn"), mark)).withColumn("_load_day", utc_day(F.col(INGESTED_AT)))
    for day in [r[0] for r in fresh.select("_load_day").distinct().orderBy("_load_day").collect()]:
        rows = dedup_latest(fresh.where(F.col("_load_day") == F.lit(day)).drop("_load_day"), SILVER_KEYS)
        merge = merge_by_appending(spark, ws.silver, add_silver_metadata(apply_types(rows), run_time), SILVER_KEYS)
        summary = gold.refresh_category_gold(spark, ws.silver, SILVER_KEYS, merge, ws.category_sums, ws.gold_category)
        tables.append(spark, summary.select(F.lit(day).alias("load_day"), "*"), ws.gold_by_day)
    return spark.table(ws.gold_by_day)


def silver_merge_by_appending(spark: SparkSession, folder: str, mark: dt.datetime = DEFAULT_MARK, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The silver table after a merge that only appends what it changes."""
    ws = Workspace(spark, "appended")
    start_silver(spark, folder, ws)
    merge_by_appending(spark, ws.silver, silver_source(table(spark, folder, "bronze_txn"), mark, run_time), SILVER_KEYS)
    return current_rows(spark, ws.silver, SILVER_KEYS)


def gold_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Fully replace the daily revenue table, one partition per order date."""
    ws = Workspace(spark, "daily")
    return gold.build_daily_revenue_gold(spark, table(spark, folder, "store_orders"), table(spark, folder, "products"), ws.daily_revenue)


# Order lines before this date form the initial daily revenue table; lines from ORDERS_FEED_FROM are new.
REFRESH_INITIAL_BEFORE = dt.date(2025, 12, 1)


def daily_revenue_partition_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replace only the order-date partitions touched by new order lines."""
    ws = Workspace(spark, "refresh")
    orders, products = table(spark, folder, "store_orders"), table(spark, folder, "products")
    gold.build_daily_revenue_gold(spark, orders.where(F.col("order_date") < F.lit(REFRESH_INITIAL_BEFORE)), products, ws.daily_revenue)
    new_lines = orders.where(F.col("order_date") >= F.lit(ORDERS_FEED_FROM))
    return gold.refresh_daily_revenue(spark, ws.daily_revenue, orders, products, new_lines)


def gold_compact_clustered(spark: SparkSession, folder: str, n_files: int = 4) -> DataFrame:
    """Rewrite a gold category table from many small files into at most ``n_files`` clustered files."""
    ws = Workspace(spark, "compact")
    summary = marts.category_summary(table(spark, folder, "silver_txn"))
    tables.create_table(summary.repartition(4 * n_files), ws.gold_category)
    return gold.compact_clustered(spark, ws.gold_category, "category", n_files)
