"""Lineage audits and reconciliations over the bronze and silver tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import row_hash
from tidemark.functions.timetext import arrival_day, event_day, utc_day
from tidemark.schema import (
    BATCH_ID,
    CORRUPT,
    INGESTED_AT,
    LANDING_FIELD_NAMES,
    PROCESSED_AT,
    RESCUED,
    SOURCE_FILE,
    is_metadata,
)


def _labelled(counts: DataFrame, label: str, value: str, labels: list[str]) -> DataFrame:
    """One row per label, always all labels, from a one-row frame holding a column per label."""
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(x).alias(label), F.col(x).cast("bigint").alias(value)) for x in labels]))
    )


def file_audit(bronze: DataFrame) -> DataFrame:
    """Per landing file: loads, rows, ids, corrupt and rescued rows, first and last load, batch loads."""
    return bronze.groupBy(SOURCE_FILE).agg(
        F.count_distinct(INGESTED_AT).alias("loads"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("transaction_id").alias("distinct_ids"),
        F.count_if(F.col(CORRUPT).isNotNull()).alias("corrupt_rows"),
        F.count_if(F.col(RESCUED).isNotNull()).alias("rescued_rows"),
        F.min(INGESTED_AT).alias("first_load"),
        F.max(INGESTED_AT).alias("last_load"),
        F.count_distinct(BATCH_ID).alias("batch_loads"),
    )


def load_summary(bronze: DataFrame) -> DataFrame:
    """Per load (time and mode): batch id, rows, files, corrupt, rescued and NULL-id rows."""
    mode = F.when(F.col(BATCH_ID).isNotNull(), "batch").otherwise("stream")
    return (
        bronze.withColumns({"load_time": F.col(INGESTED_AT), "mode": mode})
        .groupBy("load_time", "mode")
        .agg(
            F.min(BATCH_ID).alias("batch_id"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(SOURCE_FILE).alias("files"),
            F.count_if(F.col(CORRUPT).isNotNull()).alias("corrupt_rows"),
            F.count_if(F.col(RESCUED).isNotNull()).alias("rescued_rows"),
            F.count_if(F.col("transaction_id").isNull() & F.col(CORRUPT).isNull()).alias("null_ids"),
        )
    )


def duplicate_report(bronze: DataFrame, business: list[str] | None = None) -> DataFrame:
    """Ids held by more than one row: rows, distinct versions, loads, and a tie at the latest load."""
    business = business or LANDING_FIELD_NAMES
    version = F.struct(*[F.col(f"`{c}`") if c in bronze.columns else F.lit(None).alias(c) for c in business])
    rows = bronze.where(F.col("transaction_id").isNotNull()).select("transaction_id", INGESTED_AT, version.alias("v"))
    per_id = rows.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("v").alias("versions"),
        F.count_distinct(INGESTED_AT).alias("loads"),
        F.min(INGESTED_AT).alias("first_load"),
        F.max(INGESTED_AT).alias("last_load"),
    ).where(F.col("rows") > 1)
    per_load = (
        rows.groupBy("transaction_id", INGESTED_AT)
        .agg(F.count_distinct("v").alias("n"))
        .groupBy("transaction_id")
        .agg(F.max_by("n", INGESTED_AT).alias("latest_versions"))
    )
    return per_id.join(per_load, "transaction_id", "left").select(
        "transaction_id",
        "rows",
        "versions",
        "loads",
        "first_load",
        "last_load",
        F.coalesce(F.col("latest_versions") > 1, F.lit(False)).alias("latest_tie"),
    )


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Rows and ids per load day and days between event and load."""
    clean = bronze.where(F.col(CORRUPT).isNull())
    load_day = utc_day(F.col(INGESTED_AT))
    return (
        clean.withColumns({"load_day": load_day, "days_late": F.datediff(load_day, event_day(F.col("timestamp")))})
        .groupBy("load_day", "days_late")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("transaction_id").alias("distinct_ids"))
    )


def key_repeats(silver: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Key values (NULL as one value) held by more than one row."""
    return (
        silver.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.max(PROCESSED_AT).alias("latest_processed"))
        .where(F.col("rows") > 1)
    )


RECONCILE_STATES = ["in_sync", "newer_in_bronze", "bronze_only", "silver_only"]


def reconcile(bronze_clean: DataFrame, silver: DataFrame) -> DataFrame:
    """Ids in both layers (in sync or newer in bronze), only in bronze, only in silver."""
    b = (
        bronze_clean.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max(INGESTED_AT).alias("b_at"))
    )
    s = (
        silver.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max(INGESTED_AT).alias("s_at"), F.lit(True).alias("in_s"))
    )
    j = b.withColumn("in_b", F.lit(True)).join(s, "transaction_id", "full_outer")
    in_b, in_s = F.col("in_b").isNotNull(), F.col("in_s").isNotNull()
    newer = in_b & in_s & (F.col("b_at") > F.col("s_at"))
    counts = j.agg(
        F.count_if(in_b & in_s & ~F.coalesce(newer, F.lit(False))).alias("in_sync"),
        F.count_if(F.coalesce(newer, F.lit(False))).alias("newer_in_bronze"),
        F.count_if(in_b & ~in_s).alias("bronze_only"),
        F.count_if(~in_b & in_s).alias("silver_only"),
    )
    return _labelled(counts, "state", "ids", RECONCILE_STATES)


def settlement(bronze_clean: DataFrame) -> DataFrame:
    """How pending transactions settle: outcome, count, mean and max hours to settle.

    Pending time per id is aggregated first; only settled rows are joined back to it on
    the id (one row per id on the small side), so no id's rows are gathered in one place.
    """
    rows = bronze_clean.where(F.col("transaction_id").isNotNull())
    pending = (
        rows.where(F.col("status") == "pending").groupBy("transaction_id").agg(F.min(INGESTED_AT).alias("pending_at"))
    )
    final = rows.where(F.col("status").isin("approved", "declined")).select(
        "transaction_id", F.col(INGESTED_AT).alias("at"), "status"
    )
    settled = (
        final.join(pending, "transaction_id")
        .where(F.col("at") > F.col("pending_at"))
        .groupBy("transaction_id", "pending_at")
        .agg(F.min(F.struct(F.col("at"), (F.col("status") != "approved").alias("rank"), F.col("status"))).alias("first"))
    )
    hours = (F.unix_micros(F.col("first.at")) - F.unix_micros(F.col("pending_at"))) / F.lit(3_600_000_000.0)
    return (
        settled.select(F.col("first.status").alias("outcome"), hours.alias("h"))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("transactions"), F.avg("h").alias("avg_hours"), F.max("h").alias("max_hours"))
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per named table, all in one Spark job."""
    parts = [df.select(F.lit(name.lower()).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_relative_path(uri: Column, segments: int = 3) -> Column:
    """The last ``segments`` parts of a file URI: the landing-root-relative ``txn/<day>/<file>``."""
    return F.regexp_extract(uri, "(" + "/".join(["[^/]+"] * segments) + ")$", 1)


LINEAGE_STATES = ["loaded", "not_loaded", "bronze_only"]


def landing_file_lineage(lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per landing file: its non-blank lines next to the bronze rows and loads that name it.

    Both sides are reduced to one row per file before the full outer join, so the join
    moves one row per file whatever the file sizes. ``state`` is ``not_loaded`` for a
    landing file no bronze row names, ``bronze_only`` for a loaded file absent from the
    landing lines, else ``loaded``; ``rows_match`` tells whether every load wrote one row
    per line.
    """
    landing = (
        lines.where(~F.col("line").rlike(r"^\s*$"))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("landing_lines"))
    )
    loaded = (
        bronze.select(landing_relative_path(F.col(SOURCE_FILE)).alias("file_path"), INGESTED_AT)
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            F.count_distinct(INGESTED_AT).alias("bronze_loads"),
            F.min(INGESTED_AT).alias("first_load"),
            F.max(INGESTED_AT).alias("last_load"),
        )
    )
    joined = landing.join(loaded, "file_path", "full")
    state = (
        F.when(F.col("bronze_rows").isNull(), "not_loaded")
        .when(F.col("landing_lines").isNull(), "bronze_only")
        .otherwise("loaded")
    )
    return joined.select(
        "file_path",
        arrival_day(F.col("file_path")).alias("arrival_day"),
        F.coalesce("landing_lines", F.lit(0)).cast("bigint").alias("landing_lines"),
        F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.coalesce("bronze_loads", F.lit(0)).cast("bigint").alias("bronze_loads"),
        "first_load",
        "last_load",
        state.alias("state"),
        (F.col("bronze_rows") == F.col("landing_lines") * F.col("bronze_loads")).alias("rows_match"),
    )


def change_history(bronze: DataFrame) -> DataFrame:
    """Every distinct version of each transaction id in bronze, numbered in load order.

    Clean rows only (no corrupt or rescued text) with a non-NULL id. A version is a
    distinct change hash of the business columns; its loads are counted and its first and
    last load times kept. Versions are numbered by first load (ties by hash), carry the
    previous version's status and amount, and ``is_latest`` marks the version the latest
    load holds (ties by the greatest hash), which is the one deduplication keeps. Ids
    carry a handful of versions, so the window groups stay small.
    """
    clean = bronze.where(F.col(CORRUPT).isNull() & F.col(RESCUED).isNull() & F.col("transaction_id").isNotNull())
    business = [c for c in clean.columns if not is_metadata(c)]
    hashed = clean.select(*business, INGESTED_AT, row_hash(clean, columns=business).alias("change_hash"))
    versions = hashed.groupBy("transaction_id", "change_hash").agg(
        *[F.any_value(c).alias(c) for c in business if c != "transaction_id"],
        F.min(INGESTED_AT).alias("first_loaded_at"),
        F.max(INGESTED_AT).alias("last_loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(INGESTED_AT).alias("loads"),
    )
    by_first = Window.partitionBy("transaction_id").orderBy("first_loaded_at", "change_hash")
    by_last = Window.partitionBy("transaction_id").orderBy(F.col("last_loaded_at").desc(), F.col("change_hash").desc())
    return versions.select(
        "transaction_id",
        F.row_number().over(by_first).alias("version_no"),
        "first_loaded_at",
        "last_loaded_at",
        "loads",
        "rows",
        *[c for c in business if c != "transaction_id"],
        F.lag("status").over(by_first).alias("previous_status"),
        F.lag("amount").over(by_first).alias("previous_amount"),
        "change_hash",
        (F.row_number().over(by_last) == 1).alias("is_latest"),
    )
