"""Streaming flows from the landing zone: straight to silver, first-seen dedup, quality monitoring.

Flows that need the order of lines inside a file read each file whole (``wholetext``)
and number its lines, which suits the many small files a landing zone receives.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.jsonfields import infer_field_types, parse_json_objects
from tidemark.functions.timetext import arrival_day
from tidemark.operators import quality as q
from tidemark.operators.cleanse import add_silver_metadata, apply_types
from tidemark.operators.upsert import upsert
from tidemark.plans.bronze import with_lineage, unclaimed_fields
from tidemark.schema import (
    BATCH_ID,
    CORRUPT,
    DEFAULT_SOURCE_SYSTEM,
    LANDING_FIELDS,
    RESCUED,
    SOURCE_FILE,
    is_metadata,
)
from tidemark.sources import tables
from tidemark.sources.landing import FILE_MTIME, read_lines, read_numbered_lines, read_whole_files
from tidemark.streaming.ingest import run_available_now, stream_batch_id

STREAM_BATCH = "_stream_batch"
_CONSTRAINTS = "spark.sql.constraintPropagation.enabled"


@contextlib.contextmanager
def lean_optimizer(session: SparkSession):
    """Plan without constraint inference while the block runs.

    The parser projects many aliased expressions; once a plan builds on them (dedup,
    joins, merges) inferring constraints across the aliases costs the optimizer minutes.
    Inside ``foreachBatch`` the session is the stream's own clone, and a stream copies its
    session's settings when it starts, so no other query sees the change.
    """
    previous = session.conf.get(_CONSTRAINTS, "true")
    session.conf.set(_CONSTRAINTS, "false")
    try:
        yield
    finally:
        session.conf.set(_CONSTRAINTS, previous)


@contextlib.contextmanager
def stream_settings(session: SparkSession):
    """What a stream with a large state copies when it starts: the lean optimizer, and state kept on disk."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    previous = session.conf.get(provider)
    session.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        with lean_optimizer(session):
            yield
    finally:
        session.conf.set(provider, previous)


LINE_ORDER = [FILE_MTIME, SOURCE_FILE, "line_no"]


def _own_key_without_id() -> Column:
    """A key of its own for each line without a transaction id, NULL for the others."""
    return F.when(F.col("transaction_id").isNull(), F.struct(*LINE_ORDER))


def _clean_parsed(batch: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Numbered lines of a micro-batch parsed against ``fields``; corrupt and rescued lines dropped."""
    numbered = read_numbered_lines(batch)
    parsed = parse_json_objects(numbered, fields, "line", [SOURCE_FILE, FILE_MTIME, "line_no"])
    return parsed.where(F.col(CORRUPT).isNull() & F.col(RESCUED).isNull()).drop(CORRUPT, RESCUED)


def _fields_with_new(batch_lines: DataFrame, known: list[tuple[str, str]]) -> list[tuple[str, str]]:
    taken = {n.lower() for n, _ in known}
    inferred = infer_field_types(batch_lines.select("line"), besides=taken).where(F.col("rows_present") > 0)
    found = [(r["field"], r["spark_type"]) for r in inferred.orderBy("field").collect() if not is_metadata(r["field"])]
    return known + unclaimed_fields(found, taken)


def stream_to_silver(
    spark: SparkSession,
    silver_table: str,
    landing_path: str,
    checkpoint: str,
    run_time: dt.datetime,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    max_files_per_trigger: int | None = None,
    clock: Callable[[], dt.datetime] | None = None,
) -> int:
    """Upsert each micro-batch of landing lines into silver, keeping each key's latest line.

    Files arrive in modification order, so a later micro-batch holds later lines and
    replaces earlier versions; inside a micro-batch the latest line per id wins by file
    modification time, file path and line number. Lines without an id are all kept. Re-merging a replayed micro-batch
    leaves silver as it was. Returns the rows merged.
    """
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    files = read_whole_files(spark, landing_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    merged = {"rows": 0}

    def handle(batch: DataFrame, batch_no: int) -> None:
        session = batch.sparkSession
        if tables.table_exists(session, silver_table):
            session.catalog.refreshTable(silver_table)
        started = clock()
        cached = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            with lean_optimizer(session):
                merge_batch(session, cached, batch_no, started)
        finally:
            cached.unpersist()

    def merge_batch(session: SparkSession, cached: DataFrame, batch_no: int, started: dt.datetime) -> None:
        known = [(n, t) for n, t in LANDING_FIELDS]
        if tables.table_exists(session, silver_table):
            known = list(dict.fromkeys(known + [(f.name, f.dataType.simpleString()) for f in session.table(silver_table).schema.fields if not is_metadata(f.name)]))
        fields = _fields_with_new(read_numbered_lines(cached), known)
        # Parsed once and kept: the merge below builds on these columns, and an unbroken
        # plan would hand the optimizer the parser's expressions inlined many times over.
        rows = _clean_parsed(cached, fields).persist(StorageLevel.MEMORY_AND_DISK)
        w = Window.partitionBy("transaction_id", _own_key_without_id()).orderBy(*[F.col(c).desc() for c in LINE_ORDER])
        latest = rows.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
        bid = stream_batch_id(source_system, checkpoint, batch_no)
        shaped = with_lineage(latest.drop(FILE_MTIME, "line_no"), started, source_system, bid)
        shaped = shaped.select(*[n for n, _ in fields], "_bronze_ingested_at", SOURCE_FILE, "_bronze_source_system", BATCH_ID)
        typed = add_silver_metadata(apply_types(shaped), run_time)
        if tables.table_exists(session, silver_table):
            # Rows without an id match nothing, so a replayed micro-batch must not add its own again.
            mine = session.table(silver_table).where(F.col("transaction_id").isNull() & (F.col(BATCH_ID) == bid))
            if not mine.isEmpty():
                typed = typed.where(F.col("transaction_id").isNotNull())
        out = upsert(session, silver_table, typed, ["transaction_id"], check_duplicates=False)
        merged["rows"] += out["inserted"] + out["updated"] + out["unchanged"]
        rows.unpersist()

    run_available_now(files, checkpoint, handle)
    if tables.table_exists(spark, silver_table):
        spark.catalog.refreshTable(silver_table)
    return merged["rows"]


def first_seen(
    spark: SparkSession,
    out_table: str,
    landing_path: str,
    checkpoint: str,
    keep_null_ids: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pass each transaction id on once: the fields of its first line ever seen.

    The stream's state holds each id with its first line and the micro-batch that brought it,
    so a micro-batch looks up its own ids only, and passes on those that it brought. Of one
    micro-batch the first line by file modification time, path and line number counts. With
    ``keep_null_ids`` every NULL-id line is passed on as well.

    Each micro-batch overwrites its own partition of ``out_table``, so a repeated one adds
    nothing. A new checkpoint has seen no ids: it passes all of them on again, into other partitions.
    """
    files = read_whole_files(spark, landing_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    lines = _clean_parsed(files, LANDING_FIELDS).withColumn("_batch_time", F.current_timestamp())
    keys = ["transaction_id"]
    if keep_null_ids:
        lines = lines.withColumn("_line", _own_key_without_id())
        keys.append("_line")
    else:
        lines = lines.where(F.col("transaction_id").isNotNull())
    # In a stream the current time is that of the micro-batch, also when it is repeated after a failure.
    values = [*LINE_ORDER, *[n for n, _ in LANDING_FIELDS]]
    seen = lines.groupBy(*keys).agg(F.min(F.struct(*values)).alias("_first"), F.min("_batch_time").alias("_since"))
    fresh = seen.where(F.col("_since") == F.current_timestamp()).select("_first.*")

    def handle(batch: DataFrame, batch_no: int) -> None:
        session = batch.sparkSession
        name = stream_batch_id("first_seen", checkpoint, batch_no)
        out = batch.withColumn(STREAM_BATCH, F.lit(name))
        if not tables.table_exists(session, out_table):
            tables.create_table(session.createDataFrame([], out.schema), out_table, partition_by=[STREAM_BATCH])
        tables.overwrite_partition(session, out, out_table, STREAM_BATCH, name)

    with stream_settings(spark):
        query = (
            fresh.writeStream.outputMode("update")
            .foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    spark.catalog.refreshTable(out_table)
    return spark.table(out_table)


def monitor_quality(
    spark: SparkSession,
    out_table: str,
    landing_path: str,
    checkpoint: str,
    rules: list[q.QualityRule] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per arrival day and rule, rows and failures over the landing stream (no dedup).

    A stateful streaming aggregation keeps running counts per day in the checkpoint's
    state store; each trigger replaces the monitor table with the complete, small result.
    """
    rules = q.transaction_rules() if rules is None else rules
    lines = read_lines(spark, landing_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    parsed = parse_json_objects(lines, LANDING_FIELDS, "line", [SOURCE_FILE])
    clean = parsed.where(F.col(CORRUPT).isNull() & F.col(RESCUED).isNull())
    flagged = q.with_rule_flags(clean.withColumn("arrival_day", arrival_day(F.col(SOURCE_FILE))), rules)
    counts = flagged.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.when(~F.col(q.flag_column(i)), 1).otherwise(0)).alias(f"__fail{i}") for i in range(len(rules))],
    )

    def handle(batch: DataFrame, batch_no: int) -> None:
        tables.create_table(batch, out_table)

    with lean_optimizer(spark):
        query = (
            counts.writeStream.outputMode("complete")
            .foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    spark.catalog.refreshTable(out_table)
    return monitor_report(spark.table(out_table), rules)


def monitor_report(counts: DataFrame, rules: list[q.QualityRule]) -> DataFrame:
    """One row per (arrival_day, rule) from the running counts."""
    structs = []
    for i, r in enumerate(rules):
        fail = F.col(f"__fail{i}")
        rate = F.when(F.col("rows") == 0, F.lit(1.0)).otherwise((F.col("rows") - fail) / F.col("rows"))
        structs.append(
            F.struct(
                F.lit(r.name).alias("rule"),
                F.col("rows").cast("bigint").alias("rows"),
                fail.cast("bigint").alias("failed_rows"),
                rate.cast("double").alias("pass_rate"),
                (rate >= F.lit(float(r.threshold))).alias("passed"),
            )
        )
    return counts.select("arrival_day", F.inline(F.array(*structs)))
