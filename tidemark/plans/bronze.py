"""Landing to bronze: append raw rows with lineage, growing the table's schema.

The bronze table is partitioned by ``_bronze_batch_id``: a batch load appends to its
batch's partition and a streamed micro-batch overwrites exactly its own partition, so
replaying a micro-batch after a failure adds nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.jsonfields import infer_field_types, parse_json_objects
from tidemark.schema import (
    BATCH_ID,
    BRONZE_ERRORS,
    BRONZE_FIELDS,
    BRONZE_OWN_COLUMNS,
    CORRUPT,
    DEFAULT_SOURCE_SYSTEM,
    INGESTED_AT,
    RESCUED,
    SOURCE_FILE,
    SOURCE_SYSTEM,
    ddl,
)
from tidemark.session import expect_small_files
from tidemark.sources import tables
from tidemark.sources.landing import read_document_lines, read_lines, read_rows


def batch_id_for(source_system: str, load_time: dt.datetime) -> str:
    """``<source>_<yyyyMMdd_HHmmss>`` of the load time in UTC."""
    utc = load_time.astimezone(dt.timezone.utc) if load_time.tzinfo else load_time
    return f"{source_system}_{utc.strftime('%Y%m%d_%H%M%S')}"


def create_bronze(spark: SparkSession, table: str, rows: DataFrame | None = None) -> None:
    """Create the bronze table (partitioned by batch id), empty or holding ``rows``."""
    expect_small_files(spark)  # one folder for each load, all listed after each write
    if rows is None:
        rows = spark.createDataFrame([], ddl(BRONZE_FIELDS))
    else:
        # Rebalance on the partition column: adaptive execution merges small loads into few
        # writers and splits a load that holds a large share of the rows across several.
        rows = rows.hint("rebalance", BATCH_ID)
    tables.create_table(rows, table, partition_by=[BATCH_ID])


def read_bronze(spark: SparkSession, table: str) -> DataFrame:
    """The bronze table with the batch id back among the lineage columns (logical column order)."""
    df = spark.table(table)
    return df.select(*logical_order(df.columns))


def logical_order(columns: list[str]) -> list[str]:
    """Columns with ``_bronze_batch_id`` right after ``_bronze_source_system``."""
    cols = [c for c in columns if c != BATCH_ID]
    if BATCH_ID not in columns:
        return cols
    at = cols.index(SOURCE_SYSTEM) + 1 if SOURCE_SYSTEM in cols else len(cols)
    return cols[:at] + [BATCH_ID] + cols[at:]


def declared_fields(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    """The business fields of the bronze table: the schema that landing lines are parsed with."""
    return [(f.name, f.dataType.simpleString()) for f in tables.table_schema(spark, table).fields if f.name not in BRONZE_OWN_COLUMNS]


def unclaimed_fields(fields: Iterable[tuple[str, str]], taken: set[str]) -> list[tuple[str, str]]:
    """The first field of each name, ignoring case, that is not among the lower-case names ``taken``."""
    new: dict[str, tuple[str, str]] = {}
    for name, kind in fields:
        if name.lower() not in taken:
            new.setdefault(name.lower(), (name, kind))
    return list(new.values())


def grow_schema(spark: SparkSession, table: str, lines: DataFrame) -> list[tuple[str, str]]:
    """Add fields seen in ``lines`` but absent from the table as nullable columns; returns all fields.

    Column names ignore case, so a field that differs from a column, or from another new field,
    in case only gets no column; its values are rescued.
    Only the distinct new field names and their inferred types reach the driver.
    """
    schema = tables.table_schema(spark, table)
    known = [(f.name, f.dataType.simpleString()) for f in schema.fields if f.name not in BRONZE_OWN_COLUMNS]
    taken = {f.name.lower() for f in schema.fields}
    inferred = infer_field_types(lines.select("line"), besides=taken).where(F.col("rows_present") > 0)
    found = inferred.orderBy(F.desc("rows_present"), "field").collect()
    new = unclaimed_fields(((r["field"], r["spark_type"]) for r in found), taken)
    tables.add_columns(spark, table, new)
    return known + new


def with_lineage(parsed: DataFrame, load_time: dt.datetime | F.Column, source_system: str, batch_id: str | None) -> DataFrame:
    stamp = load_time if isinstance(load_time, F.Column) else F.lit(load_time)
    return parsed.withColumns(
        {
            INGESTED_AT: stamp.cast("timestamp"),
            SOURCE_SYSTEM: F.lit(source_system),
            BATCH_ID: F.lit(batch_id).cast("string"),
        }
    )


def bronze_rows(
    spark: SparkSession,
    table: str,
    lines: DataFrame,
    load_time: dt.datetime,
    source_system: str,
    batch_id: str | None,
    evolve: bool = True,
) -> DataFrame:
    """Parse landing ``lines`` against the table's fields (grown when ``evolve``) and add lineage."""
    fields = grow_schema(spark, table, lines) if evolve else declared_fields(spark, table)
    parsed = parse_json_objects(lines, fields, "line", [SOURCE_FILE])
    cols = [n for n, _ in fields] + [SOURCE_FILE] + [n for n, _ in BRONZE_ERRORS]
    return with_lineage(parsed.select(*cols), load_time, source_system, batch_id)


def bronze_columns(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    load_time: dt.datetime,
    source_system: str,
    batch_id: str | None,
    evolve: bool = True,
) -> DataFrame:
    """Fit ``rows`` of files that have columns to the table's fields and add lineage.

    Column names ignore case. New columns are added to the table when ``evolve``. Values that a
    field's type cannot hold, and columns without a field, go to ``_rescued_data`` as JSON.
    """
    given = {f.name.lower(): f for f in rows.schema.fields if f.name not in (SOURCE_FILE, CORRUPT)}
    fields = declared_fields(spark, table)
    if evolve:
        taken = {f.name.lower() for f in tables.table_schema(spark, table).fields}
        new = unclaimed_fields(((f.name, f.dataType.simpleString()) for f in given.values()), taken)
        tables.add_columns(spark, table, new)
        fields = fields + new
    columns, rescued = [], []
    for name, kind in fields:
        found = given.pop(name.lower(), None)
        if found is None:
            columns.append(F.lit(None).cast(kind).alias(name))
            continue
        value = F.col(f"`{found.name}`")
        held = value if found.dataType.simpleString() == kind else value.try_cast(kind)
        misfit = value.isNotNull() & held.isNull()
        if kind != "string" and found.dataType.simpleString() not in ("string", kind):
            misfit = misfit | (held.try_cast(found.dataType) != value)
        columns.append(F.when(~misfit, held).alias(name))
        rescued.append(F.when(misfit, value).alias(found.name))
    rescued += [F.col(f"`{f.name}`") for f in given.values()]
    left_over = F.nullif(F.to_json(F.struct(*rescued)), F.lit("{}")) if rescued else F.lit(None).cast("string")
    corrupt = F.col(CORRUPT) if CORRUPT in rows.columns else F.lit(None).cast("string")
    fitted = rows.select(*columns, SOURCE_FILE, corrupt.alias(CORRUPT), left_over.alias(RESCUED))
    return with_lineage(fitted, load_time, source_system, batch_id)


def ingest_batch(
    spark: SparkSession,
    table: str,
    landing_path: str,
    load_time: dt.datetime | None = None,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    evolve: bool = True,
    file_format: str = "json",
    mode: str = "append",
) -> int:
    """Load every file under ``landing_path`` into bronze; returns the rows written.

    ``file_format`` is json (an object on each line), json_document (one object or array of
    objects in each file), csv, parquet or orc. If the table exists, ``mode`` append adds the
    rows, overwrite replaces all earlier ones, ignore writes nothing, and error raises
    ``TableExistsError``; if not, each creates it. For JSON, the files are
    read once: one job infers new fields, one parses, writes and counts the rows. While it runs
    the load is registered as in flight, so a silver run in this application does not
    move its mark past rows that are still being written.
    """
    if mode not in ("append", "overwrite", "ignore", "error"):
        raise ValueError(f"unknown mode {mode!r}")
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    if not tables.table_exists(spark, table):
        create_bronze(spark, table)
    elif mode == "ignore":
        return 0
    elif mode == "error":
        raise tables.TableExistsError(f"{table} exists")
    with tables.load_in_flight(table, load_time):
        batch_id = batch_id_for(source_system, load_time)
        if file_format in ("json", "json_document"):
            read = read_lines if file_format == "json" else read_document_lines
            # Kept while it is loaded: opening very many small files costs far more than their lines.
            lines = read(spark, landing_path).select("line", SOURCE_FILE).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                rows = bronze_rows(spark, table, lines, load_time, source_system, batch_id, evolve)
                return tables.append(spark, rows, table, evolve, overwrite=mode == "overwrite")
            finally:
                lines.unpersist()
        landed = read_rows(spark, landing_path, file_format)
        rows = bronze_columns(spark, table, landed, load_time, source_system, batch_id, evolve)
        return tables.append(spark, rows, table, evolve, overwrite=mode == "overwrite")
