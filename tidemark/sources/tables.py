"""Layer tables in the Spark catalog: evolving appends, typed widening, partition overwrite, staged replace.

Tables are plain Parquet datasource tables. Appends add new columns with
``ALTER TABLE ADD COLUMNS`` and widen input types losslessly to the table's types,
refusing anything else before a single file is written. Replacing a table that the new
rows are computed from goes through a staged table and two renames; this assumes one
writer per table and is not atomic across the two renames.
"""

from __future__ import annotations

import contextlib
import threading
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import new_run_dir


class SchemaConflictError(Exception):
    """An append whose column types cannot be widened losslessly to the table's."""


class TableExistsError(Exception):
    """A load that may only create its table found one."""


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _lossless(src: T.DataType, dst: T.DataType) -> bool:
    if src == dst or isinstance(src, T.NullType):
        return True
    s, d = type(src), type(dst)
    if s in _INTEGRAL_RANK and d in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[s] <= _INTEGRAL_RANK[d]
    if isinstance(dst, T.DoubleType):
        return s in (T.FloatType, T.ByteType, T.ShortType, T.IntegerType)
    if isinstance(dst, T.DecimalType) and isinstance(src, T.DecimalType):
        return dst.scale >= src.scale and dst.precision - dst.scale >= src.precision - src.scale
    if isinstance(dst, T.DecimalType) and s in _INTEGRAL_RANK:
        return dst.precision - dst.scale >= {1: 3, 2: 5, 3: 10, 4: 20}[_INTEGRAL_RANK[s]]
    if isinstance(dst, T.TimestampType) and isinstance(src, T.DateType):
        return True
    return False


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_schema(spark: SparkSession, name: str) -> T.StructType:
    """The table's columns and types as the catalog records them (partition columns last).

    Resolving the relation reads only metadata; no file is opened until a job runs.
    """
    return spark.table(name).schema


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def align_to_table(spark: SparkSession, df: DataFrame, table: str, evolve: bool = True) -> DataFrame:
    """Return ``df`` in the table's column order and types, adding new columns to the table.

    Columns missing from ``df`` are NULL. Columns new to the table are added (nullable)
    when ``evolve``; otherwise they are an error. Types widen losslessly or raise
    :class:`SchemaConflictError` before anything is written.
    """
    target = table_schema(spark, table)
    tfields = {f.name: f for f in target.fields}
    conflicts = [
        f"{f.name}: {f.dataType.simpleString()} -> {tfields[f.name].dataType.simpleString()}"
        for f in df.schema.fields
        if f.name in tfields and not _lossless(f.dataType, tfields[f.name].dataType)
    ]
    if conflicts:
        raise SchemaConflictError(f"cannot append to {table}: " + "; ".join(conflicts))
    new = [f for f in df.schema.fields if f.name not in tfields]
    if new and not evolve:
        raise SchemaConflictError(f"cannot append to {table}: new columns {[f.name for f in new]}")
    if new:
        add_columns(spark, table, [(f.name, _storable(f.dataType).simpleString()) for f in new])
        target = table_schema(spark, table)
    present = set(df.columns)
    cols = [
        f"CAST({_ident(f.name) if f.name in present else 'NULL'} AS {f.dataType.simpleString()}) AS {_ident(f.name)}"
        for f in target.fields
    ]
    return df.selectExpr(*cols)


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _storable(dtype: T.DataType) -> T.DataType:
    return T.StringType() if isinstance(dtype, T.NullType) else dtype


def add_columns(spark: SparkSession, table: str, fields: list[tuple[str, str]]) -> None:
    if fields:
        spec = ", ".join(f"`{n}` {t}" for n, t in fields)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({spec})")


def create_table(
    df: DataFrame,
    table: str,
    partition_by: list[str] | None = None,
    bucket_by: list[str] | None = None,
    num_buckets: int | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Create (or replace) a Parquet table from ``df``."""
    w = df.write.format("parquet").mode("overwrite")
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if bucket_by:
        w = w.bucketBy(num_buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *bucket_by)
        w = w.sortBy(*bucket_by)
    w.saveAsTable(table)


def written_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder that the cluster shares and return a frame that reads it.

    Later steps then start from files that outlive any executor.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append(spark: SparkSession, df: DataFrame, table: str, evolve: bool = True, overwrite: bool = False) -> int:
    """Append ``df`` (creating the table if absent) and return the rows written, in one job.

    With ``overwrite`` the rows replace all that the table holds; its columns stay.
    """
    obs = Observation(f"append_{uuid.uuid4().hex[:8]}")
    if not table_exists(spark, table):
        create_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), table)
        return int(obs.get["rows"])
    aligned = align_to_table(spark, df, table, evolve).observe(obs, F.count(F.lit(1)).alias("rows"))
    aligned.write.insertInto(table, overwrite=overwrite)
    return int(obs.get["rows"])


def overwrite_partition(spark: SparkSession, df: DataFrame, table: str, column: str, value: str, evolve: bool = True) -> int:
    """Replace exactly one partition ``column = value`` with ``df``; other partitions stay.

    Running it again with the same rows leaves the same partition, so a replayed
    micro-batch adds nothing.
    """
    obs = Observation(f"overwrite_{uuid.uuid4().hex[:8]}")
    aligned = align_to_table(spark, df.drop(column) if column in df.columns else df, table, evolve)
    data_cols = [c for c in aligned.columns if c != column]
    view = f"__tm_batch_{uuid.uuid4().hex[:10]}"
    aligned.select(*data_cols).observe(obs, F.count(F.lit(1)).alias("rows")).createOrReplaceTempView(view)
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    session = aligned.sparkSession  # inside foreachBatch the batch frame has its own session and views
    try:
        session.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = '{escaped}') "
            f"SELECT {', '.join(f'`{c}`' for c in data_cols)} FROM {view}"
        )
    finally:
        session.catalog.dropTempView(view)
    return int(obs.get["rows"])


def overwrite_partitions(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace the partitions of ``table`` that ``df`` has rows of; the others stay."""
    mode = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        df.select(*table_schema(spark, table).fieldNames()).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(mode, previous)


def truncate(spark: SparkSession, table: str) -> None:
    """Remove every row and keep the schema."""
    spark.sql(f"TRUNCATE TABLE {table}")


class ConcurrentChangeError(Exception):
    """The table was replaced by another writer after this writer read it."""


VERSION_PROPERTY = "tidemark.version"
_swap_locks: dict[str, threading.Lock] = {}
_swap_locks_guard = threading.Lock()


def writer_lock(table: str) -> threading.Lock:
    """The lock that serialises metadata changes of ``table`` between threads of this application."""
    with _swap_locks_guard:
        return _swap_locks.setdefault(table.lower(), threading.Lock())


def read_versioned(spark: SparkSession, table: str) -> tuple[int, DataFrame]:
    """The table's version and a frame reading it, taken together (never between the two renames of a swap)."""
    with writer_lock(table):
        return table_version(spark, table), spark.table(table)


def table_version(spark: SparkSession, table: str) -> int:
    """How many staged replacements the table has had (0 for a table never replaced)."""
    return number_property(spark, table, VERSION_PROPERTY)


def number_property(spark: SparkSession, table: str, name: str) -> int:
    """A table property that holds a whole number, 0 when it is unset."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    value = props.get(name, "0")
    return int(value) if value.isdigit() else 0


def replace_via_stage(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    bucket_by: list[str] | None = None,
    num_buckets: int | None = None,
    observation: Observation | None = None,
    expected_version: int | None = None,
    properties: dict[str, str] | None = None,
) -> int:
    """Write ``df`` to a staged table, then swap it in for ``table``; returns the new version.

    Needed when ``df`` reads ``table`` itself, which Spark refuses to overwrite in place.
    Executors lost during the write only re-run tasks; the swap happens after the job
    commits. Each swap raises the table's version property by one. With
    ``expected_version`` (the version read before computing ``df``) the swap is refused
    with :class:`ConcurrentChangeError` when another writer swapped in between, so the
    caller can recompute from the new state. The check and swap are serialised between
    writers of this application; writers in other applications need an external lock.
    ``properties`` are set on the new table before it is swapped in.
    Unpartitioned tables only: renaming partitioned tables would lose partitions.
    """
    suffix = uuid.uuid4().hex[:10]
    staged, old = f"{table}__staged_{suffix}", f"{table}__old_{suffix}"
    create_table(df.observe(observation, F.count(F.lit(1))) if observation else df, staged, bucket_by=bucket_by, num_buckets=num_buckets)
    with writer_lock(table):
        exists = table_exists(spark, table)
        current = table_version(spark, table) if exists else 0
        if expected_version is not None and current != expected_version:
            spark.sql(f"DROP TABLE IF EXISTS {staged}")
            raise ConcurrentChangeError(f"{table} moved from version {expected_version} to {current}")
        entries = {VERSION_PROPERTY: current + 1, **(properties or {})}
        spark.sql(f"ALTER TABLE {staged} SET TBLPROPERTIES ({', '.join(f"'{k}' = '{v}'" for k, v in entries.items())})")
        if exists:
            spark.sql(f"ALTER TABLE {table} RENAME TO {old}")
            spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
            spark.sql(f"DROP TABLE {old}")
        else:
            spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
    return current + 1


_in_flight: dict[str, list[object]] = {}
_in_flight_guard = threading.Lock()


@contextlib.contextmanager
def load_in_flight(table: str, load_time: object):
    """Mark an append stamped ``load_time`` as running against ``table`` until the block ends."""
    key = table.lower()
    with _in_flight_guard:
        _in_flight.setdefault(key, []).append(load_time)
    try:
        yield
    finally:
        with _in_flight_guard:
            _in_flight[key].remove(load_time)


def earliest_load_in_flight(table: str) -> object | None:
    """The earliest load time of appends still running against ``table`` in this application."""
    with _in_flight_guard:
        running = list(_in_flight.get(table.lower(), []))
    return min(running) if running else None
