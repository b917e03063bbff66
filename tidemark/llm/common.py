"""What the corpus operators share: staged tables, order-preserving running totals, word hashes and source numbers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def staged(df: DataFrame, label: str, partition_by: str | None = None, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the folder that the cluster shares and return a frame that reads it.

    Later steps then start from files that outlive any executor.
    """
    return _written(df, new_run_dir(df.sparkSession, label), partition_by, compression)


def _written(df: DataFrame, path: str, partition_by: str | None, compression: str) -> DataFrame:
    """Write and read ``df``; what was shuffled for it is freed at once, not when the driver next collects garbage."""
    spark, steps = df.sparkSession, _steps.get()
    if steps is not None:
        steps.append(path)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    previous = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        writer.option("compression", compression).parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, previous)
    return spark.read.schema(df.schema).parquet(path)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


@contextmanager
def staged_for_now(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``staged`` for steps that finish inside the ``with`` block; its end deletes the files."""
    path = new_run_dir(df.sparkSession, label)
    try:
        yield _written(df, path, None, "snappy")
    finally:
        _delete(df.sparkSession, path)


def staged_result(spark: SparkSession, make: Callable[[], DataFrame], label: str) -> DataFrame:
    """``staged`` for the result of ``make``; the files that ``make`` staged on the way are then deleted."""
    steps: list[str] = []
    token = _steps.set(steps)
    try:
        result = make()
    finally:
        _steps.reset(token)
    try:
        return staged(result, label)
    finally:
        for path in steps:
            _delete(spark, path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def order_hash(seed: int, *columns: str) -> Column:
    """A seeded hash from 0 to 2**62 - 1; sorting by it shuffles rows the same way in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 2)


def hash_bucket(order: Column, rows: int, rows_per_bucket: int = 4096) -> Column:
    """The leading bits of an ``order_hash``, as many as give buckets of about ``rows_per_bucket`` rows."""
    bits = max(0, math.ceil(math.log2(max(1, rows) / rows_per_bucket)))
    return F.shiftright(order, 62 - bits)


def running_start(df: DataFrame, value: Column, by: list[str], bucket: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``by`` that come before.

    Rows are ordered by ``bucket`` and then ``order``. Only the rows of one bucket meet in one
    task; the totals of whole buckets are summed in a table with one row for each bucket, so
    that a ``by`` value holding a large share of all rows is still spread over many tasks.
    ``by`` and ``bucket`` must not be null.
    """
    keys = [*by, bucket]
    earlier = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        df.groupBy(*keys)
        .agg(F.sum(value).alias("_sum"))
        .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(before, keys)
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .drop("_before", "_inside")
    )


class WordHashes(dict):
    """64-bit hashes of words given as bytes, remembered for up to ``limit`` words at a time."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) < 64:
            self[word] = value
        return value


#: Maps A-Z to a-z and every ASCII byte that is no letter or digit to a space.
_PLAIN = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def plain_words(text: bytes | None) -> list[bytes]:
    """The stretches of ASCII letters, ASCII digits and all non-ASCII characters of a UTF-8 text, with A-Z in lower case."""
    return (text or b"").translate(_PLAIN).split()
