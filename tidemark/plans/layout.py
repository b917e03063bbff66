"""How a table's rows are laid out in files, so that filters on either of two columns skip most of them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import tables


def in_a_grid(df: DataFrame, first: Column, second: Column, n_files: int) -> DataFrame:
    """Rows in ``n_files`` partitions of about equal size, each a short range of both columns.

    Rows are sorted by ``first`` and cut into as many stripes as a stripe has files; each stripe
    is sorted by ``second`` and cut into its files. So a value with the share s of all rows lies
    in the ranges of about s * n files and a few times the square root of n more. Rows of one
    value are told apart by their place in the input, so a popular value fills several files and
    no task gets more than a file's rows. Nulls come first.
    """
    stripes = math.isqrt(n_files)
    by_first = df.withColumns({"_first": first, "_second": second, "_place": F.monotonically_increasing_id()}).repartitionByRange(
        n_files, F.col("_first").asc_nulls_first(), "_place"
    )
    striped = by_first.withColumn("_stripe", F.floor(F.spark_partition_id() * stripes / n_files))
    order = ["_stripe", F.col("_second").asc_nulls_first(), "_place"]
    return striped.repartitionByRange(n_files, *order).sortWithinPartitions(*order).select(*df.columns)


def cluster_by_columns(spark: SparkSession, table: str, first: Column, second: Column, n_files: int) -> DataFrame:
    """Rewrite an unpartitioned table into at most ``n_files`` files by :func:`in_a_grid`; returns it with each row's ``file``.

    The rewritten table has no buckets, so the next merge on its key shuffles it again.
    """
    if tables.partition_columns(spark, table):
        raise ValueError(f"{table} is partitioned; rewriting it this way would lose its partitions")
    tables.replace_via_stage(spark, in_a_grid(spark.table(table), first, second, n_files), table)
    number = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1)
    return spark.table(table).select("*", number.cast("int").alias("file"))
