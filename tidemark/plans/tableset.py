"""Access to a folder of Parquet tables named ``<folder>/<table>.parquet`` and the run parameters of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc

# Default high-water mark: the instant of the last silver run recorded in the given silver table.
DEFAULT_MARK = dt.datetime(2025, 11, 25, 2, 0, 0, tzinfo=UTC)
# Default run time stamped on rows a silver run writes, and load time of a batch load; injected so reruns agree.
DEFAULT_RUN_TIME = dt.datetime(2026, 1, 10, 0, 0, 0, tzinfo=UTC)
DEFAULT_LOAD_TIME = dt.datetime(2026, 1, 9, 6, 0, 0, tzinfo=UTC)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
