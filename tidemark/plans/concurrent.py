"""Silver merges running while other writers append to bronze and merge into the same table.

Writers are threads of one Spark application, each submitting its own jobs to the shared
session. Two mechanisms keep the result whole:

- Merges are optimistic: each reads the silver table's version, merges against it and
  swaps its result in only if the version is unchanged; otherwise it merges again against
  the newer table (:func:`tidemark.operators.upsert.upsert`).
- Appends register their load time while they write; a silver run reads only rows loaded
  before the earliest running append, so its mark never passes rows still being written
  (:func:`tidemark.plans.silver.run_silver`).

After the concurrent writers finish, one catch-up run from the saved mark merges whatever
the concurrent runs left for later, so silver ends holding every clean bronze row.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import silver
from tidemark.plans.bronze import ingest_batch


def merge_while_loading(
    spark: SparkSession,
    bronze_table: str,
    silver_table: str,
    marks_table: str,
    landing_path: str,
    load_time: dt.datetime,
    run_times: list[dt.datetime],
    initial_mark: dt.datetime | None,
) -> DataFrame:
    """Append ``landing_path`` to bronze while one silver run per ``run_times`` entry merges
    concurrently into ``silver_table``, then catch up from the saved mark.

    Returns one row per writer (``writer``, ``kind``, ``rows``: rows appended, or bronze
    rows a silver run read), the catch-up run last. The merged silver table stays in the
    catalog.
    """

    def append() -> tuple[str, str, int]:
        return ("append", "bronze", ingest_batch(spark, bronze_table, landing_path, load_time))

    def merge(i: int, run_time: dt.datetime) -> tuple[str, str, int]:
        run = silver.run_silver_from_saved_mark(
            spark, spark.table(bronze_table), silver_table, marks_table, run_time, initial_mark, bronze_table=bronze_table
        )
        return (f"merge_{i + 1}", "silver", int(run.read_rows))

    with ThreadPoolExecutor(max_workers=1 + len(run_times)) as pool:
        futures = [pool.submit(append)] + [pool.submit(merge, i, t) for i, t in enumerate(run_times)]
        results = [f.result() for f in futures]
    spark.catalog.refreshTable(bronze_table)
    catch_up_time = max(run_times + [load_time]) + dt.timedelta(minutes=1)
    final = silver.run_silver_from_saved_mark(
        spark, spark.table(bronze_table), silver_table, marks_table, catch_up_time, initial_mark, bronze_table=bronze_table
    )
    results.append(("catch_up", "silver", int(final.read_rows)))
    return spark.createDataFrame(results, "writer string, kind string, rows bigint")
