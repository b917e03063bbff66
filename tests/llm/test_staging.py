"""Files that a job stages on its way are gone once its result is written."""

import os
import time

from pyspark.sql import functions as F

from tidemark.llm.common import staged, staged_result


def _bytes_under(folder):
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)


def test_only_the_result_of_staged_steps_stays(spark):
    def make():
        step = staged(spark.range(1000), "step")
        make.files = step.inputFiles()
        return step.groupBy((F.col("id") % 10).alias("k")).count()

    out = staged_result(spark, make, "result")
    assert sorted(map(tuple, out.collect())) == [(k, 100) for k in range(10)]
    assert not any(os.path.exists(f.removeprefix("file:").replace("///", "/")) for f in make.files)


def test_shuffled_rows_are_freed_when_a_step_is_written(spark):
    local = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    before = sum(map(_bytes_under, local))
    wide = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("x")).repartition(4, "x")
    assert staged(wide, "wide").count() == 200_000
    until = time.monotonic() + 20  # Spark deletes them in the background
    while (left := sum(map(_bytes_under, local)) - before) > 1_000_000 and time.monotonic() < until:
        time.sleep(0.2)
    assert left <= 1_000_000
