"""A global shuffle of a corpus into shards, in two passes over the data."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidemark.llm.common import order_hash, staged


def shuffle_into_shards(docs: DataFrame, shards: int = 40, seed: int = 17, bucket_bytes: int = 24_000_000) -> DataFrame:
    """Shuffle all documents and write them as ``shards`` shards whose row counts differ by one at most.

    First pass: a seeded hash of ``doc_id`` and ``text`` scatters the documents over buckets of
    about ``bucket_bytes`` of text. Second pass: a task loads one bucket, puts it in a fixed
    order and applies a Fisher-Yates shuffle seeded by the bucket's number. The buckets one
    after another are the shuffled corpus; ``shards`` even cuts give each document its
    ``shard`` and its ``slot`` there, counted from 0. The result reads the written files, one
    folder for each shard.

    Null ids and texts are values like any other, and repeated rows each get their own slot.
    An empty table gives an empty result. Columns of ``docs`` already named ``shard`` or
    ``slot`` are replaced. The same rows give the same shards in every run.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("b")).first()
    rows, buckets = total["n"], max(1, math.ceil(total["b"] / bucket_bytes))
    bucket = F.pmod(order_hash(seed, "doc_id", "text"), F.lit(buckets)).cast("int")
    scattered = docs.withColumn("_bucket", bucket)
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = scattered.groupBy("_bucket").count().select("_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))

    def fisher_yates(key: tuple, table: pa.Table, start: pa.Table) -> pa.Table:
        table = table.drop_columns("_bucket")
        order = pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")])
        mixed = np.random.default_rng([seed, key[0].as_py()]).permutation(len(table))
        at = start.column("_start")[0].as_py() + np.arange(len(table))
        shard = at * shards // rows
        slot = at - -(-shard * rows // shards)
        out = table.take(pa.array(np.asarray(order)[mixed]))
        return out.append_column("slot", pa.array(slot, pa.int64())).append_column("shard", pa.array(shard, pa.int32()))

    schema = T.StructType([*docs.schema.fields, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    mixed = scattered.groupBy("_bucket").cogroup(starts.groupBy("_bucket")).applyInArrow(fisher_yates, schema)
    return staged(mixed, "shards", partition_by="shard") if rows else spark.createDataFrame([], schema)
