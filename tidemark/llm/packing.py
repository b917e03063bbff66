"""Pack tokenised documents into training sequences with an even mixture of sources."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import staged
from tidemark.llm.tokens import word_token_ids


def _queues(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode all documents and place each in its source's queue: ``at`` is the source's tokens before it."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.asarray([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, before = word_token_ids(shared.value), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [words.encode(t or "") + end for t in part.column("text").to_pylist()]
                at = []
                for source, x in zip(part.column("source").to_pylist(), ids):
                    at.append(before[source])
                    before[source] += len(x) // 4
                columns = [part.column("doc_id"), part.column("source"), pa.array([task] * len(ids), pa.int32()), pa.array(at, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], ["doc_id", "source", "task", "at", "ids"])

    schema = docs.select("doc_id", "source", F.lit(0).alias("task"), F.lit(0).cast("long").alias("at"), F.lit(b"").alias("ids")).schema
    encoded = staged(docs.select("doc_id", "source", "text").mapInArrow(encode, schema), "tokens", compression="zstd")
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = encoded.groupBy("source", "task").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("n"))
    tasks = tasks.select(
        F.col("source").alias("_source"),
        F.col("task").alias("_task"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("n").over(Window.partitionBy("source")).alias("source_tokens"),
    )
    tasks = staged(tasks, "queues")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("task") == F.col("_task"))
    return encoded.join(tasks, same).select("doc_id", "source", (F.col("at") + F.col("_before")).alias("at"), "source_tokens", "ids")


def share_out(credit: np.ndarray, left: np.ndarray, room: int) -> np.ndarray:
    """How many tokens each queue puts into a window with ``room``: its credit, then one each by largest credit."""
    take = np.minimum(np.floor(np.maximum(credit, 0)).astype(np.int64), left)
    while (over := int(take.sum()) - room) > 0:
        take[np.argsort(credit - take, kind="stable")[:over]] -= 1
        take = np.maximum(take, 0)
    while (free := room - int(take.sum())) > 0:
        order = np.argsort(take - credit, kind="stable")
        take[order[left[order] > take[order]][:free]] += 1
    return take


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = 4096, block_windows: int = 384) -> DataFrame:
    """Fill windows of ``window`` tokens from the sources' queues by deficit round-robin.

    Every document's ids, ended by ``end_id``, lie in exactly one stretch each. Returns one row
    for a stretch: ``doc_id``, ``start`` (ids of its document before it), ``doc_tokens``, ``ids``
    (binary, little-endian 32-bit integers), ``sequence_id`` and ``offset`` there.

    The target proportions are the sources' shares of all tokens, so the queues end together.
    Each window credits a source with its proportion; what rounding leaves a source short of is
    a deficit that the next windows make up. The queues are dealt into blocks of up to
    ``block_windows`` windows, one group each; cutting every queue at the rounded multiples of
    its share carries the deficits from block to block. Only a block's last window can have padding.

    Null texts count as empty and hold the end id alone. Documents with a null source are a
    source of their own. An empty table gives no rows.
    """
    queued = _queues(docs, tokenizer_path, end_id)
    sums = queued.groupBy("source").agg(F.first("source_tokens").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    blocks = max(1, math.ceil(sums[0] / max(1, block_windows * window - sums[1])))

    n = "cast(octet_length(ids) div 4 as bigint)"
    wide = "cast({} as decimal(38, 0))"
    block = "cast((" + wide.format("({})") + f" * {blocks} - 1) div source_tokens as bigint)"
    edge = "cast((" + wide.format("({})") + " * source_tokens) div " + f"{blocks} as bigint)"
    pieces = (
        queued.withColumn("doc_tokens", F.expr(n))
        .withColumn("block", F.expr(f"explode(sequence({block.format('at + 1')}, {block.format('at + doc_tokens')}))"))
        .withColumn("_from", F.greatest("at", F.expr(edge.format("block"))))
        .withColumn("_to", F.least(F.col("at") + F.col("doc_tokens"), F.expr(edge.format("block + 1"))))
        .selectExpr(
            "block", "source", "_from", "doc_id", "_from - at as start", "doc_tokens",
            "substring(ids, cast(4 * (_from - at) + 1 as int), cast(4 * (_to - _from) as int)) as ids",
        )
    )

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        queues: dict[str | None, list[int]] = defaultdict(list)
        position = table.column("_from").to_numpy()
        sources = table.column("source").to_pylist()
        for i in np.argsort(position, kind="stable").tolist():
            queues[sources[i]].append(i)
        queue = [queues[s] for s in sorted(queues, key=lambda s: (s is None, s))]
        ids = table.column("ids").to_pylist()
        left = np.array([sum(len(ids[i]) // 4 for i in q) for q in queue], np.int64)
        share, credit = left / left.sum(), np.zeros(len(queue))
        used, next_in, rows = [0] * len(ids), [0] * len(queue), []
        for number in range(-(-int(left.sum()) // window)):
            room = min(window, int(left.sum()))
            credit += share * room
            take = share_out(credit, left, room)
            credit, left, offset = credit - take, left - take, 0
            for q, wanted in enumerate(take.tolist()):
                while wanted:
                    i = queue[q][next_in[q]]
                    part = ids[i][4 * used[i] : 4 * (used[i] + wanted)]
                    rows.append((i, used[i], part, key[0].as_py() * block_windows + number, offset))
                    size = len(part) // 4
                    used[i], wanted, offset = used[i] + size, wanted - size, offset + size
                    next_in[q] += 4 * used[i] == len(ids[i])
        at = pa.array([r[0] for r in rows], pa.int64())
        first = table.column("start").to_numpy()
        return pa.table(
            {
                "doc_id": table.column("doc_id").take(at),
                "start": pa.array([int(first[r[0]]) + r[1] for r in rows], pa.int64()),
                "doc_tokens": table.column("doc_tokens").take(at),
                "ids": pa.array([r[2] for r in rows], pa.binary()),
                "sequence_id": pa.array([r[3] for r in rows], pa.int64()),
                "offset": pa.array([r[4] for r in rows], pa.int64()),
            }
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return pieces.groupBy("block").applyInArrow(fill, f"doc_id {kind}, start long, doc_tokens long, ids binary, sequence_id long, offset long")
