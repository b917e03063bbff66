"""Document fingerprints from Lempel-Ziv phrases, and how alike neighbouring documents are."""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIGNATURE = 64


def parse_phrases(text: str, phrases: set[str], begun: str = "") -> str:
    """Add the Lempel-Ziv (LZ78) phrases of ``text`` to ``phrases``; return the unfinished last one.

    Each phrase is the shortest stretch not yet in the dictionary. ``begun`` continues an
    earlier call, so that texts with a common beginning share its parse.
    """
    add = phrases.add
    for c in text:
        begun += c
        if begun not in phrases:
            add(begun)
            begun = ""
    return begun


def signature(phrases: set[str], size: int = SIGNATURE) -> np.ndarray:
    """The ``size`` smallest of the phrases' hashes, sorted: a minimum-hash signature of the set."""
    h = np.fromiter((crc32(p.encode("utf-8", "surrogatepass")) for p in phrases), np.uint32, len(phrases))
    h ^= h >> 16
    h *= np.uint32(0x85EBCA6B)
    h ^= h >> 13
    h *= np.uint32(0xC2B2AE35)
    h ^= h >> 16
    h = np.unique(h)
    return h[:size]


def likeness(a: np.ndarray, b: np.ndarray, size: int = SIGNATURE) -> float:
    """Estimated share of common phrases: of the smallest hashes of both sets together, those in both."""
    least = np.union1d(a, b)[:size]
    return float(np.isin(least, np.intersect1d(a, b, True)).mean()) if len(least) else 1.0


def fingerprint_edits(docs: DataFrame, range_bytes: int = 12_000_000, max_ranges: int = 250_000) -> DataFrame:
    """Fingerprint every whole text and an edited copy, and compare both with the next document.

    Documents stand in descending order of ``doc_id`` (nulls last, equal ids by text), the first
    one following the last. The edited text has its last half replaced by as many characters
    from the start of the next document. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``. A null text
    counts as empty; ids must be numbers; two empty texts are wholly alike, and an empty and another text not at all.

    The order is cut into ranges of ``doc_id`` of about ``range_bytes``, or into ``max_ranges``
    longer ones. Each range also gets the first document of the following one, so a task streams
    through its range and holds two documents at a time, however long the range is.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text") + 64), F.lit(0)).alias("b")).first()["b"]
    ranges = min(max_ranges, max(1, math.ceil(total / range_bytes)))
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges))) if ranges > 1 else []
    at = F.lit(len(cuts)) - F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(_cuts_below(cuts))
    placed = docs.withColumn("_range", at.cast("int"))
    heads = placed.groupBy("_range").agg(F.max(F.struct("doc_id", "text")).alias("head"))
    numbers = sorted(r[0] for r in heads.select("_range").collect())
    before = {n: numbers[i - 1] for i, n in enumerate(numbers)}
    follows = spark.createDataFrame(list(before.items()), "_range int, _into int")
    heads = heads.join(F.broadcast(follows), "_range").select("head.doc_id", "head.text", F.col("_into").alias("_range"), F.lit(1).alias("_last"))
    ordered = (
        placed.withColumn("_last", F.lit(0))
        .unionByName(heads)
        .repartitionById(len(cuts) + 1, "_range")
        .sortWithinPartitions("_range", "_last", F.desc_nulls_last("doc_id"), F.desc("text"))
    )
    schema = docs.selectExpr(
        "doc_id", "0L as n_chars", "'' as edited_sha256", "'' as fingerprint", "'' as edited_fingerprint", "0d as near_edited", "0d as near_next"
    ).schema
    return ordered.mapInArrow(_compare_neighbours, schema)


def _cuts_below(cuts: list[float]) -> Column:
    """How many of the sorted ``cuts`` are at most ``doc_id``.

    The cuts stand in rows of equal length; only the last row that begins at or below the id is searched.
    """
    if not cuts:
        return F.lit(0)
    width = math.isqrt(len(cuts)) + 1
    rows = [[int(c) for c in cuts[i : i + width]] for i in range(0, len(cuts), width)]
    held = lambda numbers, kind: F.from_json(F.lit(json.dumps(numbers)), kind)
    below = lambda values: F.size(F.filter(values, lambda c: c <= F.col("doc_id")))
    full = below(held([r[0] for r in rows], "array<bigint>")) - 1
    return F.when(full < 0, 0).otherwise(full * width + below(F.get(held(rows, "array<array<bigint>>"), full)))


class _Document:
    def __init__(self, doc_id, text: str):
        self.doc_id, self.text = doc_id, text
        self.kept = len(text) - len(text) // 2
        self.half: set[str] = set()
        self.begun = parse_phrases(text[: self.kept], self.half)
        self.print = self._finished(text[self.kept :])

    def _finished(self, rest: str) -> np.ndarray:
        phrases = self.half.copy()
        begun = parse_phrases(rest, phrases, self.begun)
        return signature(phrases | {begun} if begun else phrases)

    def row(self, following: _Document) -> tuple:
        put = following.text[: len(self.text) // 2]
        edited = self._finished(put)
        digest = hashlib.sha256((self.text[: self.kept] + put).encode("utf-8", "surrogatepass")).hexdigest()
        return (
            self.doc_id, len(self.text), digest, _hex(self.print), _hex(edited), likeness(self.print, edited), likeness(self.print, following.print),
        )


def _hex(signature: np.ndarray) -> str:
    return signature.astype(">u4").tobytes().hex()


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    held: _Document | None = None
    for batch in batches:
        types[0] = batch.schema.field("doc_id").type
        rows = []
        for doc_id, text, last in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "_last"))):
            document = _Document(doc_id, text)
            if held is not None:
                rows.append(held.row(document))
            held = None if last else document
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
