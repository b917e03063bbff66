"""Short codes for vectors: each part of a vector is named by its nearest codebook entry."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import staged

#: Components are held as whole numbers of this fraction, within bounds that keep all distances exact.
SCALE = 1024
_LARGEST = 2**22


def nearest_entries(vectors: np.ndarray, book: np.ndarray, tile: int = 256, step: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """The nearest row of ``book`` for each vector, the lower index among equals, and its squared distance.

    Entries are sorted by the sum of their components. The squared gap between two sums, over
    the dimension, is never more than the squared distance. So the search starts at a vector's
    own sum and goes outwards, and ends on either side once that bound strictly exceeds the best
    distance found. Vectors of close sums are searched together, ``step`` entries at a time.
    """
    dimension, sums = vectors.shape[1], vectors.sum(axis=1)
    by_sum = np.argsort(book.sum(axis=1), kind="stable")
    entries, entry_sums = book[by_sum].astype(float), book[by_sum].sum(axis=1)
    squares = (entries**2).sum(axis=1)
    best = np.empty(len(vectors), np.int64)
    rows = np.argsort(sums, kind="stable")
    for at in range(0, len(rows), tile):
        here = rows[at : at + tile]
        x, s = vectors[here].astype(float), sums[here]
        own = (x**2).sum(axis=1)[:, None]
        left = right = int(np.searchsorted(entry_sums, s[len(s) // 2]))
        # Distance and index in one number, so that the least one is the right one among equals.
        least = np.full(len(here), np.iinfo(np.int64).max)

        def look(a: int, b: int) -> None:
            distance = own + squares[a:b] - 2 * (x @ entries[a:b].T)
            np.minimum(least, (distance.astype(np.int64) * len(book) + by_sum[a:b]).min(axis=1), out=least)

        def open_side(gap: np.ndarray) -> bool:
            return bool(((gap <= 0) | (gap**2 <= least // len(book) * dimension)).any())

        look(max(0, left - step), min(len(book), right + step))
        left, right = max(0, left - step), min(len(book), right + step)
        while True:
            down = left > 0 and open_side(s - entry_sums[left - 1])
            up = right < len(book) and open_side(entry_sums[right] - s)
            if down:
                look(max(0, left - step), left)
                left = max(0, left - step)
            if up:
                look(right, min(len(book), right + step))
                right = min(len(book), right + step)
            if not down and not up:
                break
        best[here] = least
    return best % len(book), best // len(book)


@dataclass
class VectorCodes:
    """``codes`` holds a row for each vector; ``books`` the entries by part, entry and component."""

    codes: DataFrame
    books: np.ndarray


def _matrix(column: pa.ListArray, parts: int) -> np.ndarray:
    """Vectors, cut into parts: axes are vector, part and component."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), parts, -1)


def compress_vectors(vectors: DataFrame, column: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4) -> VectorCodes:
    """Give each vector one codebook entry for each of ``parts`` equal stretches of its components.

    Components become whole numbers, ``floor(1024 * x)``. Codebooks start from the vectors of the
    ``entries`` smallest ``vec_id``. In each round all vectors choose their nearest entries, and
    each entry moves to the mean (rounded down) of those that chose it; an entry that none chose
    stays. ``codes`` has the columns of ``vectors`` besides ``column``, and adds ``code`` (binary,
    an entry's index for each part; at most 256 entries) and ``error``, the squared distance.

    Left out are vectors that are null or hold null or infinite components or NaN, and those that
    are empty or differ in length from the first. Components beyond 4096 in size count as 4096,
    and missing ones of the last part as 0. Distances are exact for parts of up to 128 such
    components, and for longer ones if these are smaller. With fewer vectors than entries, each
    starts an entry. Equal vectors get equal codes.

    Only sums by part and entry leave the tasks, so the driver holds nothing but the codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so there are 1 to 256 entries")
    kept = [c for c in vectors.columns if c not in (column, "code", "error")]
    whole = F.transform(column, lambda x: F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), F.floor(x.cast("double") * SCALE))).cast("int"))
    usable = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & (F.size(column) > 0)
    made = staged(vectors.where(usable).select(*kept, whole.alias("_v")), "vectors")
    first = made.orderBy(F.asc_nulls_last("vec_id"), "_v").select("_v").limit(entries).collect()
    size = len(first[0]["_v"]) if first else parts
    padding = [0] * (-size % parts)
    width = (size + len(padding)) // parts
    padded = F.concat("_v", F.array(*map(F.lit, padding)).cast("array<int>")) if padding else F.col("_v")
    made = made.where(F.size("_v") == size).withColumn("_v", padded)
    start = [r["_v"] + padding for r in first if len(r["_v"]) == size]
    books = np.array(start, np.int64).reshape(len(start), parts, width).transpose(1, 0, 2)
    sums = [f"s{i}" for i in range(width)]

    def choices(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, books.shape[1], width + 1), np.int64)
        for batch in batches:
            x = _matrix(batch.column("_v"), parts)
            for p in range(parts):
                index, _ = nearest_entries(x[:, p], books[p])
                np.add.at(total[p], index, np.pad(x[:, p], ((0, 0), (0, 1)), constant_values=1))
        part, entry = np.nonzero(total[:, :, -1])
        columns = [part, entry, *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["part", "entry", *sums, "n"])

    for _ in range(rounds if start else 0):
        fields = ", ".join(f"{c} long" for c in ["part", "entry", *sums, "n"])
        chosen = made.select("_v").mapInArrow(lambda batches, books=books: choices(batches, books), fields)
        books = books.copy()
        for r in chosen.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in [*sums, "n"]]).collect():
            books[r["part"], r["entry"]] = np.array([r[c] for c in sums]) // r["n"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("_v"), parts)
            found = [nearest_entries(x[:, p], books[p]) for p in range(parts)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0)
            columns = [*(batch.column(c) for c in kept), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "code", "error"])

    schema = made.select(*kept, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return VectorCodes(made.mapInArrow(encode, schema), books)
