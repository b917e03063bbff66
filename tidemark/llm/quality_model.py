"""A factorisation machine that tells good documents from bad ones."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from numbers import Number
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import WordHashes, order_hash

WORD_SLOTS = 1 << 15
FACTORS = 8
_STEPS = 12
_STATISTICS = 10
_METADATA_SLOTS = 1 << 10
_FEATURES = WORD_SLOTS + (_STATISTICS + 1) * (_STEPS + 1) + _METADATA_SLOTS
_SYMBOLS = re.compile(rb"[#*$%&|<>{}\\^~_=@]")
_CAPITALS, _SMALL, _DIGITS, _ASCII = bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", bytes(range(128))


def _letter_cases(raw: bytes) -> tuple[int, int]:
    """How many capital and how many small letters a text in UTF-8 has, in any alphabet."""
    other = raw.translate(None, _ASCII).decode("utf-8", "surrogatepass")
    upper, lower = (len(raw) - len(raw.translate(None, letters)) for letters in (_CAPITALS, _SMALL))
    return upper + sum(map(str.isupper, other)), lower + sum(map(str.islower, other))


def _statistics(text: str, raw: bytes, words: list[bytes], distinct: int) -> list[float]:
    """Shares from 0 to 1 that describe the structure of a text."""
    n, size = max(1, len(words)), max(1, len(raw))
    lines = text.split("\n")
    upper, lower = _letter_cases(raw)
    return [
        len(_SYMBOLS.findall(raw)) / size * 4,
        upper / max(1, upper + lower),
        distinct / n,
        min(1.0, size / n / 24),
        len(set(lines)) / len(lines),
        (raw.count(b".") + raw.count(b",")) / n,
        (raw.count(b"!") + raw.count(b"?")) / n,
        (len(raw) - len(raw.translate(None, _DIGITS))) / size,
        min(1.0, n / len(lines) / 120),
        sum(a == b for a, b in zip(words, words[1:])) / n,
    ]


def _step(value: object) -> object:
    """The sign and power of two of a number, so that numbers of like size are one feature; other values as they are."""
    return (value < 0, math.frexp(value)[1]) if isinstance(value, Number) else value


def features(text: str | None, metadata: tuple, words: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one document: hashed words, structure statistics and metadata.

    The distinct words weigh as much together as one statistic. A statistic, the length and each metadata value are
    features of their own for every step of their range; the steps of metadata numbers are powers of two.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    found = raw.split()
    hashed = {w: words[w] for w in set(found)}
    slots = np.unique(np.fromiter(hashed.values(), np.uint64, len(hashed)) % np.uint64(WORD_SLOTS)).astype(np.int64)
    steps = [int(min(1.0, x) * _STEPS) for x in _statistics(text or "", raw, found, len(hashed))]
    steps.append(min(_STEPS, len(found).bit_length()))
    at = [WORD_SLOTS + i * (_STEPS + 1) + s for i, s in enumerate(steps)]
    at += [WORD_SLOTS + (_STATISTICS + 1) * (_STEPS + 1) + crc32(repr((i, _step(m))).encode()) % _METADATA_SLOTS for i, m in enumerate(metadata)]
    values = np.concatenate([np.full(len(slots), 1 / np.sqrt(max(1, len(slots)))), np.ones(len(at))])
    return np.concatenate([slots, np.array(at, np.int64)]), values.astype(np.float32)


def interaction_score(bias: float, linear: np.ndarray, factors: np.ndarray, at: np.ndarray, x: np.ndarray) -> float:
    """The machine's output for one document, in time linear in its features.

    The weights of all pairs sum to half of (sum of v x) squared less the sum of (v x) squared.
    """
    vx = factors[at] * x[:, None]
    return bias + float(linear[at] @ x) + 0.5 * float((vx.sum(axis=0) ** 2 - (vx**2).sum(axis=0)).sum())


def _fit(rows: list[tuple[np.ndarray, np.ndarray, int]], steps: int, rate: float = 0.1, decay: float = 1e-5) -> np.ndarray:
    """Adagrad on the logistic loss, 128 documents a step; returns bias, linear weights and factors in one array."""
    rng = np.random.default_rng(5)
    weights = np.concatenate([np.zeros((_FEATURES, 1)), rng.normal(0, 0.05, (_FEATURES, FACTORS))], axis=1).astype(np.float32)
    past, bias, bias_past = np.full_like(weights, 1e-2), 0.0, 1e-2
    for _ in range(-(-steps * 128 // len(rows))):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), 128):
            part = [rows[i] for i in order[start : start + 128]]
            sizes = np.array([len(a) for a, _, _ in part])
            first = np.cumsum(sizes) - sizes
            at, x = np.concatenate([a for a, _, _ in part]), np.concatenate([v for _, v, _ in part])[:, None]
            vx = weights[at, 1:] * x
            sums = np.add.reduceat(vx, first)
            out = bias + np.add.reduceat(weights[at, :1] * x, first)[:, 0] + 0.5 * (sums**2 - np.add.reduceat(vx**2, first)).sum(axis=1)
            off = 1 / (1 + np.exp(-np.clip(out, -30, 30))) - np.array([y for _, _, y in part])
            off = (off / len(part)).astype(np.float32)
            each = np.repeat(off, sizes)[:, None]
            slopes = np.concatenate([each * x, each * x * (np.repeat(sums, sizes, axis=0) - vx)], axis=1)
            touched, inverse = np.unique(at, return_inverse=True)
            grouped = np.add.reduceat(slopes[np.argsort(inverse, kind="stable")], np.searchsorted(np.sort(inverse), np.arange(len(touched))))
            grouped += decay * weights[touched]
            past[touched] += grouped**2
            weights[touched] -= rate * grouped / np.sqrt(past[touched])
            bias_past += float(off.sum()) ** 2
            bias -= rate * float(off.sum()) / bias_past**0.5
    return np.concatenate([[bias], weights[:, 0], weights[:, 1:].ravel()]).astype("<f4")


def _training_rows(labelled: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` of the rows, the same in every run; copies of a text under other ids are chosen one by one."""
    share = min(1.0, max_rows / max(1, labelled.count()))
    return labelled.where(order_hash(3, "doc_id", "text") < int(share * 2**62))


def train(labelled: DataFrame, metadata: list[str] | None = None, max_rows: int = 12_000, steps: int = 300) -> bytes:
    """Learn from ``doc_id``, ``text``, ``label`` (0 or 1) and the ``metadata`` columns; returns the model.

    At most about ``max_rows`` labelled documents are used, chosen by a hash of their id
    and text, so the model's cost does not grow with the corpus. The id serves for nothing else. Features are extracted in parallel and
    fitted in one task. Rows without a label teach nothing; without any labelled row the model gives 0.5 for
    every text.
    """
    columns = metadata or []
    sample = _training_rows(labelled.where("label is not null"), max_rows).select("text", F.col("label").cast("int"), *columns)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            rows = [features(t, m, words) for t, *m in zip(*(batch.column(c).to_pylist() for c in ["text", *columns]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([a.astype("<i4").tobytes() for a, _ in rows], pa.binary()), pa.array([v.tobytes() for _, v in rows], pa.binary()), batch.column("label")],
                ["at", "x", "label"],
            )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((a, v, y) for b in batches for a, v, y in zip(*(c.to_pylist() for c in b.columns)))
        if not rows:
            return
        model = _fit([(np.frombuffer(a, "<i4").astype(np.int64), np.frombuffer(v, "<f4"), y) for a, v, y in rows], steps)
        yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()], pa.binary())], ["model"])

    found = sample.mapInArrow(extract, "at binary, x binary, label int").repartition(1).mapInArrow(fit, "model binary").collect()
    return bytes(found[0]["model"]) if found else bytes(4 * (1 + _FEATURES * (1 + FACTORS)))


def _scored(docs: DataFrame, model: bytes, metadata: list[str], kept: list[str], least: float | None) -> DataFrame:
    """``kept`` columns of ``docs``, with a ``score`` or, given ``least``, only the rows that reach it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, words = np.frombuffer(shared.value, "<f4"), WordHashes()
        linear, factors = weights[1 : 1 + _FEATURES], weights[1 + _FEATURES :].reshape(_FEATURES, FACTORS)
        for batch in batches:
            rows = [interaction_score(float(weights[0]), linear, factors, *features(t, m, words)) for t, *m in zip(*(batch.column(c).to_pylist() for c in ["text", *metadata]))]
            scores = 1 / (1 + np.exp(-np.clip(np.array(rows, float), -30, 30)))
            if least is None:
                yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(scores)], [*kept, "score"])
            else:
                yield batch.select(kept).filter(pa.array(scores >= least))

    columns = list(dict.fromkeys([*kept, "text", *metadata]))
    schema = docs.select(*kept, *[F.lit(0.0).alias("score")] * (least is None)).schema
    return docs.select(*columns).mapInArrow(predict, schema)


def score(docs: DataFrame, model: bytes, metadata: list[str] | None = None) -> DataFrame:
    """Score every whole text: ``doc_id`` and ``score`` from 0 to 1, higher for better documents.

    Null texts count as empty ones and are scored as well.
    """
    return _scored(docs, model, metadata or [], ["doc_id"], None)


def keep_good(docs: DataFrame, model: bytes, metadata: list[str] | None = None, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with all of their columns."""
    return _scored(docs, model, metadata or [], docs.columns, least)
