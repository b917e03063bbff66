"""Language identification by ranked n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNDETERMINED = "und"
_CHUNK = 1_000_000
#: Stands between joined texts; this code point is never a character.
_BREAK = "\U0010ffff"


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three characters in ``text`` and how often each occurs.

    A gram is the code points of its characters, 21 bits each. Every run of other characters
    than letters is one space, and no gram is a lone space or reaches across ``_BREAK``. Long
    texts are read in pieces; the last two characters of each go before the next.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    text = f" {text} ".lower()
    tail = np.empty(0, np.uint64)
    for at in range(0, len(text), _CHUNK):
        codes = np.frombuffer(text[at : at + _CHUNK].encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        codes = np.where(_letters()[codes], codes, np.where(codes == ord(_BREAK), np.uint64(0), np.uint64(32)))
        codes = np.concatenate([tail, codes])
        codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
        old, inside = len(tail), codes != 0
        pairs = inside[:-1] & inside[1:]
        triples = pairs[:-1] & inside[2:]
        two = codes[:-1] << np.uint64(21) | codes[1:]
        three = two[:-1] << np.uint64(21) | codes[2:]
        pairs[: max(0, old - 1)] = triples[: max(0, old - 2)] = False
        new = codes[old:]
        found.append(np.unique(np.concatenate([new[(new != 32) & (new != 0)], two[pairs], three[triples]]), return_counts=True))
        tail = codes[-2:]
    return found[0] if len(found) == 1 else _merged(found)


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    counts = np.zeros(len(grams), np.int64)
    np.add.at(counts, at, np.concatenate([n for _, n in found]))
    return grams, counts


def _ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return grams[np.lexsort((grams, -counts))[:size]]


def learn_profiles(docs: DataFrame, size: int = 400) -> DataFrame:
    """The ``size`` most frequent n-grams of each language: ``lang``, ``gram``, ``rank`` from 0.

    All texts of ``docs`` count in full; rows without a text or a ``lang`` teach nothing. Equal
    counts are ranked by the gram itself.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def out(lang: str) -> pa.RecordBatch:
            grams, counts = _merged(held.pop(lang))
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

        for batch in batches:
            texts: dict[str, list[str]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                texts.setdefault(lang, []).append(text)
                if sum(map(len, texts[lang])) > _CHUNK:
                    held.setdefault(lang, []).append(_grams(f" {_BREAK} ".join(texts.pop(lang))))
            for lang, rest in texts.items():
                held.setdefault(lang, []).append(_grams(f" {_BREAK} ".join(rest)))
            for lang in [x for x, parts in held.items() if sum(len(g) for g, _ in parts) > 2_000_000]:
                yield out(lang)
        for lang in list(held):
            yield out(lang)

    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (
        docs.where("text is not null and lang is not null")
        .select("lang", "text")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(best) - 1)
        .where(F.col("rank") < size)
        .select("lang", "gram", "rank")
    )


def identify(docs: DataFrame, profiles: DataFrame, size: int = 400) -> DataFrame:
    """Name the language of each whole text: ``doc_id``, ``lang_pred``, ``score``.

    The ``size`` most frequent n-grams of a text are compared with each profile: a gram adds
    the difference of its two ranks, and ``size`` if the profile lacks it. The least sum wins;
    the first language by name wins a tie. ``score`` is 1 less the sum's share of the largest
    possible one. A text that is null or has no letter is ``und`` with score 0, and so is every
    text if no language was learned. ``profiles`` has ``size`` rows for each language, so it is
    small enough to send to every task.
    """
    langs: dict[str, dict[int, int]] = {}
    for r in profiles.collect():
        langs.setdefault(r["lang"], {})[r["gram"]] = r["rank"]
    names = sorted(langs)
    known = np.array(sorted({g for x in langs.values() for g in x}), np.uint64)
    ranks = np.array([[langs[x].get(int(g), -1) for g in known] for x in names], np.int64).reshape(len(names), len(known))

    def guess(text: str | None) -> tuple[str, float]:
        grams, counts = _grams(text or "")
        if not names or not len(grams):
            return UNDETERMINED, 0.0
        top = _ranked(grams, counts, size)
        at = np.minimum(np.searchsorted(known, top), len(known) - 1)
        found = np.where(known[at] == top, ranks[:, at], -1)
        away = np.where(found < 0, size, np.abs(found - np.arange(len(top)))).sum(axis=1)
        best = int(away.argmin())
        return names[best], float(1 - away[best] / (size * len(top)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [guess(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    schema = docs.select("doc_id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.select("doc_id", "text").mapInArrow(predict, schema)
