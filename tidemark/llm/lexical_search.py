"""Ranked search over whole documents through an index grouped by document length."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import order_hash, plain_words, staged

_NO_ID = np.iinfo(np.int64).max


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences count for in a document of normaliser ``m``, before the term's weight."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


class StratifiedBlock:
    """An index of some documents: by normaliser ``m``, and in each such stratum by term and occurrences.

    All postings with the same stratum, term and number of occurrences share one impact, which
    is worked out once. The greatest impact of a term bounds what it can add in the stratum.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tf: np.ndarray, n_terms: int):
        self.ids = ids
        values, stratum = np.unique(m, return_inverse=True)
        doc = np.repeat(np.arange(len(ids)), sizes)
        by = np.lexsort((tf, terms, stratum[doc]))
        self.doc, self.term, tf, of = doc[by], terms[by], tf[by], stratum[doc[by]]
        new = np.ones(len(by), bool)
        new[1:] = (of[1:] != of[:-1]) | (self.term[1:] != self.term[:-1]) | (tf[1:] != tf[:-1])
        once = impact(tf[new], values[of[new]])
        self.impact = np.repeat(once, np.diff(np.append(np.flatnonzero(new), len(by))))
        self.edges = np.searchsorted(of, np.arange(len(values) + 1))
        self.most = np.zeros((len(values), n_terms))
        self.most[of[new], self.term[new]] = once  # occurrences ascend, so the greatest impact stays

    def search(self, weights: np.ndarray, bounds: np.ndarray, top: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` documents, by score and then id, of ``best`` and this block.

        Strata are visited from the highest bound down, until no document of the next one could enter.
        """
        scores, ids = best
        for s in np.argsort(-bounds, kind="stable"):
            least = scores[-1] if len(scores) == top else 1
            if bounds[s] < least:
                break
            a, b = self.edges[s], self.edges[s + 1]
            asked = np.flatnonzero(weights[self.term[a:b]]) + a
            docs, at = np.unique(self.doc[asked], return_inverse=True)
            found = np.zeros(len(docs), np.int64)
            np.add.at(found, at, weights[self.term[asked]] * self.impact[asked])
            good = found >= least
            if good.any():
                scores, ids = np.append(scores, found[good]), np.append(ids, self.ids[docs[good]])
                first = np.lexsort((ids, -scores))[:top]
                scores, ids = scores[first], ids[first]
        return scores, ids


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, max_query_bytes: int = 32_000_000) -> DataFrame:
    """The ``top`` documents of highest score for each row of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores go by
    ascending ``doc_id``, and documents without a common term are not ranked. A null or empty
    text has no terms. Repeated rows of ``docs`` are ranked each, equal rows of ``items`` once.
    Ids are integers; a document with a null id ranks last among equals.

    The texts of ``items`` travel to all tasks. If they have more than ``max_query_bytes``, they
    are taken in parts of about that size, each with its own pass over the documents.

    1. Every document gives its length and its occurrences of the terms asked for.
    2. Sums over all documents give the terms' weights and the documents' normalisers.
    3. Documents are sorted by normaliser, so that each task indexes few strata, and each task
       searches all items, keeping ``top`` documents an item.
    4. The best of all tasks are ranked.
    """
    asked = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    parts = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // max_query_bytes
    of_part = F.pmod(F.xxhash64("text"), F.lit(parts))
    found = [_rank_for(docs, asked.where(of_part == i), top) for i in range(parts)]
    return reduce(DataFrame.unionByName, found)


def _rank_for(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    queries = items.orderBy("item_id", "text").collect()
    counts = [Counter(plain_words(q["text"])) for q in queries]
    number = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
    kind, item_kind = docs.schema["doc_id"].dataType, items.schema["item_id"].dataType

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sizes, terms, tf = [], [], []
                for text in part.column("text").to_pylist():
                    words = plain_words(text)
                    held = Counter(map(number.get, words))
                    held.pop(None, None)
                    sizes.append(len(words))
                    terms.append(list(held))
                    tf.append(list(held.values()))
                columns = [pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(tf, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n", "terms", "tf"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    held = staged(texts.mapInArrow(count_terms, "doc_id long, n long, terms array<int>, tf array<long>"), "terms")
    n_docs, n_words = held.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = dict(held.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weights = np.zeros((len(queries), max(1, len(number))), np.int64)
    for i, terms in enumerate(counts):
        for t, times in terms.items():
            weights[i, number[t]] = times * term_weight(n_docs, holding.get(number[t], 0))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(weights)
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                part = batch.slice(at, 10_000)
                terms, tf = part.column("terms"), part.column("tf")
                columns = part.column("doc_id").fill_null(_NO_ID), part.column("m"), terms.value_lengths(), terms.flatten(), tf.flatten()
                block = StratifiedBlock(*(c.to_numpy(zero_copy_only=False) for c in columns), weights.shape[1])
                bounds = weights.astype(float) @ block.most.T
                best = [block.search(w, b, top, had) for w, b, had in zip(weights, bounds, best)]
        item = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        scores, ids = (np.concatenate([b[i] for b in best] or [np.empty(0, np.int64)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], ["item", "doc_id", "score"])

    normaliser = F.expr(f"25 + (75 * n * {n_docs}) div {max(1, n_words or 0)}")
    by_length = held.where("size(terms) > 0").withColumn("m", normaliser).repartitionByRange("m", order_hash(1, "doc_id"))
    found = by_length.sortWithinPartitions("m").select("doc_id", "m", "terms", "tf").mapInArrow(search, "item long, doc_id long, score long")
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    names = items.sparkSession.createDataFrame([(i, q["item_id"]) for i, q in enumerate(queries)], f"item long, item_id {item_kind.simpleString()}")
    return ranked.join(names, "item").select("item_id", "rank", F.col("doc_id").cast(kind).alias("doc_id"), "score")
