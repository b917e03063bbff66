"""Exact set-similarity join of documents on word n-grams, and the groups that its links form."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import WordHashes, staged, staged_for_now
from tidemark.operators.components import connected_components

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def shingles(text: bytes | None, width: int, words: WordHashes) -> np.ndarray:
    """64-bit hashes of all stretches of ``width`` words in a text, in order.

    Words are separated by ASCII white space and compared with A-Z in lower case. A text of
    fewer words is one stretch; a text without words has none.
    """
    found = (text or b"").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    width = min(width, len(h))
    total = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * _MIX + h[i : len(h) - width + 1 + i]
    return _mixed(total)


def shingle_set(text: bytes | None, width: int, words: WordHashes) -> np.ndarray:
    """The distinct ``shingles`` of a text, sorted."""
    return np.unique(shingles(text, width, words))


class Rarity:
    """How common elements are, roughly: the logarithm of a count for each range of hashes."""

    def __init__(self, steps: np.ndarray):
        self.steps, self.shift = steps, np.uint64(64 - int(math.log2(len(steps))))

    @staticmethod
    def bucket(elements: np.ndarray, buckets: int) -> np.ndarray:
        return (elements >> np.uint64(64 - int(math.log2(buckets)))).astype(np.int64)

    def __call__(self, elements: np.ndarray) -> np.ndarray:
        return self.steps[(elements >> self.shift).astype(np.int64)]


class Likeness:
    """Two sets are alike if their intersection has at least ``percent`` of their union's elements."""

    def __init__(self, percent: int):
        self.percent = percent

    def alike(self, a: int, b: int, common: int) -> bool:
        return 100 * common >= self.percent * (a + b - common)

    def least_common(self, size: int) -> int:
        """The fewest elements that a set of ``size`` shares with a set like it."""
        return -(-self.percent * size // 100)

    def largest(self, size: int) -> int:
        return 100 * size // self.percent

    @lru_cache(1000)
    def level(self, size: int) -> int:
        return max(0, math.ceil(math.log(max(1, size)) / math.log(1.5)))

    @lru_cache(1000)
    def parts(self, level: int) -> tuple[int, int, np.ndarray]:
        """The most elements in which two like sets of a level can differ, and the edges of over twice as many hash ranges."""
        size = math.ceil(1.5**level)
        differ = 2 * size * (100 - self.percent) // (100 + self.percent)
        n = 2 * differ + 1
        return differ, n, np.array([(i << 64) // n for i in range(1, n)], np.uint64)

    def keys(self, elements: np.ndarray, rarity: Rarity) -> np.ndarray:
        """Hashes of parts of a set, at least one of which every like set gives too.

        The hash range is cut into parts. Two like sets agree in all parts but as many as the
        elements in which they can differ. So if each gives one part more than that, and all
        choose by one order, they have one in common. The order puts parts first that few other
        sets will have: those with a rare element, then those with many. Sets are cut alike if
        the larger one has the same level; a set therefore gives keys for its own level and
        those of larger like sets. On small levels, where parts could be empty, single elements
        take the place of parts, as many as a set can have besides those it must share.
        """
        n, common = len(elements), rarity(elements)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(elements, dtype=np.uint64)])
        out = []
        for level in range(self.level(n), self.level(self.largest(n)) + 1):
            place = np.uint64(level << 32)
            if level <= 7:
                keys, wanted = _mixed(elements + place), n - self.least_common(n) + 1
                order = common.astype(np.uint64) << np.uint64(58)
            else:
                differ, count, edges = self.parts(level)
                cut = np.concatenate([[0], np.searchsorted(elements, edges), [n]])
                keys = _mixed(sums[cut[1:]] - sums[cut[:-1]] + np.arange(1, count + 1, dtype=np.uint64) * _MIX + place)
                held, wanted = np.diff(cut), differ + 1
                rarest = np.full(count, 63, np.uint64)
                rarest[held > 0] = np.minimum.reduceat(common, cut[:-1][held > 0])
                order = rarest << np.uint64(58) | (63 - np.minimum(held, 63)).astype(np.uint64) << np.uint64(52)
            order |= keys >> np.uint64(12)
            out.append(keys[np.argpartition(order, wanted - 1)[:wanted]] if wanted < len(keys) else keys)
        return np.concatenate(out)


def divide_skip(lists: list[list[int]], least: int, skip: Callable[[int], bool]) -> Iterator[tuple[int, int]]:
    """Members of at least ``least`` of the sorted lists, each with the number of lists that hold it.

    The short lists are merged with a heap. What occurs there often enough is then looked up in
    the long lists by binary search, which are never read in full. Members that ``skip`` names
    at that point are passed over.
    """
    lists = sorted(lists, key=len)
    long = min(least - 1, int(least / (0.0085 * math.log2(len(lists[-1]) + 1) + 1)))
    short, rest = lists[: len(lists) - long], lists[len(lists) - long :]
    for member, seen in groupby(heapq.merge(*short)):
        count = sum(1 for _ in seen)
        if count < least - long or skip(member):
            continue
        for i, held in enumerate(rest):
            at = bisect_left(held, member)
            count += at < len(held) and held[at] == member
            if count + len(rest) - i - 1 < least:
                break
        else:
            yield member, count


def links_within(sets: list[np.ndarray], like: Likeness, many: int = 256) -> list[tuple[int, int]]:
    """Links between like sets, as few as join all that are linked directly or through others.

    Each set is looked up in inverted lists of the earlier ones by ``divide_skip``. Among more
    than ``many`` sets there may be thousands of near copies, whose lists would all be long. There
    the lists hold departures from the usual set, which has the elements of more than half of the
    sets: what a set has besides, and what it lacks. What near copies all share is then in no list.
    Two sets differ in as many elements as their departures do. If those are few enough, the sets
    are alike with no departure in common; all others share as many as the search asks for.
    """
    root = list(range(len(sets)))
    out: list[tuple[int, int]] = []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def link(i: int, j: int) -> None:
        if find(i) != find(j):
            root[find(i)] = find(j)
            out.append((i, j))

    elements, at, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    usual = np.flatnonzero(2 * count > len(sets)) if len(sets) > many else np.empty(0, np.int64)
    departures = [np.setxor1d(x, usual, assume_unique=True) for x in np.split(at, np.cumsum([len(s) for s in sets])[:-1])]
    postings: dict[int, list[int]] = {}
    order = sorted((i for i in range(len(sets)) if len(sets[i])), key=lambda i: len(departures[i]))
    # By number of departures and size: one earlier set of each group that still stands alone.
    earlier: dict[int, dict[int, list[int]]] = {}
    for place, i in enumerate(order):
        size, away = len(sets[i]), len(departures[i])
        most = like.largest(size) - size
        for other_away, by_size in earlier.items():
            if away + other_away > most:
                break
            for other_size, others in by_size.items():
                if like.alike(size, other_size, (size + other_size - away - other_away) // 2):
                    for j in others:
                        link(i, j)
                    del others[1:]
        held = departures[i][count[departures[i]] > 1].tolist()
        lists, least = [x for e in held if (x := postings.get(e))], max(1, away - most)
        if len(lists) >= least:
            for other, both in divide_skip(lists, least, lambda x, i=i: find(i) == find(order[x])):
                j = order[other]
                if like.alike(size, len(sets[j]), (size + len(sets[j]) - away - len(departures[j])) // 2 + both):
                    link(i, j)
        for e in held:
            postings.setdefault(e, []).append(place)
        earlier.setdefault(away, {}).setdefault(size, []).append(i)
    return out


def _whole(elements: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(_mixed(elements.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(elements))).astype(np.int64)[0])


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, so that a task never holds the sets of a whole batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _count_shingles(texts: DataFrame, width: int, buckets: int = 2**18) -> Rarity:
    """Count the stretches of all texts by ``buckets`` ranges of their hashes; each leaves its count's logarithm."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = WordHashes(), np.zeros(buckets, np.int64)
        for part in _slices(batches):
            for text in part.column("text").to_pylist():
                np.add.at(total, Rarity.bucket(shingles(text, width, words), buckets), 1)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket")
    steps = np.zeros(buckets, np.uint8)
    found = counted.agg(F.floor(F.log2(F.sum("n") + 1)).cast("byte").alias("step")).toArrow()
    steps[found.column("bucket").to_numpy()] = found.column("step").to_numpy()
    return Rarity(steps)


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, block_elements: int = 2_000_000) -> DataFrame:
    """Group documents whose sets of ``width``-word stretches are alike, directly or through others.

    Two documents link when the intersection of their sets has at least ``percent`` hundredths
    of the union's elements. Returns ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id`` (the smallest ``doc_id`` that links reach, itself included). No link is
    missed: candidates come from a partition of the sets that like sets can't avoid sharing.
    Texts without words, or null, are linked with nothing. A document with a null id takes part
    and gets the component of its group, null if it has none.

    1. All stretches are counted by ranges of their hashes, to tell common ones. The counts only
       choose the keys, so their coarseness costs time but no link.
    2. Every document gives its set's hash and part keys; equal sets go on as one. Sets with a common key are candidates; blocks are the components of candidates.
       Sets go by their hash, so that those without an id connect others as well.
    3. Within a block a T-occurrence search over inverted lists finds the links. A block of more
       than ``block_elements`` elements is dealt into chunks, and every two chunks meet in a task.
    4. The components of the links are the groups.
    """
    like = Likeness(percent)

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    rarity = docs.sparkSession.sparkContext.broadcast(_count_shingles(texts, width))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for part in _slices(batches):
            sets = [shingle_set(t, width, words) for t in part.column("text").to_pylist()]
            whole = [_whole(s) for s in sets]
            keys = pa.array([like.keys(s, rarity.value).astype(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64()))
            columns = [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole, pa.int64()), keys]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "whole", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    with staged_for_now(texts.mapInArrow(describe, f"doc_id {kind}, n_shingles long, whole long, keys array<long>"), "keys") as keyed:
        described = staged(keyed.drop("keys"), "shingles")
        keys = keyed.where("n_shingles > 0").select("whole", F.explode("keys").alias("key"))
        shared = keys.groupBy("key").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a <> b").select("key", "a")
        candidates = keys.join(shared, "key").where("whole <> a").select(F.col("whole").alias("b"), "a").distinct()
        near = connected_components(candidates)

    first = described.where("n_shingles > 0").groupBy("whole").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n"))
    blocks = near.join(first, F.col("node") == F.col("whole")).select("whole", "first", "n", F.col("component").alias("block"))

    chunks = blocks.groupBy("block").agg(F.ceil(F.sum("n") / block_elements).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("whole"), F.col("chunks")).cast("int")
    meetings = F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("chunks") - 1), chunk))
    dealt = (
        blocks.join(chunks, "block")
        .select("whole", "first", "block", chunk.alias("own"), F.explode(meetings).alias("other"))
        .select("whole", "first", "block", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))
    )

    def search(table: pa.Table) -> pa.Table:
        sets, words = table.column("whole").to_pylist(), WordHashes()
        found = links_within([shingle_set(t, width, words) for t in table.column("text").to_pylist()], like)
        return pa.table({"a": pa.array([sets[i] for i, _ in found], pa.int64()), "b": pa.array([sets[j] for _, j in found], pa.int64())})

    def name_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for part in _slices(batches):
            whole = [_whole(shingle_set(t, width, words)) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(whole, pa.int64()), part.column("text")], ["whole", "text"])

    unnamed = texts.where("doc_id is null").select("text").mapInArrow(name_sets, "whole long, text binary").dropDuplicates(["whole"])
    members = dealt.join(texts, F.col("first") == F.col("doc_id")).select("whole", "block", "p", "q", "text")
    members = members.union(dealt.where("first is null").join(unnamed, "whole").select("whole", "block", "p", "q", "text"))
    links = members.groupBy("block", "p", "q").applyInArrow(search, "a long, b long")
    same_id = first.where("first is not null").select(F.col("whole").alias("a"), F.min("whole").over(Window.partitionBy("first")).alias("b"))
    groups = connected_components(links.union(same_id.where("a <> b")))
    grouped = first.join(groups, F.col("whole") == F.col("node"), "left").select("whole", "first", F.coalesce("component", "whole").alias("group"))
    labelled = grouped.join(grouped.groupBy("group").agg(F.min("first").alias("component")), "group").select("whole", "component")
    return (
        described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("whole")).alias("whole"))
        .join(labelled, "whole", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def one_of_each_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents that give their group in ``similar_groups`` its name, with the columns of ``docs``.

    Repeated rows of one document count once. Documents with a null id have no place in a group and stay.
    """
    others = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
