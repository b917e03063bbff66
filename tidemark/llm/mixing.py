"""Mix the sources of a corpus to target weights along a low-discrepancy schedule, with Spark's own functions only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import WORD, hash_bucket, order_hash, running_start, staged

GOLDEN = (math.sqrt(5) - 1) / 2


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """How many words each source gives: ``source``, ``source_size``, ``number`` (from 0) and ``target``.

    Sources in the order of their names, null last, take ``weights`` in turn and divide
    ``share`` times all words by them. No source gives more than ``most`` times its words; what
    that leaves over goes to the others by weight. That is one common level of words per unit
    of weight, which the running sums over sources find.
    """
    names = Window.orderBy(F.asc_nulls_last("source"))
    fullest = Window.orderBy("_room", "number")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(names) - 1)
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("number", F.lit(len(weights))) + 1))
        .withColumn("_limit", F.col("source_size") * float(most))
        .withColumn("_room", F.col("_limit") / F.col("_weight"))
        .withColumn("_given", F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_level", (share * F.sum("source_size").over(everything) - F.col("_given")) / F.sum("_weight").over(onward))
        .withColumn("target", F.least("_limit", F.max("_level").over(everything) * F.col("_weight")))
        .select("source", "source_size", "number", "target")
    )


def _times_modulo(i: Column, factor: int, modulus: int) -> Column:
    """``i * factor % modulus`` without leaving 64 bits, for a modulus of up to 2**41."""
    high, low = F.shiftright(i, 20), F.pmod(i, F.lit(1 << 20))
    return F.pmod(F.pmod(high * factor, F.lit(modulus)) * (1 << 20) + low * factor, F.lit(modulus))


def source_schedule(docs: DataFrame, targets: DataFrame, block_words: int = 256) -> DataFrame:
    """The slots of the mix in order: ``slot``, ``number`` (of the source) and ``block`` (of that source).

    Slot i stands at the point i times the golden ratio, modulo 1, rounded to the grid of all
    slots, which makes the points a permutation of the grid. The cumulative weights cut the
    grid, so every source gets exactly its slots and gets them evenly spread. A source's slots,
    ranked, take its blocks one after another. ``targets`` has one row for each source.
    """
    spark = docs.sparkSession
    blocks = [r[0] for r in targets.orderBy("number").select(F.ceil(F.round("target") / block_words).cast("long")).collect()]
    total = sum(blocks)
    step = next((g for g in range(max(1, round(total * GOLDEN)), total + 2) if math.gcd(g, total) == 1), 1)
    ends = F.array(*[F.lit(sum(blocks[: i + 1])).cast("long") for i in range(len(blocks))])
    slots = spark.range(total).select(
        F.col("id").alias("slot"),
        F.shiftright("id", 12).alias("_bucket"),
        _times_modulo(F.col("id"), step, max(1, total)).alias("_point"),
    )
    slots = slots.select("slot", "_bucket", F.size(F.filter(ends, lambda e: e <= F.col("_point"))).alias("number"))
    return running_start(slots, F.lit(1), ["number"], "_bucket", ["slot"], "block").select("slot", "number", "block")


def mix(sized: DataFrame, targets: DataFrame, most: int = 2, block_words: int = 256, seed: int = 29) -> DataFrame:
    """The mix as stretches of documents: ``slot``, ``row``, ``copy`` (from 0), ``first_word``, ``words``.

    ``sized`` has ``row`` (unique), ``doc_id``, ``source`` and ``size``. Each source's documents
    are shuffled by a seeded hash and laid end to end, up to ``most`` times over, and cut into
    blocks of ``block_words``; the last block ends at the source's target. Blocks and slots
    join one to one.
    """
    rows = sized.count()
    placed = (
        sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
        .select("row", "doc_id", "size", "number", "source_size", F.round("target").cast("long").alias("_end"))
        .where("size > 0")
        .withColumn("_order", order_hash(seed, "doc_id", "size"))
        .withColumn("_bucket", hash_bucket(F.col("_order"), rows))
    )
    placed = running_start(placed, F.col("size"), ["number"], "_bucket", ["_order", "doc_id", "row"], "_start")
    copies = (
        placed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
        .withColumn("_from", F.col("_start") + F.col("copy") * F.col("source_size"))
        .withColumn("_to", F.least(F.col("_from") + F.col("size"), "_end"))
        .where("_to > _from")
    )
    pieces = copies.withColumn("block", F.explode(F.expr(f"sequence(_from div {block_words}, (_to - 1) div {block_words})")))
    begins = F.greatest("_from", F.col("block") * block_words)
    ends = F.least("_to", (F.col("block") + 1) * block_words)
    pieces = pieces.select("row", "number", "block", "copy", (begins - F.col("_from")).alias("first_word"), (ends - begins).alias("words"))
    return source_schedule(sized, targets, block_words).join(pieces, ["number", "block"]).select("slot", "row", "copy", "first_word", "words")


def taken_words(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """How much of each document the mix takes: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``slot``.

    ``size`` counts words, 0 for a null text; ``taken`` counts repeats and is at most ``most``
    times ``size``. ``slot`` is the document's first in the schedule, null if nothing is taken. Each input row has one row here, repeated ids and null sources included,
    and the same table gives the same mix in every run.
    """
    sized = staged(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", word_count().alias("size")), "sizes")
    targets = staged(source_targets(sized, weights, share, most), "targets")
    taken = mix(sized, targets, most).groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("slot"))
    return (
        sized.join(taken, "row", "left")
        .join(targets, sized["source"].eqNullSafe(targets["source"]))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "slot")
    )


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """The mixed corpus as documents with the columns of ``docs``: each one as often as the mix takes it.

    The copies are sorted by their first slot in the schedule, so any stretch holds the sources in their shares.
    Where a source reaches its target within a document, that copy ends there. A document
    without words is in no block and not in the mix.
    """
    numbered = staged(docs.withColumns({"_row": F.monotonically_increasing_id(), "_size": word_count()}), "mixed")
    sized = numbered.select(F.col("_row").alias("row"), "doc_id", "source", F.col("_size").alias("size"))
    targets = staged(source_targets(sized, weights, share, most), "targets")
    copies = mix(sized, targets, most).groupBy(F.col("row").alias("_of"), F.col("copy").alias("_copy")).agg(F.sum("words").alias("_words"), F.min("slot").alias("_slot"))
    words_with_space_before = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.slice(words_with_space_before, 1, F.col("_words").cast("int")), "")
    text = F.when(F.col("_words") < F.col("_size"), cut).otherwise(F.col("text"))
    mixed = numbered.join(copies, F.col("_row") == F.col("_of")).withColumn("text", text)
    return mixed.orderBy("_slot", "_row", "_copy").select(*docs.columns)
