"""Remove lines that repeat an earlier line of the corpus, exactly or but for one word, with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import WORD, bind, staged


def _words(line: Column) -> Column:
    """The words between ASCII white space; ``line`` has no line feed."""
    return F.array_remove(F.split(F.regexp_replace(line, r"[\x09\x0B-\x0D]", " "), " "), "")


def _half_keys(words: Column) -> Column:
    """Hashes of a line's beginning and end, one of which every line within one edit has too.

    One edit leaves the beginning or the end untouched up to half of the longer line. A line
    can be the longer one or one word short of it, so it gives both halves.
    """

    def halves(size: Column) -> list[Column]:
        return [F.xxhash64(F.lit(0), F.slice(words, 1, size)), F.xxhash64(F.lit(1), F.slice(words, -size, size))]

    half, odd = F.shiftright(F.size(words), 1), F.size(words) % 2 == 1
    return F.when(odd, F.array(*halves(half), *halves(half + 1))).otherwise(F.array(*halves(half)))


def _running_xor(values: Column) -> Column:
    """Each value combined by exclusive or with all before it, in as many steps as the array's length has bits."""
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(values))
    return F.aggregate(steps, values, lambda held, step: F.transform(held, lambda x, i: x.bitwiseXOR(F.coalesce(F.get(held, i - step), F.lit(0)))))


def deletion_keys(words: Column) -> Column:
    """Hashed variants of a line: without its i-th word for every i, and whole but parted before it.

    Two lines share a variant exactly if one word changed, was added or left out between them.
    A variant is the place i and the hashes of all words with their places, combined by
    exclusive or. Leaving out the next word instead of the i-th changes only what stands at i,
    so a running combination gives all variants.
    """

    def combined(w: Column) -> Column:
        return F.aggregate(F.transform(w, lambda x, i: F.xxhash64(i, x)), F.lit(0).cast("long"), lambda held, x: held.bitwiseXOR(x))

    def variants(w: Column) -> Column:
        headless = combined(F.slice(w, 2, F.size(w)))
        changes = F.transform(w, lambda x, i: F.when(i == 0, headless).otherwise(F.xxhash64(i - 1, F.get(w, i - 1)).bitwiseXOR(F.xxhash64(i - 1, x))))
        without = bind(changes, lambda c: F.transform(_running_xor(c), lambda x, i: F.xxhash64(i, x)))
        parted = bind(combined(w), lambda whole: F.transform(F.sequence(F.lit(0), F.size(w)), lambda i: F.xxhash64(i, whole)))
        return F.array_distinct(F.concat(without, parted))

    return bind(words, variants)


def word_edits(a: Column, b: Column) -> Column:
    """The edit distance of two arrays of words if it is 0 or 1, else a number over 1."""

    def same_start(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
        return F.when(differs == 0, F.greatest(F.size(x), F.size(y))).otherwise(differs - 1)

    longer = F.greatest(F.size(a), F.size(b))
    return F.greatest(F.lit(0), longer - same_start(a, b) - same_start(F.reverse(a), F.reverse(b)))


def repeated_lines(docs: DataFrame, words_per_edit: int = 10) -> DataFrame:
    """Find every line that repeats an earlier one: ``doc_id``, ``line_no``, ``kept_doc_id``, ``kept_line_no``, ``edits``.

    Lines are ordered by ``doc_id`` and place. A line repeats an earlier one if their words are
    the same, or if both have ``words_per_edit`` words or more and one word was changed, added
    or left out. The kept line named is the earliest such one. Lines without words never
    repeat, null texts have no lines, and documents with a null id are left alone. Other ids must
    be unique, since they say where a line stands.

    Equal lines are settled first by an aggregate, so however often a line occurs it goes on
    once. Of those, only lines that share half of their words with another emit variants.
    Each variant keeps its earliest line; the words of the two are then compared.
    """
    lines = (
        docs.where("doc_id is not null and text is not null")
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .select("doc_id", "line_no", bind(_words(F.col("line")), lambda w: F.struct(
            F.xxhash64(w).alias("line"), F.size(w).alias("n"), F.when(F.size(w) >= words_per_edit, _half_keys(w)).alias("halves"),
        )).alias("x"))
        .select("doc_id", "line_no", "x.*")
        .where("n > 0")
    )
    lines = staged(lines, "lines")
    here = F.struct("doc_id", "line_no")
    first = staged(lines.groupBy("line", "n").agg(F.min(here).alias("first")), "first-lines")

    halves = lines.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("half")
    wanted = first.join(halves.join(shared, "half", "left_semi").select("line").distinct(), "line", "left_semi")
    wanted = wanted.groupBy("first.doc_id").agg(F.collect_set("first.line_no").alias("_lines"))
    candidates = (
        docs.select("doc_id", "text")
        .join(wanted, "doc_id")
        .select("doc_id", F.explode(bind(F.split("text", "\n"), lambda lines: F.transform("_lines", lambda i: F.struct(i.alias("line_no"), F.get(lines, i).alias("line"))))).alias("x"))
        .select(F.struct("doc_id", "x.line_no").alias("at"), _words(F.col("x.line")).alias("words"))
        .withColumn("variants", deletion_keys(F.col("words")))
    )
    candidates = staged(candidates, "near-lines")

    variants = candidates.select("at", F.explode("variants").alias("variant"))
    earliest = variants.groupBy("variant").agg(F.min("at").alias("kept"), F.max("at").alias("last")).where("kept < last").select("variant", "kept")
    pairs = variants.join(earliest, "variant").where("kept < at").select("at", "kept").distinct()
    other = candidates.select(F.col("at").alias("kept"), F.col("words").alias("kept_words"))
    near = (
        pairs.join(candidates.select("at", "words"), "at")
        .join(other, "kept")
        .where(word_edits(F.col("words"), F.col("kept_words")) <= 1)
        .groupBy("at")
        .agg(F.min("kept").alias("near"))
    )
    known = first.select("line", "n", "first").join(near, F.col("first") == F.col("at"), "left")
    kept = F.least("near", F.when(F.col("first") < here, F.col("first")))
    return (
        lines.join(known.select("line", "n", "first", "near"), ["line", "n"])
        .select("doc_id", "line_no", kept.alias("kept"), "first")
        .where("kept is not null")
        .select("doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"), (F.col("kept") != F.col("first")).cast("int").alias("edits"))
    )


def _without_places(lines: Column, gone: Column) -> Column:
    """``lines`` without those at the sorted places ``gone``: the stretches between them, put together."""

    def stretch(i: Column) -> Column:
        before = F.coalesce(F.get(gone, i - 1), F.lit(-1))
        return F.slice(lines, before + 2, F.coalesce(F.get(gone, i), F.size(lines)) - before - 1)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), stretch))


def remove_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """The documents without their ``repeated`` lines, with the columns of ``docs``.

    ``n_chars``, where there is one, follows the text. A document that keeps no word because
    all of its lines stand in others is left out; one that had none to begin with stays.
    """
    gone = repeated.groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("_gone")).withColumnRenamed("doc_id", "_doc_id")
    rest = F.array_join(bind(F.split("text", "\n"), lambda lines: _without_places(lines, F.col("_gone"))), "\n")
    out = docs.join(gone, F.col("doc_id") == F.col("_doc_id"), "left").withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(rest))
    out = out.where(F.col("_gone").isNull() | F.col("text").rlike(WORD))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(F.char_length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
