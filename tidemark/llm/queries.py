"""Each corpus operator over the tables of a folder, ``<folder>/<table>.parquet``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    fingerprints,
    jaccard_join,
    language_id,
    lexical_search,
    license_scan,
    line_dedup,
    mixing,
    packing,
    quality_model,
    quality_rules,
    sharding,
    token_lengths,
    vector_codes,
)
from tidemark.llm.common import staged
from tidemark.llm.tokens import default_tokenizer
from tidemark.plans.tableset import table


def fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id written as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where the global shuffle puts each document: 40 shards with row counts at most one apart."""
    shards = sharding.shuffle_into_shards(table(spark, folder, "documents"), shards=40)
    raw = F.coalesce("text", F.lit("")).cast("binary")
    return shards.select(
        "doc_id",
        (F.octet_length(raw) + 16).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles learned from three of four folds."""
    docs = table(spark, folder, "documents")
    profiles = language_id.learn_profiles(docs.where(fold(4) != 2))
    return language_id.identify(docs, profiles).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def shared_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word stretches."""
    return jaccard_join.similar_groups(table(spark, folder, "documents"), width=3, percent=90)


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and an edited copy, compared with each other and the next document."""
    return fingerprints.fingerprint_edits(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model learned from the labels of two of three folds."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    labels = table(spark, folder, "labels").where(fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    scores = quality_model.score(docs, quality_model.train(docs.join(labels, "doc_id"), ["n_chars"]), ["n_chars"])
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What the line rules make of every document."""
    return quality_rules.clean_lines(table(spark, folder, "documents")).drop("clean_text")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token counts of the corpus for every context limit."""
    return token_lengths.length_histogram(table(spark, folder, "documents"), default_tokenizer())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix to target weights takes, and from which slot on."""
    return mixing.taken_words(table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that repeats an earlier one of the corpus, with the line that stays."""
    return line_dedup.repeated_lines(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each stretch of each document lies in the training sequences."""
    pieces = packing.pack(table(spark, folder, "documents"), default_tokenizer())
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_wordings(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or is put under, and how much of it is such wording."""
    names = list(license_scan.LICENSE_NAMES)
    found = license_scan.find_licenses(table(spark, folder, "documents"), license_scan.LICENSE_NAMES | license_scan.LICENSE_TEXTS)
    named = F.filter("licenses", lambda x: x.label.isin(names))
    labels = lambda places: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(places, lambda x: x.label))))
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda x: x.first_word)).alias("first_word"),
        F.array_max(F.transform(named, lambda x: x.first_word)).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("n_license_words") / F.col("n_words")).otherwise(0.0).alias("score"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), top=10)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for every embedding, and what it loses by embedding and by label."""
    found = vector_codes.compress_vectors(table(spark, folder, "embeddings"))
    codes = staged(found.codes, "codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, found.books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
