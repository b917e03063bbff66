"""Landing-zone readers: line-delimited JSON (batch and stream), whole-file JSON, CSV, Parquet and ORC.

Landing folders are date-named, not ``key=value``, so every reader looks up files
recursively. Line-delimited JSON is read as text and parsed by the strict VARIANT-based
parser, so the batch and stream paths agree on corrupt and rescued values, and files
are split across tasks like any text file.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.jsonfields import is_blank, parse_json_objects
from tidemark.schema import CORRUPT, LANDING_FIELDS, RESCUED, SOURCE_FILE, ddl
from tidemark.session import expect_small_files

FILE_MTIME = "_file_modified_at"

# A file stream otherwise passes over files that are a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}

CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "mode": "PERMISSIVE"}


def read_lines(spark: SparkSession, path: str, stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Non-blank lines of every file under ``path``: ``line``, ``_bronze_source_file``, ``_file_modified_at``."""
    expect_small_files(spark)
    reader = spark.readStream if stream else spark.read
    reader = reader.format("text").option("recursiveFileLookup", "true").options(**ANY_FILE_AGE if stream else {})
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(path)
    return raw.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.file_modification_time").alias(FILE_MTIME),
    ).where(~is_blank(F.col("value")))


def read_numbered_lines(df_files: DataFrame) -> DataFrame:
    """Split whole-file text rows (``value``) into ``line_no`` (1-based) and ``line``, dropping blank lines."""
    exploded = df_files.select(
        *[c for c in df_files.columns if c != "value"],
        F.posexplode(F.split(F.regexp_replace(F.col("value"), r"(\r\n|\r|\n)$", ""), r"\r\n|\r|\n")).alias("pos", "line"),
    )
    return exploded.withColumn("line_no", (F.col("pos") + 1).cast("int")).drop("pos").where(~is_blank(F.col("line")))


def read_whole_files(spark: SparkSession, path: str, stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per file: ``value`` (whole text), ``_bronze_source_file``, ``_file_modified_at``."""
    expect_small_files(spark)
    reader = spark.readStream if stream else spark.read
    reader = reader.format("text").option("recursiveFileLookup", "true").option("wholetext", "true").options(**ANY_FILE_AGE if stream else {})
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(
        "value",
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.file_modification_time").alias(FILE_MTIME),
    )


def parse_lines(lines: DataFrame, fields: list[tuple[str, str]] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Typed transaction fields plus ``_corrupt_record`` and ``_rescued_data`` for each line."""
    return parse_json_objects(lines, fields or LANDING_FIELDS, "line", keep)


def read_document_lines(spark: SparkSession, path: str) -> DataFrame:
    """The objects of files that each hold one JSON document: ``line``, ``position`` (from 1), ``_bronze_source_file``.

    A document is an object or an array of objects. Any other text gives one line holding all
    of it, an empty array gives none, and files with only white space are left out.
    """
    docs = read_whole_files(spark, path).where(~is_blank(F.col("value")))
    v = F.try_parse_json(F.col("value"))
    arr = F.try_variant_get(v, "$", "array<variant>")
    objects = F.forall(arr, lambda x: F.try_variant_get(x, "$", "map<string,variant>").isNotNull())
    items = F.when(objects, F.transform(arr, lambda x: F.to_json(x))).otherwise(F.array("value"))
    return docs.select(SOURCE_FILE, F.posexplode(items).alias("pos", "line")).select("line", (F.col("pos") + 1).cast("int").alias("position"), SOURCE_FILE)


def read_json_documents(spark: SparkSession, path: str, fields: list[tuple[str, str]] | None = None) -> DataFrame:
    """``read_document_lines`` as typed fields; text that is no document is one corrupt row."""
    return parse_json_objects(read_document_lines(spark, path), fields or LANDING_FIELDS, "line", [SOURCE_FILE, "position"])


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str = "json",
    schema: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read landing files of any Spark file format, adding ``_bronze_source_file``.

    CSV defaults to a header row and quoted multi-line values; a declared ``schema``
    (DDL) skips inference. JSON lines go through the strict parser instead.
    """
    fmt = file_format.lower()
    if fmt == "json" and not (options or {}).get("multiLine"):
        return parse_lines(read_lines(spark, path), _fields_from_ddl(schema) if schema else None, [SOURCE_FILE])
    if fmt == "json":
        return read_json_documents(spark, path, _fields_from_ddl(schema) if schema else None)
    expect_small_files(spark)
    opts = {"recursiveFileLookup": "true"} if fmt not in ("parquet", "orc") else {}
    if fmt == "csv":
        opts.update(CSV_OPTIONS)
    opts.update(options or {})
    reader = spark.read.format(fmt).options(**opts)
    if schema:
        reader = reader.schema(schema)
    elif fmt == "csv":
        reader = reader.option("inferSchema", "true")
    df = reader.load(path)
    return df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def read_rows(spark: SparkSession, path: str | list[str], file_format: str) -> DataFrame:
    """Rows of every CSV, Parquet or ORC file under ``path`` with ``_bronze_source_file``.

    The columns are those of all files together; a file without one has NULL there.
    """
    expect_small_files(spark)
    if file_format.lower() == "csv":
        return read_csv_by_header(spark, path)
    df = spark.read.format(file_format).options(recursiveFileLookup="true", mergeSchema="true").load(path)
    return df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def read_csv_by_header(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """CSV files as text columns, each value under the name that its own file's header gives the place.

    Files may differ in which names they have and in their order. Empty values are NULL. A row
    with more values than its header has names is kept whole in ``_corrupt_record``. A header is
    the first line of a file, so its names hold no line breaks; repeated headers are no rows.
    """
    text = spark.read.format("text").option("recursiveFileLookup", "true").load(path)
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    firsts = text.select(F.col("_metadata.file_path").alias("file"), "value", place.alias("at")).groupBy("file").agg(F.min_by("value", "at").alias("header"))

    def names_of(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            names = [next(csv.reader([h.removeprefix("\ufeff")]), []) for h in part["header"]]
            yield pd.DataFrame({"_file": part["file"], "_names": names})

    # One small row for each file; written once, since the next steps read it three times.
    headers = firsts.mapInPandas(names_of, "_file string, _names array<string>").persist()
    names = [r[0] for r in headers.select(F.explode("_names").alias("n")).distinct().orderBy("n").collect() if r[0]]
    width = headers.agg(F.max(F.size("_names"))).first()[0] or 0
    places = [f"_c{i}" for i in range(width + 1)]
    options = {**CSV_OPTIONS, "header": "false", "recursiveFileLookup": "true"}
    rows = spark.read.format("csv").schema(", ".join(f"{c} string" for c in places)).options(**options).load(path)
    rows = rows.select(F.array(*places).alias("_values"), F.col("_metadata.file_path").alias(SOURCE_FILE))
    rows = rows.join(headers, F.col(SOURCE_FILE) == F.col("_file"))
    given = F.slice("_values", 1, F.size("_names"))
    is_header = F.array_join(given, "\n", "") == F.array_join("_names", "\n", "")
    too_many = F.get("_values", F.size("_names")).isNotNull()
    value = {n: F.nullif(F.get("_values", F.array_position("_names", F.lit(n)).cast("int") - 1), F.lit("")) for n in names}
    whole = F.array_join("_values", ",", "")
    return rows.where(~is_header).select(
        *[F.when(~too_many, v).alias(n) for n, v in value.items()], F.when(too_many, F.rtrim(whole, F.lit(","))).alias(CORRUPT), SOURCE_FILE
    )


def stream_file_names(spark: SparkSession, path: str, max_files_per_trigger: int) -> DataFrame:
    """Names of the files that appear under ``path``, of any age, as a stream; their contents are not read."""
    expect_small_files(spark)
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true").options(**ANY_FILE_AGE)
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)).load(path).select("path")


def _fields_from_ddl(schema: str) -> list[tuple[str, str]]:
    from pyspark.sql.types import StructType

    st = StructType.fromDDL(schema)
    return [(f.name, f.dataType.simpleString()) for f in st.fields]


__all__ = ["read_lines", "read_whole_files", "read_numbered_lines", "parse_lines", "read_document_lines", "read_json_documents", "read_files", "read_rows", "read_csv_by_header", "stream_file_names", "CORRUPT", "RESCUED", "ddl"]
