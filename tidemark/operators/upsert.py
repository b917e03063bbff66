"""SCD type 1 upsert: one current row per key, no history, nothing deleted.

The merge is a full outer join on the key columns. NULL keys never match: NULL-key rows
of both sides bypass the join (so they cannot pile up in the one task that owns the NULL
hash) and are kept or inserted as they are. Matched keys take the source row when its
change hash differs, else keep the target row with its old metadata.

When the target table is bucketed on the keys, its side of the join is read without a
shuffle; only the (incremental) source is exchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import row_hash
from tidemark.schema import INGESTED_AT, ROW_HASH, is_metadata
from tidemark.sources import tables

OUTCOME = "__outcome"
OUTCOMES = ["inserted", "updated", "unchanged", "kept"]


class DuplicateKeyError(Exception):
    """The source holds more than one row for a non-NULL key."""


def merged_columns(target_cols: list[str], source_cols: list[str]) -> list[str]:
    """Business columns first (target order, then new source ones), then metadata the same way."""
    seen = list(dict.fromkeys(target_cols + source_cols))
    return [c for c in seen if not is_metadata(c)] + [c for c in seen if is_metadata(c)]


def conform(df: DataFrame, cols: list[str], types: dict[str, str]) -> DataFrame:
    return df.select(*[(F.col(f"`{c}`") if c in df.columns else F.lit(None).cast(types[c])).alias(c) for c in cols])


def all_not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def merge_scd1(target: DataFrame, source: DataFrame, keys: list[str], hash_col: str = ROW_HASH) -> DataFrame:
    """The merged rows plus ``__outcome``: inserted, updated, unchanged or kept."""
    if hash_col not in source.columns:
        source = source.withColumn(hash_col, row_hash(source))
    cols = merged_columns(target.columns, source.columns)
    types = {**dict(source.dtypes), **dict(target.dtypes)}
    t = conform(target, cols, types)
    s = conform(source, cols, types)
    if hash_col not in target.columns:
        t = t.withColumn(hash_col, row_hash(t.drop(hash_col)))
    has_key_t, has_key_s = all_not_null(keys), all_not_null(keys)
    tk = t.where(has_key_t).alias("t")
    sk = s.where(has_key_s).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.`{k}`") == F.col(f"s.`{k}`")
        cond = c if cond is None else cond & c
    joined = tk.join(sk, cond, "full_outer")
    in_t = F.col(f"t.`{keys[0]}`").isNotNull()
    in_s = F.col(f"s.`{keys[0]}`").isNotNull()
    same = F.col(f"t.`{hash_col}`").eqNullSafe(F.col(f"s.`{hash_col}`"))
    take_source = in_s & (~in_t | ~same)
    outcome = (
        F.when(~in_t, F.lit("inserted")).when(~in_s, F.lit("kept")).when(~same, F.lit("updated")).otherwise(F.lit("unchanged"))
    )
    matched = joined.select(
        *[F.when(take_source, F.col(f"s.`{c}`")).otherwise(F.col(f"t.`{c}`")).alias(c) for c in cols],
        outcome.alias(OUTCOME),
    )
    null_t = t.where(~has_key_t).withColumn(OUTCOME, F.lit("kept"))
    null_s = s.where(~has_key_s).withColumn(OUTCOME, F.lit("inserted"))
    return matched.unionByName(null_t).unionByName(null_s)


def without_outdated(source: DataFrame, held: DataFrame, keys: list[str], or_equal: bool = False, order: str = INGESTED_AT) -> DataFrame:
    """The rows of ``source`` whose key has no later ``order`` value in ``held`` (nor, with ``or_equal``, the same one).

    Rows with a NULL key stay. Only the newest value of each key of ``held`` takes part.
    """
    newest = held.where(all_not_null(keys)).groupBy(*keys).agg(F.max(order).alias("_newest")).alias("h")
    same_key = [F.col(f"s.`{k}`") == F.col(f"h.`{k}`") for k in keys]
    later = F.col("_newest") >= F.col(f"s.`{order}`") if or_equal else F.col("_newest") > F.col(f"s.`{order}`")
    return source.alias("s").join(newest, [*same_key, later], "left_anti")


def check_unique_keys(source: DataFrame, keys: list[str]) -> None:
    """Raise :class:`DuplicateKeyError` when a non-NULL key occurs twice in ``source``."""
    dup = source.where(all_not_null(keys)).groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"source holds duplicate keys, e.g. {dup[0].asDict()}")


def outcome_counts(merged: DataFrame) -> DataFrame:
    """Rows per outcome, always all four outcomes (0 when none)."""
    counts = merged.agg(*[F.count_if(F.col(OUTCOME) == o).alias(o) for o in OUTCOMES])
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).cast("bigint").alias("rows")) for o in OUTCOMES]))
    )


def upsert(
    spark: SparkSession,
    table: str,
    source: DataFrame,
    keys: list[str],
    num_buckets: int | None = None,
    hash_col: str = ROW_HASH,
    check_duplicates: bool = True,
    stage_source: bool = True,
    max_attempts: int = 5,
) -> dict[str, int]:
    """Merge ``source`` into ``table`` (created from ``source`` when absent); returns outcome counts.

    With ``stage_source`` the source is computed once into a staged table next to the
    target, so the duplicate check and both join branches read it instead of
    recomputing its plan. The merged rows are written to a staged table bucketed on the
    keys and swapped in; the outcome counts are observed during that one write. When
    another merge replaced the table meanwhile, the merge is redone against the new
    table, up to ``max_attempts`` times.
    """
    if hash_col not in source.columns:
        source = source.withColumn(hash_col, row_hash(source))
    obs = Observation(f"upsert_{uuid.uuid4().hex[:8]}")
    if not tables.table_exists(spark, table):
        with tables.writer_lock(table):
            # Checked again under the lock: a concurrent first load may have created it.
            if not tables.table_exists(spark, table):
                if check_duplicates:
                    check_unique_keys(source, keys)
                tables.create_table(
                    source.observe(obs, F.count(F.lit(1)).alias("inserted")), table, bucket_by=keys, num_buckets=num_buckets
                )
                return {"inserted": int(obs.get["inserted"]), "updated": 0, "unchanged": 0, "kept": 0}
    staged = None
    if stage_source:
        staged = f"{table}__src_{uuid.uuid4().hex[:10]}"
        tables.create_table(source, staged)
        source = spark.table(staged)
    try:
        if check_duplicates:
            check_unique_keys(source, keys)
        for attempt in range(max_attempts):
            # Optimistic concurrency: merge against the version read now; if another merge
            # swapped the table in meanwhile, merge again against its result.
            version, target = tables.read_versioned(spark, table)
            obs = Observation(f"upsert_{uuid.uuid4().hex[:8]}")
            merged = merge_scd1(target, source, keys, hash_col)
            observed = merged.observe(obs, *[F.count_if(F.col(OUTCOME) == o).alias(o) for o in OUTCOMES]).drop(OUTCOME)
            try:
                tables.replace_via_stage(spark, observed, table, bucket_by=keys, num_buckets=num_buckets, expected_version=version)
                break
            except Exception as err:
                # A swap by another writer either refuses ours or removes the files this
                # attempt was reading; both mean: merge again against the new table.
                conflict = isinstance(err, tables.ConcurrentChangeError) or tables.read_versioned(spark, table)[0] != version
                if not conflict or attempt + 1 == max_attempts:
                    raise
    finally:
        if staged:
            spark.sql(f"DROP TABLE IF EXISTS {staged}")
    return {o: int(obs.get[o]) for o in OUTCOMES}
