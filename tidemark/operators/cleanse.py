"""Bronze-to-silver cleansing transforms: high-water-mark reads, bad-row removal, latest row per key, casts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import row_hash
from tidemark.functions.timetext import to_local_timestamp
from tidemark.schema import CORRUPT, INGESTED_AT, PROCESSED_AT, RESCUED, ROW_HASH, SILVER_CASTS


def since_mark(df: DataFrame, mark: dt.datetime | None, column: str = INGESTED_AT) -> DataFrame:
    """Rows loaded strictly after ``mark`` (all rows when ``mark`` is None).

    The bare column is compared with a literal so the predicate reaches the Parquet scan.
    """
    if mark is None:
        return df
    return df.where(F.col(column) > F.lit(mark))


def until(df: DataFrame, instant: dt.datetime, column: str = INGESTED_AT) -> DataFrame:
    """Rows loaded at or before ``instant``."""
    return df.where(F.col(column) <= F.lit(instant))


def drop_bad_rows(df: DataFrame) -> DataFrame:
    """Drop rows carrying corrupt text or rescued values, then the two columns themselves."""
    cond = F.lit(True)
    present = [c for c in (CORRUPT, RESCUED) if c in df.columns]
    for c in present:
        cond = cond & F.col(c).isNull()
    return df.where(cond).drop(*present) if present else df


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
) -> DataFrame:
    """Keep one row per key: the first in ``order``. NULL keys form one group.

    Shaped as ``row_number() ... = 1`` so Spark plans a WindowGroupLimit on both sides of
    the shuffle: each map task forwards at most one row per key, so a hot key cannot
    overload the task that owns it.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def dedup_latest(
    df: DataFrame,
    keys: list[str] | None = None,
    order_column: str = INGESTED_AT,
    hash_encoding: str = "typed",
) -> DataFrame:
    """Latest loaded row per key; ties on load time go to the greatest business-row hash.

    NULL load times rank last. Rows tied on both are identical in business columns,
    so the result is deterministic and re-running on its own output changes nothing.
    """
    keys = keys or ["transaction_id"]
    tie = row_hash(df, hash_encoding)
    order = [F.col(order_column).desc_nulls_last(), tie.desc_nulls_last()]
    return latest_per_key(df, keys, order)


def apply_types(df: DataFrame, casts: dict[str, str] | None = None, strict: bool = False) -> DataFrame:
    """Cast listed columns in place; names not present are skipped (exact case).

    Values that do not convert become NULL (``try_cast``); ``strict=True`` raises instead.
    Text becomes ``timestamp_ntz`` only when it is an ISO-8601 local date-time, keeping
    its wall time exactly.
    """
    casts = SILVER_CASTS if casts is None else casts
    present = set(df.columns)
    out = {}
    for name, target in casts.items():
        if name not in present:
            continue
        c = F.col(f"`{name}`")
        if target.lower() in ("timestamp_ntz", "timestamp without time zone") and dict(df.dtypes)[name] == "string":
            out[name] = F.to_timestamp_ntz(c) if strict else to_local_timestamp(c)
        else:
            out[name] = c.cast(target) if strict else c.try_cast(target)
    return df.withColumns(out) if out else df


def add_silver_metadata(df: DataFrame, processed_at: dt.datetime | None = None, hash_encoding: str = "typed") -> DataFrame:
    """Add ``_silver_processed_at`` (injected instant or now) and ``_silver_hash``."""
    base = df.drop(*[c for c in (PROCESSED_AT, ROW_HASH) if c in df.columns])
    stamp = F.lit(processed_at) if processed_at is not None else F.current_timestamp()
    return base.withColumns({PROCESSED_AT: stamp.cast("timestamp"), ROW_HASH: row_hash(base, hash_encoding)})
