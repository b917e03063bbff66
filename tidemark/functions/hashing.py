"""Change-detection hash over a row's business columns.

The default encoding sorts business columns by name and appends, for every non-NULL
value, ``name:length:text``. Column order and metadata columns (``_`` prefix) do not
matter, a NULL can never be confused with a shifted neighbour, and adding an all-NULL
column leaves every hash unchanged. ``encoding="concat"`` gives the simpler
``sha2(concat_ws('||', ...))`` over columns in frame order, which does not have these
properties and is kept only for compatibility with tables hashed that way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schema import ROW_HASH, is_metadata


def plain_double_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double in plain notation: '12.5', '120.0', '-3.25'."""
    s = c.cast("string")
    widened = F.regexp_replace(
        F.regexp_replace(s.try_cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    return F.when(s.rlike("[Ee]"), F.coalesce(widened, s)).otherwise(s)


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Canonical text of a value for hashing."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return plain_double_text(c.cast("double"))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.BooleanType)):
        return c.cast("string")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    return F.to_json(c) if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)) else c.cast("string")


def row_hash(df: DataFrame, encoding: str = "typed", columns: list[str] | None = None) -> Column:
    """SHA-256 hex over the business columns of ``df`` (or the given ``columns``)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = columns if columns is not None else [c for c in df.columns if not is_metadata(c)]
    if not names:
        raise ValueError("a row hash needs at least one business column")
    if encoding == "concat":
        return F.sha2(F.concat_ws("||", *[F.col(n).cast("string") for n in names]), 256)
    if encoding != "typed":
        raise ValueError(f"unknown hash encoding {encoding!r}")
    parts = []
    for n in sorted(names):
        text = value_text(F.col(f"`{n}`"), types[n])
        parts.append(F.concat(F.lit(f"{n}:"), F.length(text).cast("string"), F.lit(":"), text))
    return F.sha2(F.concat_ws("", *parts), 256)


def with_row_hash(df: DataFrame, encoding: str = "typed", name: str = ROW_HASH) -> DataFrame:
    """Add (or replace) the hash column."""
    base = df.drop(name) if name in df.columns else df
    return base.withColumn(name, row_hash(base, encoding))
