"""Strict, schema-driven extraction of fields from JSON text, evaluated inside the JVM.

A line is parsed once into a VARIANT with ``try_parse_json``. Only a line that is exactly
one JSON object yields fields; anything else is corrupt and kept verbatim. A field takes
its value only when the JSON value fits the declared type; values that do not fit, and
fields outside the declared schema, are kept aside as a JSON object in ``_rescued_data``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schema import CORRUPT, RESCUED

_INTEGRAL = {"bigint", "int", "smallint", "tinyint", "long", "integer", "short", "byte"}
_FRACTIONAL = {"double", "float", "real"}


def _q(name: str) -> str:
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _kind_sql(s: str) -> str:
    """SQL for the JSON kind of a ``schema_of_variant``: integral, fractional, string, boolean, null, object, array."""
    return (
        # 5.0 is a decimal without scale, and so is an integer too long for BIGINT
        f"CASE WHEN {s} = 'BIGINT' OR {s} RLIKE '^DECIMAL\\\\((19|[23][0-9]),0\\\\)$' THEN 'integral' "
        f"WHEN {s} = 'DOUBLE' OR {s} LIKE 'DECIMAL%' OR {s} = 'FLOAT' THEN 'fractional' "
        f"WHEN {s} = 'STRING' THEN 'string' WHEN {s} = 'BOOLEAN' THEN 'boolean' "
        f"WHEN {s} = 'VOID' THEN 'null' WHEN {s} LIKE 'OBJECT%' THEN 'object' "
        f"WHEN {s} LIKE 'ARRAY%' THEN 'array' ELSE 'other' END"
    )


def object_map(text: Column) -> Column:
    """``map<string,variant>`` of a text that is exactly one JSON object, else NULL."""
    return F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>")


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(r"^\s*$")


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def parse_json_objects(
    df: DataFrame,
    fields: list[tuple[str, str]],
    text_col: str = "line",
    keep: list[str] | None = None,
    rescue_unknown: bool = True,
) -> DataFrame:
    """Parse ``text_col`` against the declared ``fields``.

    Returns ``keep`` columns, then one column per declared field, then ``_corrupt_record``
    (the unchanged text when it is not exactly one JSON object) and ``_rescued_data``
    (a JSON object of mistyped values and, when ``rescue_unknown``, of undeclared fields).
    JSON nulls and missing fields give NULL and are never rescued.

    The work is staged so each line is parsed once and each field is looked up and
    typed once: object map, then per-field values, then per-field JSON kinds, then typed
    values, then the two error columns. The rescued object is built only for lines that may
    have one. Each stage is one SQL projection, so building the plan costs a handful of calls
    into the JVM however many fields are declared.

    A generator of one row hands on the finished columns. Spark moves filters below projections,
    where each would parse the line again for every field that it names, but not below a generator.
    """
    keep = [_ident(c) for c in (keep or [])]
    names = [n for n, _ in fields]
    xs = [f"__x{i}" for i in range(len(fields))]
    ts = [f"__t{i}" for i in range(len(fields))]
    vs = [f"__v{i}" for i in range(len(fields))]
    text = _ident(text_col)
    staged = df.selectExpr(
        *keep, f"{text} AS __text", f"try_variant_get(try_parse_json({text}), '$', 'map<string,variant>') AS __obj"
    )
    staged = staged.selectExpr("*", *[f"try_element_at(__obj, {_q(n)}) AS {x}" for n, x in zip(names, xs)])
    staged = staged.selectExpr("*", *[f"schema_of_variant({x}) AS {t}" for x, t in zip(xs, ts)])
    staged = staged.selectExpr("*", *[f"CAST(({_typed_sql(x, k, t)}) AS {t}) AS {v}" for (_, t), x, k, v in zip(fields, xs, ts, vs)])
    misfits = [f"({x} IS NOT NULL AND {k} != 'VOID' AND {v} IS NULL)" for x, k, v in zip(xs, ts, vs)]
    if misfits:
        mistyped = [f"CASE WHEN {m} THEN named_struct('k', {_q(n)}, 'v', {x}) END" for m, n, x in zip(misfits, names, xs)]
        rescued = f"map_from_entries(filter(array({', '.join(mistyped)}), e -> e IS NOT NULL))"
    else:
        rescued = "CAST(map() AS map<string,variant>)"
    may_rescue = " OR ".join(misfits) or "false"
    if rescue_unknown:
        known = ", ".join(_q(n) for n in names) or "''"
        unknown = f"map_filter(__obj, (k, v) -> NOT array_contains(array({known}), k) AND NOT (v IS NULL OR is_variant_null(v)))"
        rescued = f"map_concat({rescued}, {unknown})"
        found = " + ".join(f"CAST({x} IS NOT NULL AS int)" for x in xs) or "0"
        may_rescue = f"{may_rescue} OR size(__obj) > {found}"
    staged = staged.selectExpr(
        *keep,
        *vs,
        "CASE WHEN __obj IS NULL THEN __text END AS __corrupt",
        f"CASE WHEN {may_rescue} THEN nullif(to_json({rescued}), '{{}}') END AS __rescued",
    )
    columns = zip([*names, CORRUPT, RESCUED], [*vs, "__corrupt", "__rescued"])
    return staged.selectExpr(*keep, f"inline(array(named_struct({', '.join(f'{_q(n)}, {v}' for n, v in columns)})))")


def _typed_sql(var: str, kind: str, sql_type: str) -> str:
    """Typed value of VARIANT column ``var`` whose ``schema_of_variant`` is column ``kind``, else NULL."""
    t = sql_type.lower()
    number = f"({kind} = 'BIGINT' OR {kind} = 'DOUBLE' OR {kind} LIKE 'DECIMAL%')"
    if t == "string":
        return f"CASE WHEN {kind} = 'STRING' THEN variant_get({var}, '$', 'string') WHEN {number} THEN to_json({var}) END"
    if t in _INTEGRAL:
        return f"CASE WHEN {kind} = 'BIGINT' THEN try_variant_get({var}, '$', '{t}') END"
    if t in _FRACTIONAL or t.startswith("decimal"):
        return f"CASE WHEN {number} THEN try_variant_get({var}, '$', '{t}') END"
    if t == "boolean":
        return f"CASE WHEN {kind} = 'BOOLEAN' THEN variant_get({var}, '$', 'boolean') END"
    return f"try_variant_get({var}, '$', '{t}')"


def field_kinds(df: DataFrame, text_col: str = "line", besides: set[str] | None = None) -> DataFrame:
    """One row per (object line, field): ``field`` and the JSON ``kind`` of its value.

    Fields whose lower-case names are in ``besides`` are left out before they cost anything.
    """
    m = object_map(F.col(text_col))
    if besides:
        m = F.map_filter(m, lambda name, _: ~F.lower(name).isin(sorted(besides)))
    return (
        df.select(m.alias("__obj"))
        .where(F.col("__obj").isNotNull())
        .select(F.explode("__obj").alias("field", "__v"))
        .select("field", F.schema_of_variant("__v").alias("__s"))
        .select("field", F.expr(_kind_sql("__s")).alias("kind"))
    )


def infer_field_types(df: DataFrame, text_col: str = "line", besides: set[str] | None = None) -> DataFrame:
    """Infer ``field``, ``spark_type`` and ``rows_present`` over every JSON-object line.

    Fields with a lower-case name in ``besides`` are known already and get no row.

    bigint when every non-null value is an integral number, double when all are numbers and
    one has a fraction or exponent, boolean when all are booleans, string otherwise
    (including fields that are only ever null). Aggregated map-side, one shuffle of tiny rows.
    """
    k = F.col("kind")
    agg = field_kinds(df, text_col, besides).groupBy("field").agg(
        F.count_if(k != "null").alias("rows_present"),
        F.count_if(k == "integral").alias("n_int"),
        F.count_if(k == "fractional").alias("n_frac"),
        F.count_if(k == "boolean").alias("n_bool"),
    )
    present = F.col("rows_present")
    spark_type = (
        F.when(present == 0, "string")
        .when(F.col("n_int") == present, "bigint")
        .when(F.col("n_int") + F.col("n_frac") == present, "double")
        .when(F.col("n_bool") == present, "boolean")
        .otherwise("string")
    )
    return agg.select("field", spark_type.alias("spark_type"), F.col("rows_present").cast("bigint"))
