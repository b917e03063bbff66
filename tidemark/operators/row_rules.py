"""Quality rules that look at other rows or at another table, and the gate that applies them.

Such a rule can't be a predicate of one row. It is given all rows, each with a row id, and
returns the ids of those that fail; the frame may join, group and use windows. All rules
then share one join back to the rows, so clean and quarantined rows together are the input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.quality import FAILED_RULES, QualityRule, enforce, evaluate_gate, report_from_counts
from tidemark.sources import tables

ROW_ID = "_row_id"


@dataclass(frozen=True)
class RowRule:
    """``failing`` takes the rows with ``_row_id`` and returns a frame whose ``_row_id`` values fail."""

    name: str
    failing: Callable[[DataFrame], DataFrame]
    threshold: float
    critical: bool = False


def listed_once(key: str, dimension: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fails rows whose ``key`` is NULL, or unknown to ``dimension``, or there more than once."""
    once = dimension.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n = 1")
    return lambda rows: rows.join(once, key, "left_anti")


def not_repeated(rows: DataFrame) -> DataFrame:
    """Fails all but one of the rows that are equal in every column, NULL equal to NULL.

    Equal rows are counted by a partial aggregate first, so one row repeated very often takes
    no task of its own.
    """
    columns = [c for c in rows.columns if c != ROW_ID]
    repeated = rows.groupBy(*columns).agg(F.min(ROW_ID).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n").alias("r")
    same = [F.col(f"a.`{c}`").eqNullSafe(F.col(f"r.`{c}`")) for c in columns]
    return rows.alias("a").join(repeated, same).where(F.col(ROW_ID) != F.col("_first")).select(ROW_ID)


@dataclass
class GatedRows:
    report: list[Row]
    clean: DataFrame
    quarantined: DataFrame


def gate_rows(spark: SparkSession, rows: DataFrame, rules: list[RowRule], clean_table: str, quarantine_table: str) -> GatedRows:
    """Divide ``rows`` into two tables by the breached rules, and report every rule's pass rate.

    A rule within its threshold quarantines nothing. Quarantined rows list the breached rules
    that they fail, in rule order. A breached critical rule raises ``DataQualityError``
    before either table is written.
    """
    stage = f"{clean_table}__numbered"
    # Written once: the ids must stay the same in all that is read from here on.
    tables.create_table(rows.withColumn(ROW_ID, F.monotonically_increasing_id()), stage)
    flags = f"{clean_table}__failed"
    try:
        numbered = spark.table(stage)
        failing = [r.failing(numbered).select(ROW_ID, F.lit(i).alias("_rule")) for i, r in enumerate(rules)]
        failed = reduce(DataFrame.unionByName, failing).groupBy(ROW_ID).agg(F.array_sort(F.collect_set("_rule")).alias("_failed"))
        tables.create_table(failed, flags)
        failed = spark.table(flags)
        passing = [F.count_if(~F.array_contains("_failed", i)).alias(f"_p{i}") for i in range(len(rules))]
        total = numbered.agg(F.count(F.lit(1)).alias("__total"))
        some = failed.agg(F.count(F.lit(1)).alias("_some"), *passing)
        counts = total.crossJoin(some).select("__total", *[(F.col("__total") - F.col("_some") + F.col(f"_p{i}")).alias(f"__pass{i}") for i in range(len(rules))])
        named = [QualityRule(r.name, F.lit(True), r.threshold, r.critical) for r in rules]
        result = enforce(evaluate_gate(report_from_counts(counts, named).collect()))
        breached = [i for i, r in enumerate(rules) if r.name in result.breached]
        names = F.array(*[F.lit(r.name) for r in rules])
        kept = F.filter("_failed", lambda i: i.isin(breached))
        tagged = numbered.join(failed, ROW_ID, "left").withColumn(FAILED_RULES, F.transform(kept, lambda i: F.get(names, i)))
        bad = F.coalesce(F.size(FAILED_RULES) > 0, F.lit(False))
        tables.create_table(tagged.where(~bad).select(*rows.columns), clean_table)
        tables.create_table(tagged.where(bad).select(*rows.columns, FAILED_RULES), quarantine_table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {stage}")
        spark.sql(f"DROP TABLE IF EXISTS {flags}")
    return GatedRows(result.report, spark.table(clean_table), spark.table(quarantine_table))
