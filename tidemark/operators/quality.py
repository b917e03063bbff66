"""Threshold-based data quality rules, a one-pass report, a critical halt and quarantine.

A rule is a boolean predicate with a minimum pass rate. Only TRUE passes; FALSE and NULL
fail. Every rule is evaluated by a single aggregate over the input, whatever the number
of rules, and only the per-rule counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

FAILED_RULES = "_failed_rules"

REPORT_SCHEMA = (
    "position int, rule string, pass_rate double, threshold double, passed boolean, critical boolean, failed_rows bigint"
)


@dataclass(frozen=True)
class QualityRule:
    """``check`` is a Column, a SQL predicate, or a function of the frame returning a Column."""

    name: str
    check: Column | str | Callable[[DataFrame], Column]
    threshold: float
    critical: bool = False

    def predicate(self, df: DataFrame) -> Column:
        if isinstance(self.check, str):
            return F.expr(self.check)
        if isinstance(self.check, Column):
            return self.check
        return self.check(df)


class DataQualityError(Exception):
    """Raised when a critical rule is breached; ``report`` holds every rule's row."""

    def __init__(self, message: str, report: list[Row]):
        super().__init__(message)
        self.report = report


def _amount(col: str = "amount") -> Column:
    # Rules run before casts, so bad text must fail the rule rather than the job.
    return F.col(col).try_cast("double")


def transaction_rules(key: str = "transaction_id", amount: str = "amount") -> list[QualityRule]:
    """The silver gate: id present (critical), amount positive, amount within 0 to 99999."""
    return [
        QualityRule("order_id_not_null", F.col(key).isNotNull(), 1.0, critical=True),
        QualityRule("order_amount_positive", _amount(amount) > 0, 0.99),
        QualityRule("valid_order_date", _amount(amount).between(0, 99999), 0.995),
    ]


def flag_column(i: int) -> str:
    return f"__q{i}"


def with_rule_flags(df: DataFrame, rules: list[QualityRule]) -> DataFrame:
    """One non-null boolean per rule: TRUE only when its predicate is TRUE."""
    return df.withColumns({flag_column(i): F.coalesce(r.predicate(df), F.lit(False)) for i, r in enumerate(rules)})


def rule_counts(df: DataFrame, rules: list[QualityRule]) -> DataFrame:
    """A single-row aggregate: total rows and passing rows per rule."""
    flagged = with_rule_flags(df, rules)
    return flagged.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(flag_column(i))).alias(f"__pass{i}") for i in range(len(rules))],
    )


def report_from_counts(counts: DataFrame, rules: list[QualityRule], round_to: int | None = 4) -> DataFrame:
    """Turn the one-row counts into one row per rule, in rule order."""
    total = F.col("__total")
    structs = []
    for i, r in enumerate(rules):
        passing = F.col(f"__pass{i}")
        rate = F.when(total == 0, F.lit(1.0)).otherwise(passing / total)
        shown = F.bround(rate, round_to) if round_to is not None else rate
        structs.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(r.name).alias("rule"),
                shown.cast("double").alias("pass_rate"),
                F.lit(float(r.threshold)).alias("threshold"),
                (rate >= F.lit(float(r.threshold))).alias("passed"),
                F.lit(bool(r.critical)).alias("critical"),
                (total - passing).cast("bigint").alias("failed_rows"),
            )
        )
    return counts.select(F.inline(F.array(*structs)))


def quality_report(df: DataFrame, rules: list[QualityRule], round_to: int | None = 4) -> DataFrame:
    """Per-rule pass-rate report from one aggregate over ``df``."""
    return report_from_counts(rule_counts(df, rules), rules, round_to)


@dataclass
class GateResult:
    report: list[Row]

    @property
    def passed(self) -> bool:
        return all(r["passed"] for r in self.report)

    @property
    def breached(self) -> list[str]:
        return [r["rule"] for r in self.report if not r["passed"]]

    @property
    def breached_critical(self) -> list[Row]:
        return [r for r in self.report if not r["passed"] and r["critical"]]


def evaluate_gate(report: list[Row]) -> GateResult:
    return GateResult(sorted(report, key=lambda r: r["position"]))


def enforce(result: GateResult, raw_rates: dict[str, float] | None = None) -> GateResult:
    """Raise :class:`DataQualityError` for the first breached critical rule, in rule order."""
    critical = result.breached_critical
    if critical:
        r = critical[0]
        rate = (raw_rates or {}).get(r["rule"], r["pass_rate"])
        raise DataQualityError(
            f"critical quality rule {r['rule']} breached: pass_rate={rate:.4%} threshold={r['threshold']:.2%}",
            result.report,
        )
    return result


def run_gate(df: DataFrame, rules: list[QualityRule], halt: bool = True) -> GateResult:
    """Compute the report (one Spark job) and, when ``halt``, raise on a breached critical rule."""
    result = evaluate_gate(quality_report(df, rules).collect())
    return enforce(result) if halt else result


def quarantine_split(
    df: DataFrame, rules: list[QualityRule], breached: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into (clean, quarantined) by the breached non-critical rules.

    A row is quarantined when it is FALSE or NULL on any breached non-critical rule;
    ``_failed_rules`` lists those rules in rule order. Rules within their threshold
    quarantine nothing. The two outputs partition the input exactly.
    """
    active = [(i, r) for i, r in enumerate(rules) if r.name in set(breached) and not r.critical]
    flagged = with_rule_flags(df, rules)
    failed = F.filter(
        F.array(*[F.when(~F.col(flag_column(i)), F.lit(r.name)) for i, r in active])
        if active
        else F.array().cast("array<string>"),
        lambda x: x.isNotNull(),
    )
    tagged = flagged.withColumn(FAILED_RULES, failed).drop(*[flag_column(i) for i in range(len(rules))])
    bad = F.size(F.col(FAILED_RULES)) > 0
    return tagged.where(~bad).drop(FAILED_RULES), tagged.where(bad)


def rules_by_group(df: DataFrame, rules: list[QualityRule], group_cols: list[Column | str]) -> DataFrame:
    """Per group and rule: rows, failed_rows, unrounded pass_rate and verdict."""
    flagged = with_rule_flags(df, rules)
    agg = flagged.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(~F.col(flag_column(i))).alias(f"__fail{i}") for i in range(len(rules))],
    )
    keys = [c for c in agg.columns if c != "rows" and not c.startswith("__fail")]
    structs = []
    for i, r in enumerate(rules):
        fail = F.col(f"__fail{i}")
        rate = F.when(F.col("rows") == 0, F.lit(1.0)).otherwise((F.col("rows") - fail) / F.col("rows"))
        structs.append(
            F.struct(
                F.lit(r.name).alias("rule"),
                F.col("rows").cast("bigint").alias("rows"),
                fail.cast("bigint").alias("failed_rows"),
                rate.cast("double").alias("pass_rate"),
                (rate >= F.lit(float(r.threshold))).alias("passed"),
            )
        )
    return agg.select(*keys, F.inline(F.array(*structs)))
