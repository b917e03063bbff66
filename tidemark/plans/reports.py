"""Read-only jobs over a folder of layer tables; each takes ``(spark, folder)`` and returns a DataFrame.

They read ``landing_lines``, ``bronze_txn``, ``silver_txn``, ``store_orders`` and
``products`` and write no tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import with_row_hash
from tidemark.functions.jsonfields import infer_field_types, is_blank, object_map
from tidemark.functions.timetext import arrival_day, event_day
from tidemark.operators import audit, customers, marts
from tidemark.operators import quality as q
from tidemark.operators.cleanse import apply_types, dedup_latest, drop_bad_rows, since_mark, until
from tidemark.plans.tableset import DEFAULT_MARK, table
from tidemark.schema import BRONZE_FIELDS, CORRUPT, LANDING_FIELD_NAMES, RESCUED
from tidemark.sources.landing import parse_lines

TXN_BRONZE_COLUMNS = [n for n, _ in BRONZE_FIELDS if n not in (CORRUPT, RESCUED)]


# ---- landing -----------------------------------------------------------------------------------


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    lines = table(spark, folder, "landing_lines")
    return lines.where(~is_blank(F.col("line")))


def landing_parse_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank landing line as typed fields, with corrupt text and rescued values kept aside."""
    return parse_lines(_landing(spark, folder), keep=["file_path", "line_no"])


def landing_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every field name seen in a JSON-object line, its implied Spark type and the lines holding a value."""
    return infer_field_types(_landing(spark, folder))


def landing_corrupt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank lines that are not exactly one JSON object, for repair."""
    lines = _landing(spark, folder)
    return lines.where(object_map(F.col("line")).isNull()).select(
        "file_path", "line_no", arrival_day(F.col("file_path")).alias("arrival_day"), "line"
    )


def landing_rescued_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day and field: lines and files whose value did not fit, or whose field was unknown."""
    parsed = parse_lines(_landing(spark, folder), keep=["file_path"]).where(F.col(RESCUED).isNotNull())
    fields = parsed.select(
        "file_path",
        arrival_day(F.col("file_path")).alias("arrival_day"),
        F.explode(F.map_keys(F.from_json(F.col(RESCUED), "map<string,string>"))).alias("field"),
    )
    reason = F.when(F.col("field").isin(LANDING_FIELD_NAMES), "mistyped").otherwise("unknown")
    return fields.groupBy("arrival_day", "field").agg(
        F.first(reason).alias("reason"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_path").alias("files"),
    )


# ---- bronze ------------------------------------------------------------------------------------


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "bronze_txn")


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "silver_txn")


def deduplicated_source(spark: SparkSession, folder: str, mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """Bronze rows after ``mark``, corrupt and rescued rows dropped, latest row per transaction id."""
    return dedup_latest(drop_bad_rows(since_mark(_bronze(spark, folder), mark)))


def bronze_since_mark(spark: SparkSession, folder: str, mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """Clean bronze rows loaded strictly after the mark: the next silver run's input."""
    return drop_bad_rows(since_mark(_bronze(spark, folder), mark))


def dedup_latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The latest loaded clean bronze row per transaction id."""
    return dedup_latest(drop_bad_rows(_bronze(spark, folder)))


def silver_snapshot_as_of(spark: SparkSession, folder: str, instant: dt.datetime = DEFAULT_MARK) -> DataFrame:
    """The current row per transaction as it stood at ``instant``, rebuilt from bronze alone."""
    return dedup_latest(drop_bad_rows(until(_bronze(spark, folder), instant)))


def row_hash_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows with their change-detection hash."""
    return with_row_hash(_silver(spark, folder))


def apply_types_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows (not corrupt) with ids, users, amounts and event times cast to silver types."""
    rows = _bronze(spark, folder).where(F.col(CORRUPT).isNull())
    casts = {"transaction_id": "string", "user_id": "bigint", "amount": "double", "timestamp": "timestamp_ntz"}
    return apply_types(rows, casts)


def bronze_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.file_audit(_bronze(spark, folder))


def bronze_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_report(_bronze(spark, folder))


def landing_file_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file, its lines next to the bronze rows and loads naming it, to find files never loaded."""
    return audit.landing_file_lineage(table(spark, folder, "landing_lines"), _bronze(spark, folder))


def silver_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version each transaction id went through in bronze, in load order, for audit."""
    return audit.change_history(_bronze(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_arrivals(_bronze(spark, folder))


def bronze_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audit.load_summary(_bronze(spark, folder))


def status_settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.settlement(drop_bad_rows(_bronze(spark, folder)))


def reconcile_bronze_silver(spark: SparkSession, folder: str) -> DataFrame:
    return audit.reconcile(drop_bad_rows(_bronze(spark, folder)), _silver(spark, folder))


def coupon_usage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return marts.coupon_usage(dedup_latest(drop_bad_rows(_bronze(spark, folder))))


def table_row_count(spark: SparkSession, folder: str) -> DataFrame:
    names = ["landing_lines", "bronze_txn", "silver_txn", "store_orders", "products"]
    return audit.row_counts({n: table(spark, folder, n) for n in names})


# ---- quality -----------------------------------------------------------------------------------


def quality_report(spark: SparkSession, folder: str, mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """The gate's per-rule report on the deduplicated rows bound for silver."""
    return q.quality_report(deduplicated_source(spark, folder, mark), q.transaction_rules())


def quality_quarantine(spark: SparkSession, folder: str, mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """Rows failing a breached non-critical rule, with the rules they fail."""
    source = deduplicated_source(spark, folder, mark)
    rules = q.transaction_rules()
    breached = q.evaluate_gate(q.quality_report(source, rules).collect()).breached
    return q.quarantine_split(source, rules, breached)[1]


def quarantine_by_rule(spark: SparkSession, folder: str, mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """Quarantined rows per failed rule and category."""
    bad = quality_quarantine(spark, folder, mark)
    return (
        bad.select(F.explode(q.FAILED_RULES).alias("rule"), "category", "amount")
        .groupBy("rule", "category")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("amount").isNull()).alias("null_amounts"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def quality_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of every silver column against a required rate of 1.0, in one aggregate."""
    silver = _silver(spark, folder)
    counts = silver.agg(F.count(F.lit(1)).alias("__n"), *[F.count(F.col(f"`{c}`")).alias(f"__c{i}") for i, c in enumerate(silver.columns)])
    n = F.col("__n")
    structs = []
    for i, c in enumerate(silver.columns):
        rate = F.when(n == 0, F.lit(1.0)).otherwise(F.col(f"__c{i}") / n)
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__c{i}").cast("bigint").alias("non_null_rows"),
                rate.cast("double").alias("pass_rate"),
                (rate >= 1.0).alias("passed"),
                F.lit(c == "transaction_id").alias("critical"),
            )
        )
    return counts.select(F.inline(F.array(*structs)))


def quality_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line amounts and quantities positive, against 0.99."""
    orders = table(spark, folder, "store_orders")
    rules = [
        q.QualityRule("amount_positive", F.col("total_amount") > 0, 0.99),
        q.QualityRule("quantity_positive", F.col("quantity") > 0, 0.99),
    ]
    return _with_rows(q.rule_counts(orders, rules), rules)


def _with_rows(counts: DataFrame, rules: list[q.QualityRule]) -> DataFrame:
    total = F.col("__total")
    structs = []
    for i, r in enumerate(rules):
        passing = F.col(f"__pass{i}")
        rate = F.when(total == 0, F.lit(1.0)).otherwise(passing / total)
        structs.append(
            F.struct(
                F.lit(r.name).alias("rule"),
                total.cast("bigint").alias("rows"),
                (total - passing).cast("bigint").alias("failed_rows"),
                rate.cast("double").alias("pass_rate"),
                (rate >= F.lit(float(r.threshold))).alias("passed"),
            )
        )
    return counts.select(F.inline(F.array(*structs)))


def quality_range(spark: SparkSession, folder: str) -> DataFrame:
    """Amount within 0 to 99999 per exact category text, against 0.995."""
    rule = q.QualityRule("amount_in_range", F.col("amount").between(0, 99999), 0.995)
    return q.rules_by_group(_silver(spark, folder), [rule], ["category"]).drop("rule")


# Format rules users add to the gate, as SQL predicates: threshold 0.99 each, not critical.
CUSTOM_FORMAT_RULES: list[q.QualityRule] = [
    q.QualityRule("card_last4_digits", "card_last4 RLIKE '^[0-9]{4}$'", 0.99),
    q.QualityRule("currency_known", "currency IN ('USD', 'EUR', 'GBP', 'JPY')", 0.99),
    q.QualityRule("category_known", "category IN ('retail', 'food', 'travel', 'entertainment', 'healthcare', 'utilities')", 0.99),
    q.QualityRule(
        "timestamp_parses",
        "`timestamp` RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$' "
        "AND try_cast(`timestamp` AS timestamp_ntz) IS NOT NULL",
        0.99,
    ),
    q.QualityRule("email_shape", "email RLIKE '^[^@]+@[^@]+$'", 0.99),
]


def quality_custom_rules(spark: SparkSession, folder: str, mark: dt.datetime | None = DEFAULT_MARK) -> DataFrame:
    """User-defined format rules in the gate's report shape."""
    return q.quality_report(deduplicated_source(spark, folder, mark), CUSTOM_FORMAT_RULES)


def quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The gate's three rules per event day over all deduplicated bronze rows."""
    source = deduplicated_source(spark, folder, None)
    return q.rules_by_group(source, q.transaction_rules(), [event_day(F.col("timestamp")).alias("event_day")])


def silver_key_uniqueness_check(spark: SparkSession, folder: str) -> DataFrame:
    return audit.key_repeats(_silver(spark, folder))


# ---- gold marts --------------------------------------------------------------------------------


def category_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    return marts.category_summary(_silver(spark, folder))


def value_summary_by_keys(spark: SparkSession, folder: str, keys: list[str] | None = None) -> DataFrame:
    return marts.value_summary(_silver(spark, folder), keys or ["category", "currency", "status"])


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return marts.customer_lifetime_value(_silver(spark, folder))


def daily_transaction_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_transaction_revenue(_silver(spark, folder))


def merchant_summary(spark: SparkSession, folder: str) -> DataFrame:
    return marts.merchant_summary(_silver(spark, folder))


def decline_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return marts.decline_rate(_silver(spark, folder))


def payment_device_mix(spark: SparkSession, folder: str) -> DataFrame:
    return marts.payment_device_mix(_silver(spark, folder))


def top_customers_by_category(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return marts.top_customers(_silver(spark, folder), n)


def preview_limit(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return marts.top_by_revenue(marts.category_summary(_silver(spark, folder)), n)


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approx_unique_customers(_silver(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approx_amount_quantiles(_silver(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_revenue(table(spark, folder, "store_orders"), table(spark, folder, "products"))


def enrich_left_join(spark: SparkSession, folder: str) -> DataFrame:
    return marts.enrich_orders(table(spark, folder, "store_orders"), table(spark, folder, "products"))


def orders_without_product(spark: SparkSession, folder: str) -> DataFrame:
    return marts.orders_without_product(table(spark, folder, "store_orders"), table(spark, folder, "products"))


def product_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return marts.product_duplicate_keys(table(spark, folder, "products"), table(spark, folder, "store_orders"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return marts.products_bought_together(table(spark, folder, "store_orders"))


def merchant_daily_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return marts.merchant_daily_anomalies(_silver(spark, folder))


# ---- customers -----------------------------------------------------------------------------------


def customer_weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each starting week come back in later weeks."""
    return customers.weekly_retention(_silver(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Customers scored from 1 to 5 by how recently, how often and for how much they buy."""
    return customers.rfm_scores(_silver(spark, folder))


def customer_velocity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions by which a customer reaches three or more within ten minutes."""
    return customers.velocity_alerts(_silver(spark, folder))


def linked_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer accounts grouped by shared email addresses, directly or through other accounts."""
    return customers.linked_customers(_silver(spark, folder))
