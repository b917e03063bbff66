"""Customer reports over silver: retention, scores, bursts of card use, and accounts that belong together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timetext import to_local_timestamp, written_day
from tidemark.operators.components import connected_components
from tidemark.sources.tables import written_once


def _dated(silver: DataFrame) -> DataFrame:
    """Rows of known customers on a known day."""
    return silver.withColumn("_day", written_day(F.col("timestamp"))).where("user_id IS NOT NULL AND _day IS NOT NULL")


def weekly_retention(silver: DataFrame) -> DataFrame:
    """How many customers of each starting week (from Monday) are active again, by weeks since then.

    Any row makes its customer active, whatever its status. Rows are reduced to one for each
    customer and week before anything else moves.
    """
    active = _dated(silver).select("user_id", F.to_date(F.date_trunc("week", "_day")).alias("_week")).distinct()
    starts = active.groupBy("user_id").agg(F.min("_week").alias("cohort_week"))
    weeks = F.floor(F.date_diff("_week", "cohort_week") / 7).cast("int")
    counts = active.join(starts, "user_id").groupBy("cohort_week", weeks.alias("weeks_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    whole = F.max(F.when(F.col("weeks_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_customers", whole).select(
        "cohort_week", "weeks_since", "cohort_customers", "active_customers", (F.col("active_customers") / F.col("cohort_customers")).alias("retention")
    )


def rows_below(df: DataFrame, column: str) -> DataFrame:
    """For each value of ``column``, how many rows have a smaller one: ``column``, ``_below``.

    Values are counted, sorted into ranges and summed within each range; only the ranges'
    totals, one row for each task, are summed in one place.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    ranges = written_once(counts.repartitionByRange(column).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = lambda w: F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before = ranges.groupBy("_range").agg(F.sum("_n").alias("_n")).select("_range", earlier(Window.orderBy("_range")).alias("_before"))
    inside = ranges.select(column, "_range", earlier(Window.partitionBy("_range").orderBy(column)).alias("_inside"))
    return inside.join(before, "_range").select(column, (F.col("_before") + F.col("_inside")).alias("_below"))


def rfm_scores(silver: DataFrame, classes: int = 5) -> DataFrame:
    """Score each customer from 1 to ``classes`` by recency, frequency and spend, the last being best.

    A score says which share of all customers does strictly worse, so equal values get equal scores.
    """
    dated = _dated(silver)
    cents = F.sum(F.round(F.col("amount").try_cast("decimal(28,8)"), 2))
    customers = dated.groupBy("user_id").agg(
        F.max("_day").alias("_last"), F.count("transaction_id").alias("transactions"), F.coalesce(cents, F.lit(0)).cast("decimal(38,2)").alias("_spend")
    )
    customers = written_once(customers.withColumn("_days", F.unix_date("_last")), "customers")
    totals = customers.agg(F.max("_last").alias("_newest"), F.count(F.lit(1)).alias("_customers"))
    scored = customers.crossJoin(F.broadcast(totals))  # one row of totals
    for measure, score in (("_days", "recency_score"), ("transactions", "frequency_score"), ("_spend", "spend_score")):
        share = F.expr(f"CAST({classes} * _below DIV _customers AS INT)")
        scored = scored.join(rows_below(customers, measure), measure).withColumn(score, 1 + share).drop("_below")
    return scored.select(
        "user_id", F.date_diff("_newest", "_last").alias("recency_days"), "transactions", F.col("_spend").cast("double").alias("spend"),
        "recency_score", "frequency_score", "spend_score",
    )


def _micros(local: Column) -> Column:
    """Microseconds from 1970 to a local time, as if every day had 24 hours."""
    since = F.unix_date(F.to_date(local)).cast("long") * 86_400 + F.hour(local) * 3600 + F.minute(local) * 60
    return since * 1_000_000 + (F.extract(F.lit("SECOND"), local) * 1_000_000).cast("long")


def velocity_alerts(silver: DataFrame, within: dt.timedelta = dt.timedelta(minutes=10), least: int = 3) -> DataFrame:
    """Transactions by which a customer reaches ``least`` or more within a span of time that ends with them.

    Rows of the same instant count in each other's spans. A customer's rows are searched day by
    day, in different tasks; rows near the end of a day are also sent to the next one, where they
    only count.
    """
    span, day = within // dt.timedelta(microseconds=1), 86_400_000_000
    if span > day:
        raise ValueError("a span is a day at most")
    timed = silver.select(
        "transaction_id", "user_id", to_local_timestamp(F.col("timestamp")).alias("event_time"), "amount", "status", "merchant_country"
    ).where("user_id IS NOT NULL AND event_time IS NOT NULL")
    timed = timed.withColumn("_at", _micros(F.col("event_time")))
    days = F.array_distinct(F.array(F.floor(F.col("_at") / day), F.floor((F.col("_at") + span) / day)))
    placed = timed.select("*", F.posexplode(days).alias("_copy", "_day"))
    w = Window.partitionBy("user_id", "_day").orderBy("_at").rangeBetween(-span, 0)
    found = placed.withColumns(
        {
            "transactions": F.count(F.lit(1)).over(w),
            "window_amount": F.sum(F.col("amount").try_cast("decimal(28,8)")).over(w).cast("double"),
            "declined": F.count_if(F.col("status") == "declined").over(w),
            "countries": F.size(F.collect_set("merchant_country").over(w)).cast("long"),
        }
    )
    return found.where((F.col("_copy") == 0) & (F.col("transactions") >= least)).select(
        "transaction_id", "user_id", "event_time", "amount", "transactions", "window_amount", "declined", "countries"
    )


def linked_customers(silver: DataFrame) -> DataFrame:
    """Groups of customers who share email addresses, directly or through others.

    One row for each customer who shares an address: the group's smallest id, its size, and how
    many of the customer's addresses others use too. Each address links its customers to the
    smallest of them, so a popular address gives one link for each customer, not one for each pair.
    """
    used = written_once(silver.where("user_id IS NOT NULL AND email <> ''").select("user_id", "email").distinct(), "emails")
    owners = used.groupBy("email").agg(F.min("user_id").alias("_first"), F.count(F.lit(1)).alias("_users")).where("_users > 1")
    shared = written_once(used.join(owners, "email").select("user_id", "_first"), "shared-emails")
    groups = connected_components(shared.select(F.col("user_id").alias("a"), F.col("_first").alias("b")))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_customers"))
    emails = shared.groupBy("user_id").agg(F.count(F.lit(1)).alias("shared_emails"))
    return (
        groups.join(sizes, "component")
        .join(emails, F.col("node") == F.col("user_id"))
        .select("user_id", F.col("component").alias("group_id"), "group_customers", "shared_emails")
    )
