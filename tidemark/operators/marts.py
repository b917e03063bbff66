"""Gold aggregates over silver transactions and store orders.

All measures are built-in aggregates, planned as partial (map-side) plus final
aggregation, so a hot group such as one very active customer is pre-reduced in every
map task before the shuffle. Exact distinct counts expand to a (group, value)
pre-aggregation, which is also combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timetext import event_day, written_day

# Output columns of the category summary, in order.
SUMMARY_MEASURES = [
    "total_revenue",
    "total_transactions",
    "avg_value_by_category",
    "first_order_date",
    "last_order_date",
    "unique_customers",
]


def value_summary(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Revenue, transactions, average value, first and last event and distinct customers per key.

    Keys are exact text with NULL as a group of its own; money of all currencies and
    statuses is added together, as recorded.
    """
    keys = keys or ["category"]
    return df.groupBy(*keys).agg(
        F.sum("amount").alias("total_revenue"),
        F.count("transaction_id").alias("total_transactions"),
        F.avg("amount").alias("avg_value_by_category"),
        F.min("timestamp").alias("first_order_date"),
        F.max("timestamp").alias("last_order_date"),
        F.count_distinct("user_id").alias("unique_customers"),
    )


def category_summary(silver: DataFrame) -> DataFrame:
    return value_summary(silver, ["category"])


def enrich_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Left join order lines to every product row with the same id.

    Adaptive execution broadcasts the product dimension if its measured size allows, and
    otherwise shuffles the join and splits skewed popular products.
    """
    dim = products.select("product_id", "product_name", "product_category", "list_price").where(
        F.col("product_id").isNotNull()
    )
    return orders.join(dim, "product_id", "left").select(
        *orders.columns, "product_name", "product_category", "list_price"
    )


def daily_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, line count, average line value and units per day, product category and region."""
    enriched = enrich_orders(
        orders.select("order_id", "product_id", "order_date", "region", "total_amount", "quantity"),
        products,
    )
    return enriched.groupBy("order_date", "product_category", "region").agg(
        F.sum("total_amount").alias("revenue"),
        F.count("order_id").alias("order_count"),
        F.avg("total_amount").alias("avg_order_value"),
        F.sum("quantity").alias("units_sold"),
    )


def orders_without_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose product id has no dimension row, per product id (NULL ids included)."""
    ids = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    missing = orders.join(ids, "product_id", "left_anti")
    return missing.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_amount").alias("revenue"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def product_duplicate_keys(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Dimension ids listed more than once and the extra rows they add to the revenue join."""
    dup = (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("product_category").alias("categories"))
        .where(F.col("rows") > 1)
    )
    lines = orders.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("order_lines"))
    out = dup.join(lines, "product_id", "left").fillna(0, ["order_lines"])
    return out.select(
        "product_id",
        F.col("rows").cast("bigint"),
        F.col("categories").cast("bigint"),
        F.col("order_lines").cast("bigint"),
        (F.col("order_lines") * (F.col("rows") - 1)).cast("bigint").alias("extra_rows"),
    )


def customer_lifetime_value(silver: DataFrame) -> DataFrame:
    """Lifetime activity per customer."""
    return silver.groupBy("user_id").agg(
        F.count("transaction_id").alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
        F.count_distinct("category").alias("categories"),
    )


def daily_transaction_revenue(silver: DataFrame) -> DataFrame:
    """Approved revenue and status counts per event day, category and currency."""
    st = F.col("status")
    return (
        silver.withColumn("event_day", event_day(F.col("timestamp")))
        .groupBy("event_day", "category", "currency")
        .agg(
            F.sum(F.when(st == "approved", F.col("amount"))).alias("revenue"),
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(st == "approved").alias("approved"),
            F.count_if(st == "declined").alias("declined"),
            F.count_if(st == "pending").alias("pending"),
        )
    )


def merchant_summary(silver: DataFrame) -> DataFrame:
    return silver.groupBy("merchant", "merchant_country").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("revenue"),
        F.count_distinct("user_id").alias("customers"),
        (F.count_if(F.col("status") == "declined") / F.count(F.lit(1))).alias("declined_share"),
    )


def decline_rate(silver: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["merchant_country", "payment_method"]
    return (
        silver.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("status") == "declined").alias("declined"))
        .withColumn("decline_rate", F.col("declined") / F.col("rows"))
    )


def payment_device_mix(silver: DataFrame) -> DataFrame:
    """Share of all rows per payment method and device; the total is a scalar subquery."""
    total = silver.select(F.count(F.lit(1))).scalar()
    return (
        silver.groupBy("payment_method", "device")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("revenue"))
        .select("payment_method", "device", "rows", (F.col("rows") / total).alias("share"), "revenue")
    )


def top_customers(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-spending customers per category; ties by user id ascending.

    ``rank <= n`` over ``row_number`` lets Spark keep only ``n`` rows per category in
    each map task before the shuffle, so a category's task never holds all its customers.
    """
    spend = (
        silver.where(F.col("user_id").isNotNull())
        .groupBy("category", "user_id")
        .agg(F.sum("amount").alias("spend"))
        .where(F.col("spend").isNotNull())
    )
    w = Window.partitionBy("category").orderBy(F.col("spend").desc(), F.col("user_id").asc())
    return spend.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "category", "rank", "user_id", "spend"
    )


def top_by_revenue(summary: DataFrame, n: int = 2) -> DataFrame:
    """Preview: the ``n`` rows with the greatest revenue (NULL last), ties by category."""
    return summary.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last()).limit(n)


def approx_unique_customers(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customers per category and event day, with exact row counts."""
    return (
        silver.withColumn("event_day", event_day(F.col("timestamp")))
        .groupBy("category", "event_day")
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("bigint").alias("customers_estimate"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )


def approx_amount_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile amount per category; rank error about 1/accuracy."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.where(F.col("amount").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("__q"))
        .select("category", "rows", *[F.col("__q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def coupon_usage(latest: DataFrame) -> DataFrame:
    """Use, customers, approved revenue and first day per coupon code."""
    return (
        latest.where(F.col("coupon").isNotNull())
        .groupBy("coupon")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct("user_id").alias("customers"),
            F.sum(F.when(F.col("status") == "approved", F.col("amount"))).alias("revenue"),
            F.min(event_day(F.col("timestamp"))).alias("first_day"),
        )
    )


def merchant_daily_anomalies(silver: DataFrame, days: int = 28) -> DataFrame:
    """Each merchant's revenue and decline share by day, against its own ``days`` calendar days before.

    Days without rows count neither way. Revenue is flagged above four times or below a quarter
    of the average, declines above twice their share; without earlier days nothing is flagged.
    Rows are summed by merchant and day first, so a window holds one row for each day at most.
    """
    daily = (
        silver.select("merchant", written_day(F.col("timestamp")).alias("event_day"), "amount", "status")
        .where("event_day IS NOT NULL")
        .groupBy("merchant", "event_day")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.coalesce(F.sum(F.col("amount").try_cast("decimal(28,8)")).cast("double"), F.lit(0.0)).alias("revenue"),
            F.count_if(F.col("status") == "declined").alias("_declined"),
        )
    )
    before = Window.partitionBy("merchant").orderBy(F.unix_date("event_day")).rangeBetween(-days, -1)
    known = daily.withColumns(
        {"_days": F.count(F.lit(1)).over(before), "_revenue": F.sum("revenue").over(before), "_rows": F.sum("transactions").over(before), "_earlier": F.sum("_declined").over(before)}
    )
    average = F.col("_revenue") / F.nullif(F.col("_days"), F.lit(0))
    odd_revenue = (F.col("revenue") > 4 * average) | (F.col("revenue") < average / 4)
    odd_declines = F.col("_declined") * F.col("_rows") > 2 * F.col("_earlier") * F.col("transactions")
    return known.select(
        "merchant",
        "event_day",
        "transactions",
        "revenue",
        (F.col("_declined") / F.col("transactions")).alias("declined_share"),
        average.alias("avg_revenue"),
        (F.col("_earlier") / F.col("_rows")).alias("avg_declined_share"),
        F.coalesce(odd_revenue, F.lit(False)).alias("revenue_flag"),
        F.coalesce(odd_declines, F.lit(False)).alias("declined_flag"),
    )


def products_bought_together(orders: DataFrame, slice_products: int = 1000) -> DataFrame:
    """Pairs of products with the orders that hold both, and their lift over chance.

    Returns (negative quantities) and lines without a product don't count. An order of more than
    ``slice_products`` products is paired slice by slice in different tasks.
    """
    bought = orders.where(F.col("product_id").isNotNull() & F.coalesce(F.col("quantity") >= 0, F.lit(True))).select("order_id", "product_id").distinct()
    sizes = bought.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / slice_products).cast("int").alias("_slices"))
    sliced = bought.join(sizes, "order_id")
    a = sliced.select("order_id", F.pmod(F.hash("product_id"), F.col("_slices")).alias("_slice"), F.col("product_id").alias("product_a"))
    b = sliced.select("order_id", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"), F.col("product_id").alias("product_b"))
    pairs = a.join(b, ["order_id", "_slice"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    held = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.count(F.lit(1)).alias("_orders"))  # one row
    return (
        pairs.join(held.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(held.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .crossJoin(total)
        .withColumn("lift", F.col("orders_together") * F.col("_orders") / (F.col("orders_a") * F.col("orders_b")))
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", "lift")
    )
