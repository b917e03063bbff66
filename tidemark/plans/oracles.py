"""Reference SQL (DuckDB dialect) stating what the report and job queries return.

Each constant computes one query's result from the layer tables registered as views
under their own names; tests run it in DuckDB and compare with the Spark result.
Shared pieces (the change hash, the deduplicated silver source) are composed below.
"""

from __future__ import annotations

MARK = "TIMESTAMPTZ '2025-11-25 02:00:00+00'"
RUN_TIME = "TIMESTAMPTZ '2026-01-10 00:00:00+00'"

# Business columns of the landing record in code-point order, as the change hash sorts them.
_HASHED_TEXT = {
    "amount": "CAST(amount AS VARCHAR)",
    "card_last4": "card_last4",
    "category": "category",
    "coupon": "coupon",
    "currency": "currency",
    "device": "device",
    "email": "email",
    "ip_address": "ip_address",
    "merchant": "merchant",
    "merchant_city": "merchant_city",
    "merchant_country": "merchant_country",
    "payment_method": "payment_method",
    "status": "status",
    "timestamp": '"timestamp"',
    "transaction_id": "transaction_id",
    "user_id": "CAST(user_id AS VARCHAR)",
    "user_name": "user_name",
}


def _hash_sql(columns: list[str]) -> str:
    parts = [
        f"CASE WHEN {_HASHED_TEXT[c]} IS NULL THEN '' ELSE '{c}:' || length({_HASHED_TEXT[c]}) || ':' || {_HASHED_TEXT[c]} END"
        for c in sorted(columns)
    ]
    return "sha256(" + " || ".join(parts) + ")"


ROW_HASH_BRONZE = _hash_sql(list(_HASHED_TEXT))
ROW_HASH_SILVER = _hash_sql([c for c in _HASHED_TEXT if c != "coupon"])

BRONZE_COLS = (
    'transaction_id, user_id, user_name, email, amount, currency, merchant, merchant_city, merchant_country, category, '
    'payment_method, card_last4, status, "timestamp", ip_address, device, coupon, _bronze_ingested_at, '
    "_bronze_source_file, _bronze_source_system, _bronze_batch_id"
)
EVENT_DAY = (
    "CASE WHEN regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') "
    "THEN CAST(TRY_CAST(\"timestamp\" AS TIMESTAMP) AS DATE) END"
)


def _latest(where: str) -> str:
    """Latest clean bronze row per transaction id (ties by the greatest change hash)."""
    return f"""
    SELECT {BRONZE_COLS} FROM (
      SELECT *, row_number() OVER (PARTITION BY transaction_id
                                   ORDER BY _bronze_ingested_at DESC NULLS LAST, {ROW_HASH_BRONZE} DESC) AS rn
      FROM bronze_txn WHERE _corrupt_record IS NULL AND _rescued_data IS NULL {where}
    ) WHERE rn = 1"""


LATEST_AFTER_MARK = _latest(f"AND _bronze_ingested_at > {MARK}")
LATEST_ALL = _latest("")

_GATE_FLAGS = """
  coalesce(transaction_id IS NOT NULL, false) AS p1,
  coalesce(amount > 0, false) AS p2,
  coalesce(amount BETWEEN 0 AND 99999, false) AS p3"""

CATEGORY_VALUE_SUMMARY = """
SELECT category, sum(amount) AS total_revenue, count(transaction_id) AS total_transactions,
       avg(amount) AS avg_value_by_category, min("timestamp") AS first_order_date,
       max("timestamp") AS last_order_date, count(DISTINCT user_id) AS unique_customers
FROM silver_txn GROUP BY category"""

VALUE_SUMMARY_BY_KEYS = """
SELECT category, currency, status, sum(amount) AS total_revenue, count(transaction_id) AS total_transactions,
       avg(amount) AS avg_value_by_category, min("timestamp") AS first_order_date,
       max("timestamp") AS last_order_date, count(DISTINCT user_id) AS unique_customers
FROM silver_txn GROUP BY category, currency, status"""

CUSTOMER_LIFETIME_VALUE = """
SELECT user_id, count(transaction_id) AS transactions, sum(amount) AS total_amount, avg(amount) AS avg_amount,
       min("timestamp") AS first_event, max("timestamp") AS last_event, count(DISTINCT category) AS categories
FROM silver_txn GROUP BY user_id"""

DAILY_TRANSACTION_REVENUE = f"""
SELECT {EVENT_DAY} AS event_day, category, currency,
       sum(CASE WHEN status = 'approved' THEN amount END) AS revenue, count(*) AS transactions,
       count(*) FILTER (WHERE status = 'approved') AS approved,
       count(*) FILTER (WHERE status = 'declined') AS declined,
       count(*) FILTER (WHERE status = 'pending') AS pending
FROM silver_txn GROUP BY ALL"""

MERCHANT_SUMMARY = """
SELECT merchant, merchant_country, count(*) AS transactions, sum(amount) AS revenue,
       count(DISTINCT user_id) AS customers, count(*) FILTER (WHERE status = 'declined') / count(*) AS declined_share
FROM silver_txn GROUP BY merchant, merchant_country"""

DECLINE_RATE_BY_COUNTRY = """
SELECT merchant_country, payment_method, count(*) AS rows, count(*) FILTER (WHERE status = 'declined') AS declined,
       count(*) FILTER (WHERE status = 'declined') / count(*) AS decline_rate
FROM silver_txn GROUP BY merchant_country, payment_method"""

PAYMENT_DEVICE_MIX = """
SELECT payment_method, device, count(*) AS rows, count(*) / (SELECT count(*) FROM silver_txn) AS share,
       sum(amount) AS revenue
FROM silver_txn GROUP BY payment_method, device"""

TOP_CUSTOMERS_BY_CATEGORY = """
SELECT category, rank, user_id, spend FROM (
  SELECT category, user_id, spend,
         CAST(row_number() OVER (PARTITION BY category ORDER BY spend DESC, user_id ASC) AS INTEGER) AS rank
  FROM (SELECT category, user_id, sum(amount) AS spend FROM silver_txn
        WHERE user_id IS NOT NULL GROUP BY category, user_id)
  WHERE spend IS NOT NULL
) WHERE rank <= 10"""

PREVIEW_LIMIT = f"""
SELECT * FROM ({CATEGORY_VALUE_SUMMARY})
ORDER BY total_revenue DESC NULLS LAST, category ASC NULLS LAST LIMIT 2"""

DAILY_REVENUE = """
SELECT o.order_date, p.product_category, o.region, sum(o.total_amount) AS revenue, count(o.order_id) AS order_count,
       avg(o.total_amount) AS avg_order_value, sum(o.quantity) AS units_sold
FROM store_orders o LEFT JOIN products p ON o.product_id = p.product_id
GROUP BY o.order_date, p.product_category, o.region"""

ENRICH_LEFT_JOIN = """
SELECT o.order_id, o.product_id, o.order_date, o.region, o.total_amount, o.quantity,
       p.product_name, p.product_category, p.list_price
FROM store_orders o LEFT JOIN products p ON o.product_id = p.product_id"""

ORDERS_WITHOUT_PRODUCT = """
SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(total_amount) AS revenue,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM store_orders o
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)
GROUP BY product_id"""

PRODUCT_DUPLICATE_KEYS = """
SELECT d.product_id, d.rows, d.categories, coalesce(l.n, 0) AS order_lines, coalesce(l.n, 0) * (d.rows - 1) AS extra_rows
FROM (SELECT product_id, count(*) AS rows, count(DISTINCT product_category) AS categories
      FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) d
LEFT JOIN (SELECT product_id, count(*) AS n FROM store_orders GROUP BY product_id) l ON d.product_id = l.product_id"""

TABLE_ROW_COUNT = """
SELECT 'landing_lines' AS table_name, count(*) AS row_count FROM landing_lines
UNION ALL SELECT 'bronze_txn', count(*) FROM bronze_txn
UNION ALL SELECT 'silver_txn', count(*) FROM silver_txn
UNION ALL SELECT 'store_orders', count(*) FROM store_orders
UNION ALL SELECT 'products', count(*) FROM products"""

BRONZE_FILE_AUDIT = """
SELECT _bronze_source_file, count(DISTINCT _bronze_ingested_at) AS loads, count(*) AS rows,
       count(DISTINCT transaction_id) AS distinct_ids,
       count(*) FILTER (WHERE _corrupt_record IS NOT NULL) AS corrupt_rows,
       count(*) FILTER (WHERE _rescued_data IS NOT NULL) AS rescued_rows,
       min(_bronze_ingested_at) AS first_load, max(_bronze_ingested_at) AS last_load,
       count(DISTINCT _bronze_batch_id) AS batch_loads
FROM bronze_txn GROUP BY _bronze_source_file"""

BRONZE_LOAD_SUMMARY = """
SELECT _bronze_ingested_at AS load_time, CASE WHEN _bronze_batch_id IS NOT NULL THEN 'batch' ELSE 'stream' END AS mode,
       min(_bronze_batch_id) AS batch_id, count(*) AS rows, count(DISTINCT _bronze_source_file) AS files,
       count(*) FILTER (WHERE _corrupt_record IS NOT NULL) AS corrupt_rows,
       count(*) FILTER (WHERE _rescued_data IS NOT NULL) AS rescued_rows,
       count(*) FILTER (WHERE transaction_id IS NULL AND _corrupt_record IS NULL) AS null_ids
FROM bronze_txn GROUP BY 1, 2"""

BRONZE_SINCE_MARK = f"""
SELECT {BRONZE_COLS} FROM bronze_txn
WHERE _bronze_ingested_at > {MARK} AND _corrupt_record IS NULL AND _rescued_data IS NULL"""

SILVER_KEY_UNIQUENESS_CHECK = """
SELECT transaction_id, count(*) AS rows, max(_silver_processed_at) AS latest_processed
FROM silver_txn GROUP BY transaction_id HAVING count(*) > 1"""

LATE_ARRIVAL_REPORT = f"""
SELECT CAST(timezone('UTC', _bronze_ingested_at) AS DATE) AS load_day,
       CAST(CAST(timezone('UTC', _bronze_ingested_at) AS DATE) - {EVENT_DAY} AS INTEGER) AS days_late,
       count(*) AS rows, count(DISTINCT transaction_id) AS distinct_ids
FROM bronze_txn WHERE _corrupt_record IS NULL GROUP BY 1, 2"""

RECONCILE_BRONZE_SILVER = """
WITH b AS (SELECT transaction_id, max(_bronze_ingested_at) AS b_at FROM bronze_txn
           WHERE transaction_id IS NOT NULL AND _corrupt_record IS NULL AND _rescued_data IS NULL GROUP BY 1),
     s AS (SELECT transaction_id, max(_bronze_ingested_at) AS s_at FROM silver_txn WHERE transaction_id IS NOT NULL GROUP BY 1),
     j AS (SELECT b.transaction_id AS bid, s.transaction_id AS sid, b_at, s_at FROM b FULL OUTER JOIN s ON b.transaction_id = s.transaction_id),
     c AS (SELECT count(*) FILTER (WHERE bid IS NOT NULL AND sid IS NOT NULL AND NOT coalesce(b_at > s_at, false)) AS in_sync,
                  count(*) FILTER (WHERE coalesce(b_at > s_at, false) AND bid IS NOT NULL AND sid IS NOT NULL) AS newer_in_bronze,
                  count(*) FILTER (WHERE bid IS NOT NULL AND sid IS NULL) AS bronze_only,
                  count(*) FILTER (WHERE bid IS NULL AND sid IS NOT NULL) AS silver_only FROM j)
SELECT 'in_sync' AS state, in_sync AS ids FROM c UNION ALL SELECT 'newer_in_bronze', newer_in_bronze FROM c
UNION ALL SELECT 'bronze_only', bronze_only FROM c UNION ALL SELECT 'silver_only', silver_only FROM c"""

QUALITY_RANGE = """
SELECT category, count(*) AS rows, count(*) FILTER (WHERE NOT coalesce(amount BETWEEN 0 AND 99999, false)) AS failed_rows,
       count(*) FILTER (WHERE coalesce(amount BETWEEN 0 AND 99999, false)) / count(*) AS pass_rate,
       count(*) FILTER (WHERE coalesce(amount BETWEEN 0 AND 99999, false)) / count(*) >= 0.995 AS passed
FROM silver_txn GROUP BY category"""

QUALITY_POSITIVE = """
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE coalesce(total_amount > 0, false)) AS a,
                  count(*) FILTER (WHERE coalesce(quantity > 0, false)) AS q FROM store_orders)
SELECT 'amount_positive' AS rule, n AS rows, n - a AS failed_rows, CASE WHEN n = 0 THEN 1.0 ELSE a / n END AS pass_rate,
       CASE WHEN n = 0 THEN 1.0 ELSE a / n END >= 0.99 AS passed FROM c
UNION ALL
SELECT 'quantity_positive', n, n - q, CASE WHEN n = 0 THEN 1.0 ELSE q / n END, CASE WHEN n = 0 THEN 1.0 ELSE q / n END >= 0.99 FROM c"""


def _gate_report(source: str) -> str:
    return f"""
WITH src AS ({source}),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE p1) AS a1, count(*) FILTER (WHERE p2) AS a2, count(*) FILTER (WHERE p3) AS a3
      FROM (SELECT {_GATE_FLAGS} FROM src)),
r AS (SELECT 1 AS position, 'order_id_not_null' AS rule, a1 AS a, n, 1.0 AS threshold, true AS critical FROM c
      UNION ALL SELECT 2, 'order_amount_positive', a2, n, 0.99, false FROM c
      UNION ALL SELECT 3, 'valid_order_date', a3, n, 0.995, false FROM c)
SELECT position, rule,
       round_even(CASE WHEN n = 0 THEN 1.0 ELSE a / n END, 4) AS pass_rate, threshold,
       CASE WHEN n = 0 THEN 1.0 ELSE a / n END >= threshold AS passed, critical, n - a AS failed_rows
FROM r"""


QUALITY_REPORT = _gate_report(LATEST_AFTER_MARK)

DEDUP_LATEST = LATEST_ALL

SILVER_SNAPSHOT_AS_OF = _latest(f"AND _bronze_ingested_at <= {MARK}")

COUPON_USAGE_SUMMARY = f"""
SELECT coupon, count(*) AS transactions, count(DISTINCT user_id) AS customers,
       sum(CASE WHEN status = 'approved' THEN amount END) AS revenue, min({EVENT_DAY}) AS first_day
FROM ({LATEST_ALL}) WHERE coupon IS NOT NULL GROUP BY coupon"""

QUALITY_BY_DAY = f"""
WITH src AS (SELECT {EVENT_DAY} AS event_day, {_GATE_FLAGS} FROM ({LATEST_ALL})),
g AS (SELECT event_day, count(*) AS n, count(*) FILTER (WHERE NOT p1) AS f1, count(*) FILTER (WHERE NOT p2) AS f2,
             count(*) FILTER (WHERE NOT p3) AS f3 FROM src GROUP BY event_day)
SELECT event_day, 'order_id_not_null' AS rule, n AS rows, f1 AS failed_rows, (n - f1) / n AS pass_rate, (n - f1) / n >= 1.0 AS passed FROM g
UNION ALL SELECT event_day, 'order_amount_positive', n, f2, (n - f2) / n, (n - f2) / n >= 0.99 FROM g
UNION ALL SELECT event_day, 'valid_order_date', n, f3, (n - f3) / n, (n - f3) / n >= 0.995 FROM g"""

ROW_HASH = f"""
SELECT *, {ROW_HASH_SILVER} AS _silver_hash FROM silver_txn"""

UPSERT_CHANGE_SUMMARY = f"""
WITH s AS (SELECT transaction_id, {ROW_HASH_BRONZE} AS h FROM ({LATEST_AFTER_MARK})),
t AS (SELECT transaction_id, {ROW_HASH_SILVER} AS h FROM silver_txn),
j AS (SELECT t.transaction_id AS tid, s.transaction_id AS sid, t.h AS th, s.h AS sh
      FROM (SELECT * FROM t WHERE transaction_id IS NOT NULL) t
      FULL OUTER JOIN (SELECT * FROM s WHERE transaction_id IS NOT NULL) s ON t.transaction_id = s.transaction_id),
c AS (SELECT count(*) FILTER (WHERE tid IS NULL) + (SELECT count(*) FROM s WHERE transaction_id IS NULL) AS inserted,
             count(*) FILTER (WHERE tid IS NOT NULL AND sid IS NOT NULL AND th IS DISTINCT FROM sh) AS updated,
             count(*) FILTER (WHERE tid IS NOT NULL AND sid IS NOT NULL AND th IS NOT DISTINCT FROM sh) AS unchanged,
             count(*) FILTER (WHERE sid IS NULL) + (SELECT count(*) FROM t WHERE transaction_id IS NULL) AS kept FROM j)
SELECT 'inserted' AS outcome, inserted AS rows FROM c UNION ALL SELECT 'updated', updated FROM c
UNION ALL SELECT 'unchanged', unchanged FROM c UNION ALL SELECT 'kept', kept FROM c"""

LANDING_CORRUPT_LINES = """
SELECT file_path, line_no, CAST(regexp_extract(file_path, '([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS arrival_day, line
FROM landing_lines
WHERE NOT regexp_full_match(line, '\\s*') AND (NOT coalesce(json_valid(line), false) OR json_type(line) <> 'OBJECT')"""


LANDING_FILE_LINEAGE = """
WITH l AS (SELECT file_path, count(*) AS landing_lines FROM landing_lines
           WHERE NOT regexp_full_match(line, '\\s*') GROUP BY 1),
b AS (SELECT regexp_extract(_bronze_source_file, '([^/]+/[^/]+/[^/]+)$', 1) AS file_path, count(*) AS bronze_rows,
             count(DISTINCT _bronze_ingested_at) AS bronze_loads, min(_bronze_ingested_at) AS first_load,
             max(_bronze_ingested_at) AS last_load FROM bronze_txn GROUP BY 1)
SELECT coalesce(l.file_path, b.file_path) AS file_path,
       TRY_CAST(regexp_extract(coalesce(l.file_path, b.file_path), '(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS arrival_day,
       coalesce(landing_lines, 0) AS landing_lines, coalesce(bronze_rows, 0) AS bronze_rows,
       coalesce(bronze_loads, 0) AS bronze_loads, first_load, last_load,
       CASE WHEN bronze_rows IS NULL THEN 'not_loaded' WHEN landing_lines IS NULL THEN 'bronze_only' ELSE 'loaded' END AS state,
       bronze_rows = landing_lines * bronze_loads AS rows_match
FROM l FULL OUTER JOIN b ON l.file_path = b.file_path"""

SILVER_CHANGE_HISTORY = f"""
WITH h AS (SELECT *, {ROW_HASH_BRONZE} AS change_hash FROM bronze_txn
           WHERE _corrupt_record IS NULL AND _rescued_data IS NULL AND transaction_id IS NOT NULL),
v AS (SELECT transaction_id, change_hash, any_value(status) AS status, any_value(amount) AS amount,
             any_value(category) AS category, any_value(user_id) AS user_id,
             min(_bronze_ingested_at) AS first_loaded_at, max(_bronze_ingested_at) AS last_loaded_at,
             count(*) AS rows, count(DISTINCT _bronze_ingested_at) AS loads FROM h GROUP BY 1, 2)
SELECT transaction_id, row_number() OVER (PARTITION BY transaction_id ORDER BY first_loaded_at, change_hash) AS version_no,
       first_loaded_at, last_loaded_at, loads, rows, status, amount, category, user_id,
       lag(status) OVER (PARTITION BY transaction_id ORDER BY first_loaded_at, change_hash) AS previous_status,
       lag(amount) OVER (PARTITION BY transaction_id ORDER BY first_loaded_at, change_hash) AS previous_amount,
       change_hash,
       row_number() OVER (PARTITION BY transaction_id ORDER BY last_loaded_at DESC, change_hash DESC) = 1 AS is_latest
FROM v"""

ORDER_LINES_GATE = """
WITH once AS (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) = 1),
lines AS (
  SELECT *, coalesce(product_id IN (SELECT product_id FROM once), false) AS listed,
         row_number() OVER (PARTITION BY order_id, product_id, order_date, region, total_amount, quantity) = 1 AS single
  FROM store_orders
),
rates AS (SELECT count_if(listed) / count(*) < 0.995 AS listed_breached, count_if(single) / count(*) < 0.995 AS single_breached FROM lines),
tagged AS (
  SELECT order_id, product_id, order_date, region, total_amount, quantity,
         list_filter([CASE WHEN listed_breached AND NOT listed THEN 'product_listed_once' END,
                      CASE WHEN single_breached AND NOT single THEN 'line_not_repeated' END], lambda r: r IS NOT NULL) AS _failed_rules
  FROM lines, rates
)
SELECT * FROM tagged WHERE len(_failed_rules) > 0"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH bought AS (SELECT DISTINCT order_id, product_id FROM store_orders WHERE product_id IS NOT NULL AND coalesce(quantity, 0) >= 0),
held AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_together, x.n AS orders_a, y.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM bought) / (x.n * y.n) AS lift
FROM pairs JOIN held x ON x.product_id = product_a JOIN held y ON y.product_id = product_b"""

MERCHANT_DAILY_ANOMALIES = """
WITH dated AS (SELECT *, TRY_CAST(substring("timestamp", 1, 10) AS DATE) AS event_day FROM silver_txn),
daily AS (
  SELECT merchant, event_day, count(*) AS transactions,
         coalesce(sum(CAST(amount AS DECIMAL(28, 8))), 0) AS revenue, count_if(status = 'declined') AS declined
  FROM dated WHERE event_day IS NOT NULL GROUP BY merchant, event_day
),
known AS (
  SELECT d.merchant, d.event_day, d.transactions, d.revenue, d.declined,
         count(b.event_day) AS days, sum(b.revenue) AS earlier_revenue, sum(b.transactions) AS earlier_rows, sum(b.declined) AS earlier_declined
  FROM daily d LEFT JOIN daily b
    ON d.merchant IS NOT DISTINCT FROM b.merchant AND b.event_day BETWEEN d.event_day - 28 AND d.event_day - 1
  GROUP BY ALL
)
SELECT merchant, event_day, transactions, CAST(revenue AS DOUBLE) AS revenue, declined / transactions AS declined_share,
       CAST(earlier_revenue AS DOUBLE) / nullif(days, 0) AS avg_revenue, earlier_declined / earlier_rows AS avg_declined_share,
       coalesce(revenue * days > 4 * earlier_revenue OR 4 * revenue * days < earlier_revenue, false) AS revenue_flag,
       coalesce(declined * earlier_rows > 2 * earlier_declined * transactions, false) AS declined_flag
FROM known"""

_DATED_CUSTOMERS = """
dated AS (
  SELECT *, TRY_CAST(left("timestamp", 10) AS DATE) AS day FROM silver_txn
  WHERE user_id IS NOT NULL AND regexp_full_match(left("timestamp", 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)"""

CUSTOMER_WEEKLY_RETENTION = f"""
WITH {_DATED_CUSTOMERS},
active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', day) AS DATE) AS week FROM dated WHERE day IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_since, any_value(cohort_customers) AS cohort_customers,
       count(*) AS active_customers, count(*) / any_value(cohort_customers) AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY ALL"""

CUSTOMER_RFM_SCORES = f"""
WITH {_DATED_CUSTOMERS},
customers AS (
  SELECT user_id, max(day) AS last_day, count(transaction_id) AS transactions,
         coalesce(sum(round(CAST(amount AS DECIMAL(28, 8)), 2)), 0) AS spend
  FROM dated WHERE day IS NOT NULL GROUP BY user_id
)
SELECT user_id, CAST((SELECT max(last_day) FROM customers) - last_day AS INT) AS recency_days, transactions, CAST(spend AS DOUBLE) AS spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INT) AS spend_score
FROM customers"""

CUSTOMER_VELOCITY_ALERTS = """
WITH timed AS (
  SELECT *, TRY_CAST("timestamp" AS TIMESTAMP) AS event_time FROM silver_txn
  WHERE user_id IS NOT NULL AND regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
),
found AS (
  SELECT transaction_id, user_id, event_time, amount, count(*) OVER w AS transactions,
         CAST(sum(CAST(amount AS DECIMAL(28, 8))) OVER w AS DOUBLE) AS window_amount,
         count(*) FILTER (status = 'declined') OVER w AS declined, count(DISTINCT merchant_country) OVER w AS countries
  FROM timed WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time RANGE BETWEEN INTERVAL 10 MINUTES PRECEDING AND CURRENT ROW)
)
SELECT * FROM found WHERE transactions >= 3"""

LINKED_CUSTOMERS = """
WITH RECURSIVE used AS (SELECT DISTINCT user_id, email FROM silver_txn WHERE user_id IS NOT NULL AND email <> ''),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM used a JOIN used b USING (email) WHERE a.user_id <> b.user_id),
reached AS (SELECT a AS user_id, b AS other FROM links UNION SELECT r.user_id, l.b FROM reached r JOIN links l ON r.other = l.a),
groups AS (SELECT user_id, min(other) AS group_id, count(*) AS group_customers FROM reached GROUP BY user_id),
shared AS (SELECT user_id, count(*) AS shared_emails FROM used JOIN (SELECT email FROM used GROUP BY email HAVING count(*) > 1) USING (email) GROUP BY user_id)
SELECT user_id, group_id, group_customers, shared_emails FROM groups JOIN shared USING (user_id)"""


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL."""
    return {
        "category_value_summary": CATEGORY_VALUE_SUMMARY,
        "value_summary_by_keys": VALUE_SUMMARY_BY_KEYS,
        "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE,
        "daily_transaction_revenue": DAILY_TRANSACTION_REVENUE,
        "merchant_summary": MERCHANT_SUMMARY,
        "decline_rate_by_country": DECLINE_RATE_BY_COUNTRY,
        "payment_device_mix": PAYMENT_DEVICE_MIX,
        "top_customers_by_category": TOP_CUSTOMERS_BY_CATEGORY,
        "preview_limit": PREVIEW_LIMIT,
        "daily_revenue": DAILY_REVENUE,
        "gold_daily_revenue": DAILY_REVENUE,
        "daily_revenue_partition_refresh": DAILY_REVENUE,
        "enrich_left_join": ENRICH_LEFT_JOIN,
        "orders_without_product": ORDERS_WITHOUT_PRODUCT,
        "product_duplicate_keys": PRODUCT_DUPLICATE_KEYS,
        "table_row_count": TABLE_ROW_COUNT,
        "bronze_file_audit": BRONZE_FILE_AUDIT,
        "bronze_load_summary": BRONZE_LOAD_SUMMARY,
        "bronze_since_mark": BRONZE_SINCE_MARK,
        "silver_key_uniqueness_check": SILVER_KEY_UNIQUENESS_CHECK,
        "late_arrival_report": LATE_ARRIVAL_REPORT,
        "reconcile_bronze_silver": RECONCILE_BRONZE_SILVER,
        "quality_range": QUALITY_RANGE,
        "quality_positive": QUALITY_POSITIVE,
        "quality_report": QUALITY_REPORT,
        "dedup_latest": DEDUP_LATEST,
        "silver_snapshot_as_of": SILVER_SNAPSHOT_AS_OF,
        "coupon_usage_summary": COUPON_USAGE_SUMMARY,
        "quality_by_day": QUALITY_BY_DAY,
        "row_hash": ROW_HASH,
        "upsert_change_summary": UPSERT_CHANGE_SUMMARY,
        "landing_corrupt_lines": LANDING_CORRUPT_LINES,
        "gold_compact_clustered": CATEGORY_VALUE_SUMMARY,
        "landing_file_lineage": LANDING_FILE_LINEAGE,
        "silver_change_history": SILVER_CHANGE_HISTORY,
        "order_lines_gate": ORDER_LINES_GATE,
        "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
        "merchant_daily_anomalies": MERCHANT_DAILY_ANOMALIES,
        "customer_weekly_retention": CUSTOMER_WEEKLY_RETENTION,
        "customer_rfm_scores": CUSTOMER_RFM_SCORES,
        "customer_velocity_alerts": CUSTOMER_VELOCITY_ALERTS,
        "linked_customers": LINKED_CUSTOMERS,
    }
