"""Column names and types of the transaction record and the layer tables."""

from __future__ import annotations

# The transaction record written by the producer: field name and Spark SQL type, in producer order.
TRANSACTION_FIELDS: list[tuple[str, str]] = [
    ("transaction_id", "string"),
    ("user_id", "bigint"),
    ("user_name", "string"),
    ("email", "string"),
    ("amount", "double"),
    ("currency", "string"),
    ("merchant", "string"),
    ("merchant_city", "string"),
    ("merchant_country", "string"),
    ("category", "string"),
    ("payment_method", "string"),
    ("card_last4", "string"),
    ("status", "string"),
    ("timestamp", "string"),
    ("ip_address", "string"),
    ("device", "string"),
]

# Declared landing schema: the transaction record plus the later ``coupon`` field.
LANDING_FIELDS: list[tuple[str, str]] = TRANSACTION_FIELDS + [("coupon", "string")]
LANDING_FIELD_NAMES: list[str] = [n for n, _ in LANDING_FIELDS]

INGESTED_AT = "_bronze_ingested_at"
SOURCE_FILE = "_bronze_source_file"
SOURCE_SYSTEM = "_bronze_source_system"
BATCH_ID = "_bronze_batch_id"
CORRUPT = "_corrupt_record"
RESCUED = "_rescued_data"
PROCESSED_AT = "_silver_processed_at"
ROW_HASH = "_silver_hash"

BRONZE_LINEAGE: list[tuple[str, str]] = [
    (INGESTED_AT, "timestamp"),
    (SOURCE_FILE, "string"),
    (SOURCE_SYSTEM, "string"),
    (BATCH_ID, "string"),
]
BRONZE_ERRORS: list[tuple[str, str]] = [(CORRUPT, "string"), (RESCUED, "string")]
BRONZE_FIELDS: list[tuple[str, str]] = LANDING_FIELDS + BRONZE_LINEAGE + BRONZE_ERRORS

# The columns that loading adds; any other name in landing data is a field of that data.
BRONZE_OWN_COLUMNS: frozenset[str] = frozenset(n for n, _ in BRONZE_LINEAGE + BRONZE_ERRORS)

# Silver casts: the columns the silver job types before merging.
SILVER_CASTS: dict[str, str] = {
    "transaction_id": "string",
    "amount": "double",
    "user_id": "bigint",
}

DEFAULT_SOURCE_SYSTEM = "transactions"


def is_metadata(name: str) -> bool:
    """Metadata columns start with an underscore and never count as business data."""
    return name.startswith("_")


def business_columns(columns: list[str]) -> list[str]:
    return [c for c in columns if not is_metadata(c)]


def ddl(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in fields)
