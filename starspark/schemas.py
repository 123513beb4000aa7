"""Declared schemas of the landed extracts and of the warehouse tables.

Sources are always read with these schemas (never inferred), and every warehouse
table is written and read with its own. ``COLUMN_RULES`` holds the storage rules a
refresh phase enforces before it publishes anything: which columns may not be NULL
and the longest string each column accepts.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


# --- landed extracts -------------------------------------------------------------

CATEGORY_EXTRACTS = _schema(
    ("category_id", LongType(), True),
    ("extract_no", IntegerType(), True),
    ("extracted_at", TimestampNTZType(), True),
    ("category_name", StringType(), True),
)
CUSTOMER_EXTRACTS = _schema(
    ("customer_id", LongType(), True),
    ("extract_no", IntegerType(), True),
    ("extracted_at", TimestampNTZType(), True),
    ("customer_name", StringType(), True),
    ("customer_category_id", LongType(), True),
)
PERSON_EXTRACTS = _schema(
    ("person_id", LongType(), True),
    ("extract_no", IntegerType(), True),
    ("extracted_at", TimestampNTZType(), True),
    ("full_name", StringType(), True),
    ("is_salesperson", BooleanType(), True),
)
STOCK_ITEM_EXTRACTS = _schema(
    ("stock_item_id", LongType(), True),
    ("extract_no", IntegerType(), True),
    ("extracted_at", TimestampNTZType(), True),
    ("stock_item_name", StringType(), True),
)
ORDER_HEADERS = _schema(
    ("order_id", LongType(), True),
    ("customer_id", LongType(), True),
    ("salesperson_person_id", LongType(), True),
    ("order_date", DateType(), True),
    ("extract_no", IntegerType(), True),
)
ORDER_LINE_VERSIONS = _schema(
    ("order_line_id", LongType(), True),
    ("order_id", LongType(), True),
    ("stock_item_id", LongType(), True),
    ("quantity", IntegerType(), True),
    ("unit_price", MONEY, True),
    ("extract_no", IntegerType(), True),
)
LEGACY_PRODUCT_VERSIONS = _schema(
    ("product_key", LongType(), True),
    ("sku_number", LongType(), True),
    ("product_name", StringType(), True),
    ("valid_from", TimestampNTZType(), True),
    ("valid_to", TimestampNTZType(), True),
    ("is_current", BooleanType(), True),
)

LOST_FACT_LINES = _schema(
    ("order_line_id", LongType(), False),
    ("found_at", TimestampNTZType(), False),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "category_extracts": CATEGORY_EXTRACTS,
    "customer_extracts": CUSTOMER_EXTRACTS,
    "person_extracts": PERSON_EXTRACTS,
    "stock_item_extracts": STOCK_ITEM_EXTRACTS,
    "order_headers": ORDER_HEADERS,
    "order_line_versions": ORDER_LINE_VERSIONS,
    "legacy_product_versions": LEGACY_PRODUCT_VERSIONS,
    "lost_fact_lines": LOST_FACT_LINES,
}

# --- warehouse tables --------------------------------------------------------------

_SCD2 = (
    ("valid_from", TimestampNTZType(), False),
    ("valid_to", TimestampNTZType(), False),
    ("is_current", BooleanType(), False),
)

DIM_CUSTOMER = _schema(
    ("customer_key", LongType(), False),
    ("customer_id", LongType(), False),
    ("customer_name", StringType(), False),
    ("customer_category_name", StringType(), True),
    *_SCD2,
)
DIM_SALESPERSON = _schema(
    ("salesperson_key", LongType(), False),
    ("salesperson_id", LongType(), False),
    ("employee_last_name", StringType(), True),
    ("employee_full_name", StringType(), False),
    *_SCD2,
)
DIM_PRODUCT = _schema(
    ("product_key", LongType(), False),
    ("sku_number", LongType(), False),
    ("product_name", StringType(), False),
    *_SCD2,
)
DIM_DATE = _schema(
    ("date_key", IntegerType(), False),
    ("date", DateType(), False),
    ("year", ShortType(), False),
    ("month", ByteType(), False),
    ("month_name", StringType(), False),
    ("weekday", ByteType(), False),
    ("weekday_name", StringType(), False),
    ("week", ByteType(), False),
    ("day", ByteType(), False),
    ("quarter_number", ByteType(), False),
    ("quarter_name", StringType(), False),
)
FACT_SALES = _schema(
    ("fact_sales_key", LongType(), False),
    ("customer_key", LongType(), False),
    ("salesperson_key", LongType(), False),
    ("product_key", LongType(), False),
    ("date_key", IntegerType(), False),
    ("order_line_id", LongType(), False),
    ("quantity", IntegerType(), False),
    ("unit_price", MONEY, False),
    ("sales", MONEY, False),
)
HISTORY_LOG = _schema(
    ("history_log_id", LongType(), False),
    ("dim_table", ByteType(), False),
    ("log_id", LongType(), False),
    ("row_hash", StringType(), False),
    ("time_log", TimestampNTZType(), False),
)

# Lines of the current snapshot that could not be loaded yet; kept with the
# warehouse so that each refresh only reads the newly landed line versions.
PENDING_LINES = _schema(
    ("order_line_id", LongType(), False),
    ("extract_no", IntegerType(), False),
    ("order_id", LongType(), True),
    ("stock_item_id", LongType(), True),
    ("quantity", IntegerType(), True),
    ("unit_price", MONEY, True),
)

# Line versions whose header has arrived in a stream, with the member versions they resolve to.
MATCHED_LINES = _schema(
    *((f.name, f.dataType, f.nullable) for f in PENDING_LINES.fields),
    ("order_date", DateType(), False),
    ("customer_key", LongType(), True),
    ("salesperson_key", LongType(), True),
    ("product_key", LongType(), True),
)

# Versions of an imported product history that were left out, with every reason found.
QUARANTINED_PRODUCTS = _schema(
    ("product_key", LongType(), True),
    ("sku_number", LongType(), True),
    ("product_name", StringType(), True),
    ("valid_from", TimestampNTZType(), True),
    ("valid_to", TimestampNTZType(), True),
    ("is_current", BooleanType(), True),
    ("reason", StringType(), False),
)

# Current order lines kept by the line mirror: one row per order_line_id.
ORDER_LINE_MIRROR = _schema(
    ("order_line_id", LongType(), False),
    ("order_id", LongType(), True),
    ("stock_item_id", LongType(), True),
    ("quantity", IntegerType(), True),
    ("unit_price", MONEY, True),
    ("last_extract_no", IntegerType(), False),
)

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_customer": DIM_CUSTOMER,
    "dim_salesperson": DIM_SALESPERSON,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
    "history_log": HISTORY_LOG,
}
WAREHOUSE_TABLES: tuple[str, ...] = tuple(WAREHOUSE_SCHEMAS)

# Longest string each warehouse column accepts, in UTF-16 code units with
# trailing spaces ignored.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "dim_customer": {"customer_name": 100, "customer_category_name": 50},
    "dim_salesperson": {"employee_last_name": 50, "employee_full_name": 50},
    "dim_product": {"product_name": 255},
    "dim_date": {"month_name": 10, "weekday_name": 10, "quarter_name": 2},
    "fact_sales": {},
    "history_log": {"row_hash": 64},
}


def not_null_columns(table: str) -> list[str]:
    """Columns of a warehouse table that may not hold NULL."""
    return [f.name for f in WAREHOUSE_SCHEMAS[table].fields if not f.nullable]
