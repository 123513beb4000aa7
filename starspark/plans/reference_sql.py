"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the landed tables as views named after them and is written
declaratively from the jobs' rules rather than from their Spark plans; the tests
run both and compare the rows. ``ORACLES`` maps job names to statements.
"""

# Length in UTF-16 code units ignoring trailing spaces: code points plus one per
# supplementary-plane character.
_U16 = ("(length(rtrim({0}, ' ')) + length(regexp_replace(rtrim({0}, ' '), "
        "'[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))")

CUSTOMERS_WITH_CATEGORY_SQL = """
SELECT DISTINCT c.extract_no, c.customer_id, c.customer_name, k.category_name AS customer_category_name
FROM customer_extracts c
JOIN category_extracts k ON k.extract_no = c.extract_no AND k.category_id = c.customer_category_id
"""

FLAGGED_SALESPEOPLE_SQL = """
SELECT DISTINCT extract_no, person_id AS salesperson_id, full_name AS employee_full_name,
       CASE WHEN strpos(full_name, ' ') > 0 THEN regexp_extract(full_name, '[^ ]*$') END AS employee_last_name
FROM person_extracts
WHERE is_salesperson
"""

STOCK_ITEMS_AS_PRODUCTS_SQL = """
SELECT DISTINCT extract_no, stock_item_id AS sku_number, stock_item_name AS product_name
FROM stock_item_extracts
"""

_LATEST_LINES = """
latest AS (
  SELECT DISTINCT order_line_id, order_id, stock_item_id, quantity, unit_price, extract_no
  FROM order_line_versions v
  WHERE extract_no = (SELECT max(w.extract_no) FROM order_line_versions w WHERE w.order_line_id = v.order_line_id)
),
headers AS (SELECT DISTINCT order_id, customer_id, salesperson_person_id, order_date FROM order_headers)
"""

LATEST_LINES_WITH_HEADERS_SQL = f"""
WITH {_LATEST_LINES}
SELECT l.order_line_id, l.order_id, h.customer_id, h.salesperson_person_id, h.order_date,
       l.stock_item_id, l.quantity, l.unit_price
FROM latest l JOIN headers h ON h.order_id = l.order_id
"""

LINE_DATE_KEYS_AND_SALES_SQL = f"""
WITH {_LATEST_LINES}
SELECT l.order_line_id,
       CAST(year(h.order_date) * 10000 + month(h.order_date) * 100 + day(h.order_date) AS INTEGER) AS date_key,
       l.quantity, l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(18, 2)) AS sales
FROM latest l JOIN headers h ON h.order_id = l.order_id
"""

LATEST_LINE_VERSIONS_SQL = f"""
WITH {_LATEST_LINES}
SELECT order_line_id, order_id, stock_item_id, quantity, unit_price, extract_no AS last_extract_no FROM latest
"""

_EXTRACT_TIMES = """
times AS (
  SELECT extract_no, min(extracted_at) AS extracted_at FROM (
    SELECT extract_no, extracted_at FROM category_extracts
    UNION ALL SELECT extract_no, extracted_at FROM customer_extracts
    UNION ALL SELECT extract_no, extracted_at FROM person_extracts
    UNION ALL SELECT extract_no, extracted_at FROM stock_item_extracts
  ) GROUP BY extract_no
)
"""

ORDERS_LANDED_LATE_SQL = f"""
WITH {_EXTRACT_TIMES},
orders AS (SELECT DISTINCT order_id, order_date, extract_no FROM order_headers),
expected AS (
  SELECT o.*, coalesce(
    (SELECT min(t.extract_no) FROM times t WHERE CAST(t.extracted_at AS DATE) > o.order_date),
    (SELECT max(extract_no) FROM times)) AS expected_extract_no
  FROM orders o
)
SELECT order_id, order_date, CAST(expected_extract_no AS INTEGER) AS expected_extract_no, extract_no,
       CAST(extract_no - expected_extract_no AS INTEGER) AS extracts_late
FROM expected WHERE extract_no > expected_extract_no
"""

REPEATED_ROWS_PER_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in ("category_extracts", "customer_extracts", "person_extracts", "stock_item_extracts",
              "order_headers", "order_line_versions", "legacy_product_versions")
)


def _null(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'null' AS \"check\", "
            f"count(*) AS rows FROM {table} WHERE {column} IS NULL")


def _unknown(table: str, column: str, target: str, target_col: str) -> str:
    return (f"SELECT '{table}', '{column}', 'unknown', count(*) FROM {table} WHERE {column} IS NOT NULL "
            f"AND {column} NOT IN (SELECT {target_col} FROM {target} WHERE {target_col} IS NOT NULL)")


def _long(table: str, column: str, limit: int) -> str:
    return f"SELECT '{table}', '{column}', 'over_length', count(*) FROM {table} WHERE {_U16.format(column)} > {limit}"


INTAKE_CHECK_COUNTS_SQL = "\nUNION ALL\n".join([
    _null("customer_extracts", "customer_category_id"), _null("order_headers", "customer_id"),
    _null("order_headers", "salesperson_person_id"), _null("order_line_versions", "stock_item_id"),
    _null("person_extracts", "is_salesperson"),
    _unknown("customer_extracts", "customer_category_id", "category_extracts", "category_id"),
    _unknown("order_headers", "customer_id", "customer_extracts", "customer_id"),
    _unknown("order_headers", "salesperson_person_id", "person_extracts", "person_id"),
    _unknown("order_line_versions", "stock_item_id", "stock_item_extracts", "stock_item_id"),
    _unknown("order_line_versions", "order_id", "order_headers", "order_id"),
    _long("customer_extracts", "customer_name", 100), _long("person_extracts", "full_name", 50),
    _long("stock_item_extracts", "stock_item_name", 255), _long("category_extracts", "category_name", 50),
])

CALENDAR_OF_ORDER_DATES_SQL = """
WITH bounds AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM order_headers),
days AS (
  SELECT CAST(d AS DATE) AS date
  FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi + INTERVAL 1 YEAR AS TIMESTAMP), INTERVAL 1 DAY) s(d)
)
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key, date,
       CAST(year(date) AS SMALLINT) AS year, CAST(month(date) AS TINYINT) AS month,
       (['januari', 'februari', 'mars', 'april', 'maj', 'juni', 'juli', 'augusti', 'september', 'oktober',
         'november', 'december'])[month(date)] AS month_name,
       CAST(isodow(date) AS TINYINT) AS weekday,
       (['måndag', 'tisdag', 'onsdag', 'torsdag', 'fredag', 'lördag', 'söndag'])[isodow(date)] AS weekday_name,
       CAST((dayofyear(date) - 1 + isodow(CAST(date_trunc('year', date) AS DATE)) - 1) // 7 + 1 AS TINYINT) AS week,
       CAST(day(date) AS TINYINT) AS day, CAST(quarter(date) AS TINYINT) AS quarter_number,
       'Q' || CAST(quarter(date) AS VARCHAR) AS quarter_name
FROM days
"""

LEGACY_REPEATED_KEYS_SQL = """
SELECT 'product_key' AS check_name, product_key AS key_value, count(*) AS rows
FROM legacy_product_versions GROUP BY product_key HAVING count(*) > 1
UNION ALL
SELECT 'current_sku', sku_number, count(*)
FROM legacy_product_versions WHERE is_current GROUP BY sku_number HAVING count(*) > 1
"""

LEGACY_BAD_INTERVALS_SQL = """
SELECT DISTINCT product_key, sku_number, valid_from, valid_to, is_current, 'starts_after_end' AS reason
FROM legacy_product_versions WHERE valid_from > valid_to
UNION ALL
SELECT DISTINCT product_key, sku_number, valid_from, valid_to, is_current, 'current_not_open'
FROM legacy_product_versions WHERE is_current AND valid_to <> TIMESTAMP '9999-12-31 00:00:00'
"""

LEGACY_OVERLAPPING_PAIRS_SQL = """
SELECT DISTINCT a.sku_number, a.product_key AS key_a, b.product_key AS key_b
FROM legacy_product_versions a
JOIN legacy_product_versions b
  ON a.sku_number = b.sku_number AND b.product_key > a.product_key
 AND a.valid_from < b.valid_to AND b.valid_from < a.valid_to
"""

LEGACY_VALID_AT_MIDYEAR_2015_SQL = """
SELECT DISTINCT product_key, sku_number, product_name, valid_from, valid_to
FROM legacy_product_versions
WHERE valid_from <= TIMESTAMP '2015-06-30 00:00:00' AND TIMESTAMP '2015-06-30 00:00:00' < valid_to
"""

ORACLES: dict[str, str] = {
    "customer_source": CUSTOMERS_WITH_CATEGORY_SQL,
    "salesperson_source": FLAGGED_SALESPEOPLE_SQL,
    "product_source": STOCK_ITEMS_AS_PRODUCTS_SQL,
    "order_lines_with_headers": LATEST_LINES_WITH_HEADERS_SQL,
    "order_line_measures": LINE_DATE_KEYS_AND_SALES_SQL,
    "late_arriving_orders": ORDERS_LANDED_LATE_SQL,
    "repeated_source_rows": REPEATED_ROWS_PER_TABLE_SQL,
    "source_intake_checks": INTAKE_CHECK_COUNTS_SQL,
    "calendar_from_orders": CALENDAR_OF_ORDER_DATES_SQL,
    "legacy_duplicate_keys": LEGACY_REPEATED_KEYS_SQL,
    "legacy_invalid_intervals": LEGACY_BAD_INTERVALS_SQL,
    "legacy_overlapping_versions": LEGACY_OVERLAPPING_PAIRS_SQL,
    "legacy_products_as_of": LEGACY_VALID_AT_MIDYEAR_2015_SQL,
}
