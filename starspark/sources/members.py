"""Member views of the extracts: what each dimension sees at an extract.

* customers are denormalised with their category's name at the same extract; a
  NULL or unmatched category id drops the customer;
* salespeople are the people flagged ``is_salesperson = true`` (false and NULL
  drop out), with a derived last name;
* products are stock items renamed to SKU and product name.

Exact repeated source rows count once. Values are kept byte for byte.
Each function returns every extract (with an ``extract_no`` column) unless
``extract_no`` is given, in which case the filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspark.functions.text import last_name
from starspark.sources.extracts import Extracts
from starspark.specs import CUSTOMER, PRODUCT, SALESPERSON, DimensionSpec


def _at(df: DataFrame, extract_no: int | None) -> DataFrame:
    return df if extract_no is None else df.filter(F.col("extract_no") == F.lit(extract_no))


def _distinct(df: DataFrame, dedupe: bool) -> DataFrame:
    return df.distinct() if dedupe else df


def customer_source(ex: Extracts, extract_no: int | None = None, dedupe: bool = True) -> DataFrame:
    """extract_no, customer_id, customer_name, customer_category_name.

    With ``dedupe=False`` exact repeats are left in (for consumers that group by
    the business key anyway, which saves a shuffle).
    """
    customers = _distinct(
        _at(ex.customers, extract_no).select(
            "extract_no", "customer_id", "customer_name", "customer_category_id"
        ),
        dedupe,
    )
    categories = _distinct(
        _at(ex.categories, extract_no).select(
            "extract_no",
            F.col("category_id").alias("customer_category_id"),
            F.col("category_name").alias("customer_category_name"),
        ),
        dedupe,
    )
    joined = customers.join(categories, ["extract_no", "customer_category_id"], "inner").select(
        "extract_no", "customer_id", "customer_name", "customer_category_name"
    )
    return joined


def salesperson_source(ex: Extracts, extract_no: int | None = None, dedupe: bool = True) -> DataFrame:
    """extract_no, salesperson_id, employee_full_name, employee_last_name."""
    people = _distinct(
        _at(ex.people, extract_no)
        .filter(F.col("is_salesperson"))
        .select("extract_no", "person_id", "full_name"),
        dedupe,
    )
    return people.select(
        "extract_no",
        F.col("person_id").alias("salesperson_id"),
        F.col("full_name").alias("employee_full_name"),
        last_name("full_name").alias("employee_last_name"),
    )


def product_source(ex: Extracts, extract_no: int | None = None, dedupe: bool = True) -> DataFrame:
    """extract_no, sku_number, product_name."""
    return _distinct(
        _at(ex.stock_items, extract_no).select(
            "extract_no",
            F.col("stock_item_id").alias("sku_number"),
            F.col("stock_item_name").alias("product_name"),
        ),
        dedupe,
    )


_SOURCES = {
    CUSTOMER.name: customer_source,
    SALESPERSON.name: salesperson_source,
    PRODUCT.name: product_source,
}


def member_source(
    ex: Extracts, spec: DimensionSpec, extract_no: int | None = None, dedupe: bool = True
) -> DataFrame:
    """The members of ``spec``'s dimension: extract_no, business key, attributes."""
    return _SOURCES[spec.name](ex, extract_no, dedupe).select(
        "extract_no", spec.business_key, *spec.attributes
    )


LINE_VALUES = ("order_id", "stock_item_id", "quantity", "unit_price")


def latest_line_versions(
    lines: DataFrame, upto: int | None = None, after: int | None = None
) -> DataFrame:
    """Per order line, its version with the greatest extract_no in ``(after, upto]``.

    One aggregation keyed by ``order_line_id``; rows with equal id and extract_no
    are identical, so taking the greatest ``(extract_no, values)`` is exact. Few lines have two
    versions, so grouping each file before the shuffle would only sort its rows.
    """
    if upto is not None:
        lines = lines.filter(F.col("extract_no") <= F.lit(upto))
    if after is not None:
        lines = lines.filter(F.col("extract_no") > F.lit(after))
    return (
        lines.repartition("order_line_id").groupBy("order_line_id")
        .agg(F.max(F.struct("extract_no", *LINE_VALUES)).alias("v"))
        .select("order_line_id", "v.*")
    )


def orders_upto(headers: DataFrame, upto: int | None = None) -> DataFrame:
    """Order headers landed by extract ``upto``, exact repeats once."""
    if upto is not None:
        headers = headers.filter(F.col("extract_no") <= F.lit(upto))
    return headers.select(
        "order_id", "customer_id", "salesperson_person_id", "order_date", "extract_no"
    ).distinct()


def order_lines_with_headers(ex: Extracts, upto: int | None = None) -> DataFrame:
    """Latest line versions at ``upto`` with their header's customer, seller and date.

    Lines whose order has no header (yet) are dropped; NULL ids stay NULL.
    """
    lines = latest_line_versions(ex.order_lines, upto=upto)
    headers = orders_upto(ex.order_headers, upto).drop("extract_no")
    return lines.join(headers, "order_id", "inner").select(
        "order_line_id",
        "order_id",
        "customer_id",
        "salesperson_person_id",
        "order_date",
        "stock_item_id",
        "quantity",
        "unit_price",
    )
