"""Readers for the landed extracts and the member views derived from them."""

from starspark.sources.extracts import Extracts, extract_catalog, extract_times, read_extracts
from starspark.sources.members import (
    customer_source,
    latest_line_versions,
    member_source,
    order_lines_with_headers,
    orders_upto,
    product_source,
    salesperson_source,
)

__all__ = [
    "Extracts",
    "customer_source",
    "extract_catalog",
    "extract_times",
    "latest_line_versions",
    "member_source",
    "order_lines_with_headers",
    "orders_upto",
    "product_source",
    "read_extracts",
    "salesperson_source",
]
