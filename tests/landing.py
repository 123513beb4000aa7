"""Builds small landing folders from rows written in the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starspark.schemas import SOURCE_SCHEMAS


def write_landing(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def golden_tables() -> dict[str, list[tuple]]:
    """Three extracts of a made-up shop (customers, people, items, orders)."""
    d = dt.date
    cats = {1: [(1, "Retail"), (2, "Trade")], 2: [(1, "Retail"), (2, "Trade")], 3: [(1, "Retail"), (2, "Wholesale")]}
    customers = {1: [(1, "Alpha", 1), (2, "Beta", 1), (3, "Gamma", 2)],
                 2: [(1, "Alpha2", 1), (3, "Gamma", 2), (4, "Delta", 2)],
                 3: [(1, "Alpha2", 1), (2, "Beta", 1), (3, "Gamma", 2), (4, "Delta", 2)]}
    people = {1: [(10, "Ada Berg", True), (11, "Cher", True), (12, "Bo von Ek", False)],
              2: [(10, "Ada Berg", True), (11, "Cher", False), (12, "Bo von Ek", True)],
              3: [(10, "Ada Berg", True), (11, "Cher", True), (12, "Bo von Ek", True)]}
    items = {1: [(100, "Mug"), (101, "Cap")], 2: [(100, "Mug"), (101, "Red cap")], 3: [(100, "Mug")]}
    times = {1: T1, 2: T2, 3: T3}
    return {
        "category_extracts": [(i, k, times[k], n) for k, rows in cats.items() for i, n in rows],
        "customer_extracts": [(i, k, times[k], n, c) for k, rows in customers.items() for i, n, c in rows],
        "person_extracts": [(i, k, times[k], n, f) for k, rows in people.items() for i, n, f in rows],
        "stock_item_extracts": [(i, k, times[k], n) for k, rows in items.items() for i, n in rows],
        "order_headers": [(1, 1, 10, d(2012, 12, 31), 1), (2, 2, 12, d(2013, 1, 1), 1), (3, 1, 10, d(2012, 12, 30), 2)],
        "order_line_versions": [
            (1, 1, 100, 2, Decimal("10.00"), 1), (2, 2, 100, 1, Decimal("5.50"), 1), (3, 2, 101, 4, Decimal("2.25"), 1),
            (1, 1, 100, 9, Decimal("10.00"), 2), (4, 3, 101, 3, Decimal("7.25"), 2)],
    }
