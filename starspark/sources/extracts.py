"""The landed order-entry extracts.

Member and category tables hold one full snapshot per extract (``extract_no``,
taken at ``extracted_at``); order headers and order line versions are landed
increments, so the snapshot at extract ``k`` is every header with
``extract_no <= k`` and, per line, its version with the greatest
``extract_no <= k``. A landing folder holds one Parquet dataset per table, named
``<table>.parquet``; every table is read with its declared schema.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspark.schemas import SOURCE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table, read with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Extracts:
    """The six order-entry source tables of one landing folder."""

    categories: DataFrame
    customers: DataFrame
    people: DataFrame
    stock_items: DataFrame
    order_headers: DataFrame
    order_lines: DataFrame

    @property
    def member_tables(self) -> list[DataFrame]:
        return [self.categories, self.customers, self.people, self.stock_items]


def read_extracts(spark: SparkSession, folder: str) -> Extracts:
    return Extracts(
        categories=read_table(spark, folder, "category_extracts"),
        customers=read_table(spark, folder, "customer_extracts"),
        people=read_table(spark, folder, "person_extracts"),
        stock_items=read_table(spark, folder, "stock_item_extracts"),
        order_headers=read_table(spark, folder, "order_headers"),
        order_lines=read_table(spark, folder, "order_line_versions"),
    )


def extract_catalog(ex: Extracts) -> DataFrame:
    """One row per extract: ``extract_no`` and the time it was taken.

    Derived from the snapshot tables themselves (two columns each, aggregated
    map-side), so it always matches what was landed.
    """
    stamps = None
    for t in ex.member_tables:
        part = t.select("extract_no", "extracted_at")
        stamps = part if stamps is None else stamps.unionByName(part)
    return stamps.groupBy("extract_no").agg(F.min("extracted_at").alias("extracted_at"))


def extract_times(ex: Extracts) -> list[tuple[int, dt.datetime]]:
    """The extract catalog on the driver, in extract order (one row per extract)."""
    rows = extract_catalog(ex).orderBy("extract_no").collect()
    return [(int(r.extract_no), r.extracted_at) for r in rows]
