"""starspark: a star-schema warehouse built from periodic source extracts, on Spark.

The package turns full snapshots of operational tables (customers, people, stock
items, orders and order lines) into a Kimball-style star schema: three Type 2
slowly changing dimensions with hash-based change detection, a generated calendar,
an append-only sales fact table and a hash log. Every operator is a function from
DataFrames to DataFrames; only :mod:`starspark.plans.warehouse` touches storage.
"""

from starspark.specs import CUSTOMER, PRODUCT, SALESPERSON, SPECS, DimensionSpec

__all__ = ["CUSTOMER", "PRODUCT", "SALESPERSON", "SPECS", "DimensionSpec"]
