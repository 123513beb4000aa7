"""Sales under the member versions of the order date instead of those of the load.

A fact points at the versions that were current when it was loaded. An order that landed late, or a
line that waited for a missing member, is thereby booked under names that came after it. Here each
version is given the order dates for which it speaks, so that every fact meets exactly one version
of each of its members. The versions of a member are few, so they are joined with each other first:
a fact then meets them by the key it was loaded with, and the dates' bounds are a condition of that
join. Adaptive execution splits it where one member has many sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspark.plans.loads import replayed
from starspark.plans.warehouse import Warehouse
from starspark.specs import CUSTOMER, SPECS, DimensionSpec


def versions_by_date(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Each version with ``from_date`` and ``to_date``: it speaks for dates from the first up to, but not including, the second.

    A date belongs to the member's last version that began by its midnight, even if it has ended.
    The first version also speaks for all earlier dates, the last one for all later ones (null).
    Versions that no date belongs to are left out.
    """
    order = Window.partitionBy(spec.business_key).orderBy("valid_from", spec.surrogate_key)
    first_midnight = F.expr("date_add(CAST(valid_from AS DATE), if(valid_from = CAST(CAST(valid_from AS DATE) AS TIMESTAMP_NTZ), 0, 1))")
    dated = dim.withColumn("begins", first_midnight).select(
        "*", F.lead("begins").over(order).alias("to_date"), F.when(F.row_number().over(order) > 1, F.col("begins")).alias("from_date"))
    return dated.where("from_date IS NULL OR to_date IS NULL OR from_date < to_date").drop("begins")


def restated_sales(wh: Warehouse) -> DataFrame:
    """Every fact with the names its customer, salesperson and product had on the order date.

    ``restated`` tells whether one of these versions is another than the fact was loaded with.
    """
    facts = wh.table("fact_sales").select("order_line_id", "date_key", "sales", *[s.surrogate_key for s in SPECS])
    rows = facts.withColumn("date", F.expr("make_date(date_key div 10000, date_key div 100 % 100, date_key % 100)"))
    for spec in SPECS:
        dim = wh.table(spec.table)
        loaded = dim.select(F.col(spec.surrogate_key).alias("loaded"), F.col(spec.business_key).alias("member"),
                            *([F.col("customer_category_name").alias("loaded_category_name")] if spec is CUSTOMER else []))
        dated = versions_by_date(dim, spec).select(F.col(spec.business_key).alias("member"), F.col(spec.surrogate_key).alias(f"dated_{spec.name}"),
                                                   *spec.attributes, "from_date", "to_date")
        speaks = (F.col("loaded") == F.col(spec.surrogate_key)) & F.expr("(from_date IS NULL OR from_date <= date) AND (to_date IS NULL OR date < to_date)")
        rows = rows.join(loaded.join(dated, "member").drop("member"), speaks).drop("loaded", "from_date", "to_date")
    restated = " OR ".join(f"{s.surrogate_key} <> dated_{s.name}" for s in SPECS)
    return rows.select("order_line_id", "date", "customer_name", "customer_category_name", "employee_full_name", "product_name",
                       "loaded_category_name", "sales", F.expr(restated).alias("restated"))


def restate_sales_at_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale under the customer, salesperson and product as they were on the order date."""
    return restated_sales(replayed(spark, source_dir)[0])
