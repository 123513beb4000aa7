"""The full history of order lines, whose later edits the fact table ignores.

A line is delivered again with each edit, and sometimes without one. Successive equal deliveries
are one state, valid from the first of them until the line next changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspark.operators.scd2 import open_end
from starspark.session import shared_folder
from starspark.sources.extracts import read_extracts
from starspark.sources.members import LINE_VALUES


def line_states(versions: DataFrame, times: DataFrame) -> DataFrame:
    """One row per state of each order line, with what it is worth and how that changed.

    ``versions`` has delivered line versions and ``times`` the ``extracted_at`` of each
    ``extract_no``. Repeated deliveries collapse before the shuffle, so a line has at most one row
    per extract. A null value equals a null value.
    """
    line = Window.partitionBy("order_line_id").orderBy("extract_no")
    delivered = versions.groupBy("order_line_id", "extract_no").agg(F.max(F.struct(*LINE_VALUES)).alias("state"))
    began = (delivered.withColumn("before", F.lag("state").over(line)).where("before IS NULL OR NOT (state <=> before)")
             .select("order_line_id", "extract_no", "state.*")
             .withColumn("sales", F.expr("CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(18,2))")))
    timed = began.join(times.select("extract_no", F.col("extracted_at").alias("valid_from")), "extract_no")
    following = F.lead("valid_from").over(line)
    return timed.select(
        "order_line_id", "valid_from", F.coalesce(following, open_end()).alias("valid_to"), following.isNull().alias("is_current"), *LINE_VALUES, "sales",
        (F.col("sales") - F.coalesce(F.lag("sales").over(line), F.lit(0))).cast("decimal(18,2)").alias("sales_change"))


def order_line_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the history of all landed order lines as a table in the shared folder, and reads it."""
    ex = read_extracts(spark, source_dir)
    times = ex.categories.groupBy("extract_no").agg(F.min("extracted_at").alias("extracted_at"))
    path = f"{shared_folder(spark)}/starspark/line-history/{uuid.uuid4().hex}"
    line_states(ex.order_lines, times).write.parquet(path)
    return spark.read.parquet(path)
