"""The order-line mirror and the streaming fact load, fed file by file."""

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starspark.plans.loads import latest_only
from starspark.plans.refresh import Refresher
from starspark.plans.warehouse import Warehouse
from starspark.schemas import ORDER_LINE_VERSIONS
from starspark.sources.extracts import read_extracts
from starspark.sources.members import latest_line_versions
from starspark.streaming.fact_stream import stream_facts
from tests.landing import golden_tables, write_landing
from tests.refresh_model import Model


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def expected_mirror(lines):
    latest = latest_line_versions(lines)
    return sorted(map(tuple, latest.select("order_line_id", "order_id", "stock_item_id", "quantity", "unit_price",
                                           F.col("extract_no").alias("last_extract_no")).collect()))


def arriving_files(spark, lines, order):
    """Write the line versions as one file per extract, in the given arrival order."""
    folder = _tmp() + "/lines"
    for k in order:
        lines.filter(F.col("extract_no") == k).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_streamed_facts_resolve_against_published_dimensions(spark):
    folder = write_landing(spark, _tmp(), golden_tables())
    ex = read_extracts(spark, folder)
    wh = Warehouse(spark, _tmp())
    Refresher(spark, wh, ex).replay()
    path = arriving_files(spark, spark.read.schema(ORDER_LINE_VERSIONS).parquet(
        f"{folder}/order_line_versions.parquet"), [1, 2])
    store = stream_facts(spark, wh, ex, path, _tmp(), max_files_per_trigger=1)
    facts = {r.order_line_id: r for r in store.table("fact_sales").collect()}
    # Against the final dimensions: customer 2 is back, product 101 is gone.
    assert set(facts) == {1, 2}
    assert facts[1].quantity == 2
    current = {r.customer_id: r.customer_key for r in wh.table("dim_customer").filter("is_current").collect()}
    assert facts[2].customer_key == current[2]


def final_facts(folder):
    """Facts of the latest lines under the members of the latest extract, from the row-by-row model."""
    model = Model(folder)
    model.refresh(max(model.times))
    return {(i, f["customer"][0], f["salesperson"][0], f["product"][0], f["date_key"], f["quantity"], f["unit_price"], f["sales"].quantize(Decimal("0.01")))
            for i, f in model.facts.items()}
