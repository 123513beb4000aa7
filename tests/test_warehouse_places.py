"""Warehouses on unusual paths, and landing folders that grow between jobs."""

import os
import tempfile
from decimal import Decimal

import pytest

from starspark.plans import loads, queries, refresh, validation
from starspark.plans.refresh import Refresher
from starspark.plans.warehouse import Warehouse
from starspark.schemas import SOURCE_SCHEMAS
from starspark.session import warehouse_location
from starspark.sources.extracts import read_extracts
from tests.landing import T3, golden_tables, write_landing


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def of_extracts(numbers):
    """The made-up shop's tables as far as they landed with the given extracts."""
    at = {name: schema.names.index("extract_no") for name, schema in SOURCE_SCHEMAS.items() if "extract_no" in schema.names}
    return {name: [r for r in rows if r[at[name]] in numbers] for name, rows in golden_tables().items()}


def land(spark, folder, tables):
    for name, schema in SOURCE_SCHEMAS.items():
        if tables.get(name) or not os.path.exists(f"{folder}/{name}.parquet"):
            spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("place", ["{}/with a space", "file://{}/uri", "relative"])
def test_counts_are_right_on_every_path(spark, place):
    root = os.path.relpath(new_folder()) if place == "relative" else place.format(new_folder())
    ex = read_extracts(spark, write_landing(spark, new_folder(), golden_tables()))
    wh = Warehouse(spark, root)
    Refresher(spark, wh, ex).replay()
    counts = loads.table_counts(wh, [wh.state()])[wh.state()["seq"]]
    assert counts == {t: wh.count(t) for t in counts} and counts["fact_sales"] == 3
    kept = wh.write(wh.table("fact_sales").where("order_line_id <> 1"), "tables/fact_sales/damaged")
    entry = {**wh.state(), "stats": {}}
    entry["tables"] = {**entry["tables"], "fact_sales": {"facts": [kept]}}
    wh.publish(entry)
    assert ("fact_sales", 2, 3) in validation.rerun_drift(wh, ex, 3, T3)


def test_a_growing_folder_continues_its_warehouse(spark):
    folder = new_folder()
    land(spark, folder, of_extracts({1, 2}))
    assert [r["extract_no"] for r in queries.warehouse_refresh(spark, folder).collect()] == [1, 2]
    first, _ = loads.replayed(spark, folder)
    before = [e["seq"] for e in first.entries()]
    land(spark, folder, of_extracts({3}))
    wh, _ = loads.replayed(spark, folder)
    assert wh.root == first.root
    assert [(e["extract_no"], e["phase"]) for e in wh.entries() if e["seq"] not in before] == [(3, "update"), (3, "populate")]
    whole, _ = loads.replayed(spark, write_landing(spark, new_folder(), golden_tables()))
    for table in ("dim_customer", "dim_salesperson", "dim_product", "fact_sales"):
        assert sorted(map(str, wh.table(table).collect())) == sorted(map(str, whole.table(table).collect()))


def test_a_changed_file_starts_a_new_warehouse(spark):
    folder = new_folder()
    os.makedirs(f"{folder}/part=1")
    for name in ("a", "part=1/b"):
        with open(f"{folder}/{name}", "w") as f:
            f.write("old")
    root, files = warehouse_location(spark, folder, "test")
    assert (root, files) == warehouse_location(spark, folder, "test")
    with open(f"{folder}/part=1/c", "w") as f:
        f.write("new")
    assert warehouse_location(spark, folder, "test")[0] == root != warehouse_location(spark, folder, "other")[0]
    with open(f"{folder}/part=1/b", "w") as f:
        f.write("changed")
    assert warehouse_location(spark, folder, "test")[0] != root


@pytest.fixture(scope="module")
def shop(spark):
    return write_landing(spark, new_folder(), {**golden_tables(), "lost_fact_lines": [(1, T3), (1, T3), (4, T3), (99, T3)]})


def test_lost_facts_are_loaded_again_with_present_values(spark, shop):
    before = loads.replayed(spark, shop)[0].state()
    found = [tuple(r) for r in queries.reconcile_fact_table(spark, shop).collect()]
    assert found == [(1, "Alpha2", "Ada Berg", "Mug", 20121231, 9, Decimal("10.00"), Decimal("90.00"))]
    assert loads.replayed(spark, shop)[0].state() == before


def test_members_as_of_each_extract(spark, shop):
    found = queries.members_as_of_each_extract(spark, shop).where("dimension = 'product'").collect()
    assert {(r["extract_no"], r["business_key"], r["member_name"]) for r in found} == {
        (1, 100, "Mug"), (1, 101, "Cap"), (2, 100, "Mug"), (2, 101, "Red cap"), (3, 100, "Mug")}


def test_member_lookup(spark, shop):
    found = queries.member_lookup(spark, shop, {"customer": 1, "product": 5}, T3).orderBy("valid_from").collect()
    assert [(r["member_name"], r["is_current"], r["valid_at_instant"]) for r in found] == [("Alpha", False, False), ("Alpha2", True, True)]


def test_restated_sales_add_up_to_all_facts(spark, shop):
    found = queries.sales_restated_by_category(spark, shop).collect()
    wh, _ = loads.replayed(spark, shop)
    assert sum(r["line_count"] for r in found) == wh.count("fact_sales")
    assert sum(r["sales"] for r in found) == wh.table("fact_sales").agg({"sales": "sum"}).first()[0]
    assert {(r["booked_category"], r["present_category"]) for r in found} <= {("Retail", "Retail"), ("Trade", "Wholesale"), ("Trade", "Trade")}


def test_loaded_lines_are_staged_and_moved_without_what_only_waiting_ones_need(spark):
    wh = Warehouse(spark, new_folder())
    Refresher(spark, wh, read_extracts(spark, write_landing(spark, new_folder(), golden_tables()))).replay([1])
    staged = spark.read.parquet(next(e for e in wh.entries() if e["phase"] == "populate")["audit"]["fact_candidates"])
    staged = staged.withColumn("loadable", staged["loadable"].cast("boolean"))
    assert not {"date_key", "sales", "customer_id", "salesperson_person_id"} & set(staged.columns)
    assert staged.where("loadable").count() == wh.count("fact_sales") > 0
    assert staged.where("loadable AND (order_id IS NOT NULL OR stock_item_id IS NOT NULL)").isEmpty()
    assert staged.where("NOT loadable AND (order_id IS NULL OR extract_no IS NULL)").isEmpty()
