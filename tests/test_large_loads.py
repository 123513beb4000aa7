"""Loads of many lines: what is sent to the lines, how finely shuffles are dealt, and that neither changes the facts."""

from pyspark.sql import functions as F

from starspark.operators.facts import LINE_KEYS
from starspark.plans import refresh
from starspark.plans.refresh import Refresher
from starspark.plans.warehouse import SORTED_ROWS, Warehouse, sorting_less
from starspark.sources.extracts import read_extracts
from tests.landing import golden_tables, write_landing


def loaded(spark, folder: str, landing: str) -> Warehouse:
    wh = Warehouse(spark, folder)
    Refresher(spark, wh, read_extracts(spark, landing)).replay()
    return wh


def test_partitions_grow_with_the_rows_and_joins_can_spill(spark):
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold")
    before = [spark.conf.get(n) for n in names]
    with sorting_less(spark, 1000 * SORTED_ROWS):
        assert [spark.conf.get(n) for n in names] == ["1000", before[1]]
    with sorting_less(spark, 1):
        assert [spark.conf.get(n) for n in names] == before
    assert [spark.conf.get(n) for n in names] == before


def test_lines_are_not_shuffled_by_member_and_load_alike_with_many_members(spark, scratch, monkeypatch):
    landing = write_landing(spark, f"{scratch}/landing", golden_tables())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = loaded(spark, f"{scratch}/few", landing)
        for column, keys in refresh._current_keys(few, few.state()).items():
            lines = spark.range(9).select(F.col("id").alias(column)).join(keys, column, "left")
            assert "BroadcastHashJoin" in lines._jdf.queryExecution().executedPlan().toString()
            assert keys.columns == [column, LINE_KEYS[column][1]]
        monkeypatch.setattr(refresh, "BROADCAST_FOR_LINES", -1)
        many = loaded(spark, f"{scratch}/many", landing)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    facts = [sorted(map(tuple, wh.table("fact_sales").collect())) for wh in (few, many)]
    assert facts[0] == facts[1] and len(facts[0]) > 2
    assert few.state()["report"] == many.state()["report"]
