"""Every assertion must catch a fault planted in an otherwise clean warehouse."""

import copy
import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from starspark.plans.refresh import Refresher
from starspark.plans.validation import ValidationFailure, validate
from starspark.plans.warehouse import PartialWarehouse, Warehouse
from starspark.sources.extracts import read_extracts
from tests.landing import T1, T2, T3, golden_tables, write_landing


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def clean(spark):
    folder = write_landing(spark, _tmp(), golden_tables())
    wh = Warehouse(spark, _tmp())
    ex = read_extracts(spark, folder)
    Refresher(spark, wh, ex).replay()
    return wh, ex


def violations(wh, ex):
    return {r.code: r.violations for r in validate(wh, ex, 3, T3).collect()}


def damaged(spark, wh, table, change):
    """A fork of ``wh`` whose ``table`` is replaced by ``change(table)``."""
    fork = wh.fork(_tmp())
    df = change(fork.table(table))
    path = fork.write(df, f"tables/{table}/damaged")
    entry = copy.deepcopy(fork.state())
    parts = entry["tables"][table]
    for p in parts:
        parts[p] = []
    parts[next(iter(parts))] = [path]
    entry.pop("seq")
    fork.publish(entry)
    return fork


def test_clean_warehouse_passes(clean):
    wh, ex = clean
    got = violations(wh, ex)
    assert set(got) == {51001, 51010, 51011, 51012, 51013, 51014, 51020, 51021, 51022, 51023, 51024,
                        51025, 51030, 51031, 51032, 51033, 51040, 51041, 51042, 51050}
    assert all(v == 0 for v in got.values()), got
    validate(wh, ex, 3, T3, strict=True)


def test_missing_table(spark, clean):
    wh, ex = clean
    fork = wh.fork(_tmp())
    entry = copy.deepcopy(fork.state())
    entry.pop("seq")
    del entry["tables"]["dim_product"]
    fork.publish(entry)
    assert violations(fork, ex)[51001] == 1
    with pytest.raises(PartialWarehouse):
        Refresher(spark, fork, ex).refresh(3, T3, rerun=True)


def test_second_current_row(spark, clean):
    wh, ex = clean
    fork = damaged(spark, wh, "dim_customer", lambda d: d.unionByName(
        d.filter("customer_id = 1 and is_current").withColumn("customer_key", F.lit(99).cast("bigint"))))
    got = violations(fork, ex)
    assert got[51010] == 1
    with pytest.raises(ValidationFailure) as failure:
        validate(fork, ex, 3, T3, strict=True)
    assert failure.value.code == 51010


def test_repeated_fact_and_log_key(spark, clean):
    wh, ex = clean
    fork = damaged(spark, wh, "fact_sales", lambda d: d.unionByName(d.filter("order_line_id = 2")))
    assert violations(fork, ex)[51013] == 1
    fork = damaged(spark, wh, "history_log", lambda d: d.unionByName(d.filter("log_id = 100")))
    assert violations(fork, ex)[51014] == 1


def test_invalid_intervals(spark, clean):
    wh, ex = clean
    first = F.col("customer_key") == 1

    def swap(d):
        others = [c for c in d.columns if c not in ("valid_from", "valid_to")]
        return d.select(*others, F.when(first, F.col("valid_to")).otherwise(F.col("valid_from")).alias("valid_from"),
                        F.when(first, F.col("valid_from")).otherwise(F.col("valid_to")).alias("valid_to"))

    fork = damaged(spark, wh, "dim_customer", lambda d: swap(d).select(*d.columns))
    assert violations(fork, ex)[51020] == 1
    finite = F.when(F.col("product_key") == 1, F.lit(T3)).otherwise(F.col("valid_to"))
    fork = damaged(spark, wh, "dim_product", lambda d: d.withColumn("valid_to", finite.cast("timestamp_ntz")))
    assert violations(fork, ex)[51022] == 1


def test_overlap(spark, clean):
    wh, ex = clean
    longer = F.when(F.col("customer_key") == 1, F.lit(dt.datetime(2024, 2, 15))).otherwise(F.col("valid_to"))
    fork = damaged(spark, wh, "dim_customer", lambda d: d.withColumn("valid_to", longer.cast("timestamp_ntz")))
    assert violations(fork, ex)[51023] == 1


def test_orphan_fact_keys(spark, clean):
    wh, ex = clean
    for code, key in ((51030, "customer_key"), (51031, "salesperson_key"), (51032, "product_key"),
                      (51033, "date_key")):
        bad = F.when(F.col("order_line_id") == 1, F.lit(-1)).otherwise(F.col(key)).cast(
            "int" if key == "date_key" else "bigint")
        fork = damaged(spark, wh, "fact_sales", lambda d, b=bad, k=key: d.withColumn(k, b))
        assert violations(fork, ex)[code] == 1, key


def test_source_alignment(spark, clean):
    wh, _ = clean
    tables = golden_tables()
    tables["person_extracts"] = [(i, k, t, n, False if (i == 10 and k == 3) else f)
                                 for i, k, t, n, f in tables["person_extracts"]]
    tables["customer_extracts"].append((5, 3, T3, "Epsilon", 1))
    tables["stock_item_extracts"].append((102, 3, T3, "Hat"))
    ex = read_extracts(spark, write_landing(spark, _tmp(), tables))
    assessed = {r.code: r.violations for r in validate(wh, ex, 3, T3).collect()}
    assert assessed[51040] == 1 and assessed[51041] == 1 and assessed[51042] == 1


def test_rerun_drift_detects_a_missing_fact(spark, clean):
    wh, ex = clean
    fork = damaged(spark, wh, "fact_sales", lambda d: d.filter("order_line_id != 2"))
    assert violations(fork, ex)[51050] == 1


def test_null_price_fails_populate_only(spark):
    tables = golden_tables()
    tables["order_line_versions"].append((5, 1, 100, 1, None, 1))
    ex = read_extracts(spark, write_landing(spark, _tmp(), tables))
    wh = Warehouse(spark, _tmp())
    update, populate = Refresher(spark, wh, ex).refresh(1, T1) if wh.create() else (None, None)
    assert update["ok"] and not populate["ok"]
    assert wh.count("fact_sales") == 0 and wh.count("dim_customer") == 0 and wh.count("dim_date") == 0


def test_over_long_name_fails_update_and_skips_populate(spark):
    tables = golden_tables()
    tables["customer_extracts"] = [(i, k, t, ("x" * 101) if (i == 1 and k == 3) else n, c)
                                   for i, k, t, n, c in tables["customer_extracts"]]
    ex = read_extracts(spark, write_landing(spark, _tmp(), tables))
    wh = Warehouse(spark, _tmp())
    r = Refresher(spark, wh, ex)
    r.replay([1, 2])
    before = {t: wh.count(t) for t in ("dim_customer", "dim_product", "fact_sales", "history_log")}
    update, populate = r.refresh(3, T3)
    assert not update["ok"] and not populate["ok"] and populate["skipped"]
    assert {t: wh.count(t) for t in before} == before


def test_trailing_spaces_do_not_count_towards_the_limit(spark):
    tables = golden_tables()
    tables["customer_extracts"] = [(i, k, t, ("x" * 100 + "   ") if (i == 1 and k == 3) else n, c)
                                   for i, k, t, n, c in tables["customer_extracts"]]
    ex = read_extracts(spark, write_landing(spark, _tmp(), tables))
    wh = Warehouse(spark, _tmp())
    entries = Refresher(spark, wh, ex).replay()
    assert all(e["ok"] for e in entries)


def test_timestamp_before_history_is_rejected(spark, clean):
    from starspark.plans.refresh import InvalidTimestamp

    wh, ex = clean
    fork = wh.fork(_tmp())
    with pytest.raises(InvalidTimestamp):
        Refresher(spark, fork, ex).refresh(3, T2, rerun=True)


def test_log_disagreements_are_found(spark, clean):
    from starspark.plans.queries import log_disagreements

    wh, _ = clean
    fork = damaged(spark, wh, "history_log", lambda d: d.filter("not (dim_table = 1 and log_id = 1)").unionByName(
        d.filter("dim_table = 3 and log_id = 100").withColumn("log_id", F.lit(555).cast("bigint"))))
    got = {tuple(r) for r in log_disagreements(fork).collect()}
    assert got == {("customer", 1, "current_without_log"), ("product", 555, "log_without_version")}


def test_strict_mode_raises_rerun_drift_last(spark, clean):
    wh, ex = clean
    fork = damaged(spark, wh, "fact_sales", lambda d: d.filter("order_line_id != 2"))
    with pytest.raises(ValidationFailure) as failure:
        validate(fork, ex, 3, T3, strict=True)
    assert failure.value.code == 51050
