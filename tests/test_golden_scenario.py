"""Three refreshes of a small made-up shop, checked row by row."""

import datetime as dt
from decimal import Decimal

import pytest

from starspark.plans.loads import refresh_summary
from starspark.plans.refresh import Refresher
from starspark.plans.warehouse import Warehouse
from starspark.sources.extracts import read_extracts
from tests.landing import T1, T2, T3, golden_tables, write_landing

OPEN = dt.datetime(9999, 12, 31)


@pytest.fixture(scope="module")
def golden(spark):
    import tempfile

    folder = write_landing(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), golden_tables())
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ex = read_extracts(spark, folder)
    Refresher(spark, wh, ex).replay()
    return wh, ex, folder


def rows(wh, table, cols, order):
    return [tuple(r) for r in wh.table(table).select(*cols).orderBy(*order).collect()]


def test_customers(golden):
    wh, _, _ = golden
    got = rows(wh, "dim_customer", ["customer_key", "customer_id", "customer_name", "customer_category_name",
                                    "valid_from", "valid_to", "is_current"], ["customer_key"])
    assert got == [
        (1, 1, "Alpha", "Retail", T1, T2, False),
        (2, 2, "Beta", "Retail", T1, T2, False),
        (3, 3, "Gamma", "Trade", T1, T3, False),
        (4, 1, "Alpha2", "Retail", T2, OPEN, True),
        (5, 4, "Delta", "Trade", T2, T3, False),
        (6, 2, "Beta", "Retail", T3, OPEN, True),
        (7, 3, "Gamma", "Wholesale", T3, OPEN, True),
        (8, 4, "Delta", "Wholesale", T3, OPEN, True),
    ]


def test_salespeople(golden):
    wh, _, _ = golden
    got = rows(wh, "dim_salesperson", ["salesperson_key", "salesperson_id", "employee_last_name",
                                       "employee_full_name", "valid_from", "valid_to"], ["salesperson_key"])
    assert got == [(1, 10, "Berg", "Ada Berg", T1, OPEN), (2, 11, None, "Cher", T1, T2),
                   (3, 12, "Ek", "Bo von Ek", T2, OPEN), (4, 11, None, "Cher", T3, OPEN)]


def test_products(golden):
    wh, _, _ = golden
    got = rows(wh, "dim_product", ["product_key", "sku_number", "product_name", "valid_from", "valid_to"],
               ["product_key"])
    assert got == [(1, 100, "Mug", T1, OPEN), (2, 101, "Cap", T1, T2), (3, 101, "Red cap", T2, T3)]


def test_facts(golden):
    wh, _, _ = golden
    got = rows(wh, "fact_sales", ["fact_sales_key", "customer_key", "salesperson_key", "product_key", "date_key",
                                  "order_line_id", "quantity", "unit_price", "sales"], ["fact_sales_key"])
    assert got == [
        (1, 1, 1, 1, 20121231, 1, 2, Decimal("10.00"), Decimal("20.00")),
        (2, 4, 1, 3, 20121230, 4, 3, Decimal("7.25"), Decimal("21.75")),
        (3, 6, 3, 1, 20130101, 2, 1, Decimal("5.50"), Decimal("5.50")),
    ]


def test_calendar_and_log(golden):
    wh, _, _ = golden
    entries = [e for e in wh.entries() if e["phase"] == "populate"]
    assert [wh.count("dim_date", e) for e in entries] == [367, 368, 368]
    log = {(r.dim_table, r.log_id): r.time_log for r in wh.table("history_log").collect()}
    assert len(log) == 9
    assert log[(1, 2)] == T1 and log[(2, 11)] == T1
    assert log[(1, 1)] == T2 and log[(3, 101)] == T2 and log[(1, 3)] == T3


def test_summary(spark, golden):
    wh, _, _ = golden
    got = [tuple(r) for r in refresh_summary(spark, wh).orderBy("extract_no").collect()]
    assert got == [(1, True, True, 7, 0, 1, 367), (2, True, True, 4, 4, 1, 1), (3, True, True, 4, 3, 1, 0)]


def test_rerun_is_idempotent(spark, golden):
    from starspark.plans.validation import rerun_drift

    wh, ex, _ = golden
    before = [e["seq"] for e in wh.entries()]
    drift = rerun_drift(wh, ex, 3, T3)
    assert all(b == a for _, b, a in drift)
    assert [e["seq"] for e in Warehouse(spark, wh.root).entries()] == before


def test_restart_resumes(spark, golden):
    """A replay stopped after an update phase resumes and reaches the same tables."""
    import tempfile

    wh_full, _, folder = golden
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ex = read_extracts(spark, folder)
    r = Refresher(spark, wh, ex)
    r.replay([1])
    r.update_phase(2, T2)
    Refresher(spark, Warehouse(spark, wh.root), ex).replay()
    for t in ("dim_customer", "dim_salesperson", "dim_product", "fact_sales", "history_log", "dim_date"):
        a = sorted(map(tuple, Warehouse(spark, wh.root).table(t).collect()))
        b = sorted(map(tuple, wh_full.table(t).collect()))
        assert a == b, t


def test_a_phase_published_by_another_writer_is_adopted(spark, golden):
    """Two processes refreshing one warehouse: the second adopts the first one's entries."""
    import tempfile

    _, ex, folder = golden
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = Warehouse(spark, root), Warehouse(spark, root)
    Refresher(spark, first, ex).replay([1])
    second.entries()
    Refresher(spark, first, ex).refresh(2, T2)
    # ``second`` still holds the log as it was before extract 2 was refreshed.
    update, populate = Refresher(spark, second, ex).refresh(2, T2)
    assert (update["seq"], populate["seq"]) == tuple(e["seq"] for e in first.entries()[-2:])


def test_validation_writes_nothing_into_the_warehouse(spark, golden):
    import os

    from starspark.plans.validation import validate

    wh, ex, _ = golden
    local = wh.root.replace("file:", "")

    def files():
        return sorted(os.path.join(d, f) for d, _, fs in os.walk(local) for f in fs)

    before = files()
    validate(wh, ex, 3, T3).collect()
    assert files() == before


def test_a_lost_publish_race_adopts_the_winner(spark, golden):
    """The second writer computes the same phase from a stale log; its publish collides."""
    import tempfile

    _, ex, _ = golden
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = Warehouse(spark, root), Warehouse(spark, root)
    Refresher(spark, first, ex).replay([1])
    second.entries()
    winner, _ = Refresher(spark, first, ex).refresh(2, T2)
    loser = Refresher(spark, second, ex)
    adopted = loser._adopting(2, "update", lambda: loser.update_phase(2, T2), check_first=False)
    assert adopted["seq"] == winner["seq"]
    assert len(Warehouse(spark, root).entries()) == len(first.entries(refresh=True))
