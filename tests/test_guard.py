"""Extracts that lost too many ids are held back; the others refresh as the model does."""

import pytest

from starspark.plans import guard, loads
from starspark.plans.refresh import Refresher
from starspark.plans.warehouse import Warehouse
from starspark.sources.extracts import read_extracts
from tests.landing import golden_tables, write_landing
from tests.refresh_model import Model

TABLES = {"category_extracts": "category_id", "customer_extracts": "customer_id", "person_extracts": "person_id", "stock_item_extracts": "stock_item_id"}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_report_equals_the_model(spark, data_dir, name):
    model, expected, earlier = Model(f"{data_dir}/{name}"), [], None
    for k in model.times:
        ids = [{r[key] for r in model.src[t] if r["extract_no"] == k} for t, key in TABLES.items()]
        lost = [len(before - now) for before, now in zip(earlier or ids, ids, strict=True)]
        held = any(100 * n > 5 * len(before) for n, before in zip(lost, earlier or ids, strict=True))
        done = (False, False, 0, 0, 0)
        if not held:
            earlier = ids
            model.refresh(k)
            done = tuple(model.report[-1][c] for c in ("update_ok", "populate_ok", "versions_opened", "versions_closed", "facts_loaded"))
        expected.append((k, held, *lost, *done))
    found = guard.guarded_refresh_report(spark, f"{data_dir}/{name}").orderBy("extract_no").collect()
    assert [tuple(r) for r in found] == expected


def test_a_held_back_extract_changes_no_table_and_its_lines_load_later(spark, scratch):
    tables = golden_tables()
    # The made-up shop's second extract is cut off after its first customer.
    tables["customer_extracts"] = [r for r in tables["customer_extracts"] if r[1] != 2 or r[0] == 1]
    ex = read_extracts(spark, write_landing(spark, f"{scratch}/landing", tables))
    wh = Warehouse(spark, f"{scratch}/warehouse")
    refresher = Refresher(spark, wh, ex)
    checks = guard.guarded_refresh(wh, refresher, greatest_loss=50)
    assert [(e["extract_no"], e["held_back"], e["report"]["customers"]) for e in checks] == [(1, False, 0), (2, True, 2), (3, False, 0)]
    held = next(e for e in wh.entries() if e.get("held_back"))
    assert held["tables"] == loads.previous_state(wh, held)["tables"]
    assert [e["extract_no"] for e in loads.phase_entries(wh)] == [1, 1, 3, 3]
    assert {r.order_line_id for r in wh.table("fact_sales").collect()} == {1, 2}
    seq = wh.state()["seq"]
    guard.guarded_refresh(wh, refresher, greatest_loss=50)
    assert wh.state()["seq"] == seq
