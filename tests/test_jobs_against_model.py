"""Warehouse jobs (change feeds, batches, skipped lines) against the row-by-row model."""

import decimal

import pytest

from starspark.plans import queries
from tests.refresh_model import DIM_TABLE, Model


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, Model(folder).replay()


@pytest.mark.parametrize("job", ["member_change_labels", "new_member_versions", "expired_changed_versions",
                                 "reopened_versions", "expired_missing_members", "history_log_writes",
                                 "calendar_additions_per_extract"])
def test_change_feeds(spark, case, job):
    folder, model = case
    got = {tuple(r) for r in getattr(queries, job)(spark, folder).collect()}
    assert got == model.events[job]


def test_fact_load_batches(spark, case):
    folder, model = case
    got = {(r.order_line_id, r.loaded_extract_no, r.quantity, r.unit_price) for r in
           queries.fact_load_batches(spark, folder).collect()}
    assert got == {(f["order_line_id"], f["loaded_extract_no"], f["quantity"], f["unit_price"])
                   for f in model.facts.values()}


def test_skipped_order_lines(spark, case):
    folder, model = case
    got = {tuple(r) for r in queries.skipped_order_lines(spark, folder).collect()}
    assert got == model.skipped_lines()


def test_member_hashes_and_snapshot_changes(spark, case):
    from tests.refresh_model import members

    folder, model = case
    got = {(r.dimension, r.extract_no, r.business_key): r.row_hash
           for r in queries.member_row_hashes(spark, folder).collect()}
    want, by_k = {}, {}
    for k in model.times:
        by_k[k] = members(model.src, k)
        for dim in DIM_TABLE:
            for bk, (_, h) in by_k[k][dim].items():
                want[(dim, k, bk)] = h
    assert got == want
    changes = set()
    ks = list(model.times)
    for prev, k in zip(ks, ks[1:]):
        for dim in DIM_TABLE:
            a, b = by_k[prev][dim], by_k[k][dim]
            for bk in set(a) | set(b):
                if bk not in a:
                    changes.add((dim, k, bk, "added"))
                elif bk not in b:
                    changes.add((dim, k, bk, "removed"))
                elif a[bk][1] != b[bk][1]:
                    changes.add((dim, k, bk, "changed"))
    assert {tuple(r) for r in queries.source_snapshot_changes(spark, folder).collect()} == changes


def test_sales_star_uses_load_time_versions(spark, case):
    folder, model = case
    got = {r.order_line_id: (r.customer_name, r.quantity, r.sales) for r in queries.sales_star(spark, folder).collect()}
    names = {(v["bk"], v["valid_from"]): v["customer_name"] for v in model.versions["customer"]}
    want = {lid: (names[f["customer"]], f["quantity"], f["sales"].quantize(decimal.Decimal("0.01")))
            for lid, f in model.facts.items()}
    assert got == want


def test_pending_line_backlog(spark, case):
    folder, model = case
    got = {tuple(r) for r in queries.pending_line_backlog(spark, folder).collect()}
    assert got == model.events["pending_line_backlog"]


def test_sales_by_category_month(spark, case):
    from collections import defaultdict

    folder, model = case
    cats = {(v["bk"], v["valid_from"]): v["customer_category_name"] for v in model.versions["customer"]}
    want = defaultdict(lambda: [0, decimal.Decimal("0")])
    for f in model.facts.values():
        key = (f["date_key"] // 10000, f["date_key"] // 100 % 100, cats[f["customer"]])
        want[key][0] += 1
        want[key][1] += f["sales"]
    got = {(r.year, r.month, r.customer_category_name): [r.lines, r.sales]
           for r in queries.sales_by_category_month(spark, folder).collect()}
    assert got == {k: [n, s.quantize(decimal.Decimal("0.01"))] for k, (n, s) in want.items()}


def test_log_and_dimensions_agree(spark, case):
    folder, _ = case
    assert queries.log_dimension_agreement(spark, folder).count() == 0
