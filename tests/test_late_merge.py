"""A late extract must leave the warehouse as a refresh in order does, surrogate keys aside."""

import pytest

from starspark.plans import late_merge, loads
from starspark.specs import SPECS
from tests.refresh_model import DIM_TABLE, OPEN, Model


@pytest.fixture(scope="module", params=[("sf0.001", 4), ("odd", 2), ("odd", 1)])
def case(request, data_dir):
    name, late = request.param
    folder = f"{data_dir}/{name}"
    before = Model(folder)
    before.src = {t: [r for r in rows if r["extract_no"] != late] for t, rows in before.src.items()}
    before.times = {k: t for k, t in before.times.items() if k != late}
    return folder, late, before.replay(), Model(folder).replay()


def versions(model):
    found = set()
    for spec in SPECS:
        name = next(a for a in spec.attributes if a in spec.hashed)
        found |= {(spec.name, v["bk"], v[name], v.get("customer_category_name"), v["valid_from"], v["valid_to"]) for v in model.versions[spec.name]}
    return found


def test_versions_are_those_of_a_refresh_in_order(spark, case):
    folder, late, before, in_order = case
    found = late_merge.late_extract_merge(spark, folder, late).collect()
    assert len(found) == sum(map(len, in_order.versions.values()))
    known = versions(before)
    assert {tuple(r) for r in found} == {(*v, v[-1] == OPEN, v not in known) for v in versions(in_order)}


def test_log_facts_and_keys(spark, case):
    folder, late, before, in_order = case
    wh = late_merge.merged_late(spark, folder, late)
    log = wh.table("history_log").collect()
    assert {(r.dim_table, r.log_id, r.row_hash, r.time_log) for r in log} == {(DIM_TABLE[d], i, *e) for d, own in in_order.log.items() for i, e in own.items()}
    assert len({r.history_log_id for r in log}) == len(log)
    merge = next(e for e in wh.entries() if e["phase"] == "merge")
    old_state = loads.previous_state(wh, merge)
    member, facts, old_facts = {}, wh.table("fact_sales").collect(), {r.order_line_id: r for r in wh.table("fact_sales", old_state).collect()}
    for spec in SPECS:
        sk, bk = spec.surrogate_key, spec.business_key
        new, old = wh.table(spec.table).collect(), wh.table(spec.table, old_state).collect()
        assert len({r[sk] for r in new}) == len(new)
        same = {(r[bk], r.valid_from, r.valid_to): r[sk] for r in old}
        assert all(r[sk] == same.get((r[bk], r.valid_from, r.valid_to), r[sk]) for r in new)
        member[sk], member["old", sk] = {r[sk]: r[bk] for r in new}, {r[sk]: r[bk] for r in old}
        assert all(member[sk][f[sk]] == member["old", sk][old_facts[f.order_line_id][sk]] for f in facts if f.order_line_id in old_facts)
    assert old_facts.keys() == before.facts.keys()
    assert len(facts) == len({f.order_line_id for f in facts}) == len({f.fact_sales_key for f in facts})
    # Lines that wait for a member that has left meanwhile may load only in order, or only when late.
    current = {d: in_order.current(d) for d in DIM_TABLE}
    headers = {r["order_id"]: r for r in in_order.src["order_headers"]}
    loadable = {r["order_line_id"] for r in in_order.src["order_line_versions"] if (h := headers.get(r["order_id"])) and h["customer_id"] in current["customer"]
                and h["salesperson_person_id"] in current["salesperson"]}
    late_lines = {r["order_line_id"] for r in in_order.src["order_line_versions"] if r["extract_no"] == late}
    loaded = {f.order_line_id for f in facts}
    products = {r["order_line_id"]: r["stock_item_id"] for r in sorted(in_order.src["order_line_versions"], key=lambda r: r["extract_no"])}
    assert {i for i in late_lines & loadable if products[i] in current["product"]} <= loaded
    assert {r.date for r in wh.table("dim_date").collect()} == set(in_order.dates)


def test_merging_again_changes_nothing_and_other_extracts_are_refused(spark, case):
    folder, late, _, _ = case
    wh = late_merge.merged_late(spark, folder, late)
    ex = loads.read_extracts(spark, folder)
    seq = wh.state()["seq"]
    assert late_merge.merge_late_extract(wh, ex, late)["seq"] == seq
    late_merge.Refresher(spark, wh, ex).replay()
    assert wh.state()["seq"] == seq
    with pytest.raises(ValueError):
        late_merge.merge_late_extract(wh, ex, 3)
