"""All columns of jobs over members, keys and counts, against the row-by-row model."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from starspark.operators.keys import DuplicateCurrentMember, current_key_map
from starspark.plans import loads, queries
from starspark.specs import CUSTOMER, SPECS
from tests.refresh_model import OPEN, Model, members

CENT = Decimal("0.01")
NAMES = {"customer": ("customer_name", "customer_category_name"), "salesperson": ("employee_full_name", "employee_last_name"), "product": ("product_name",)}
JOBS = {"customer": ("current_customers", "customer_version_timeline", "customers_as_of"),
        "salesperson": ("current_salespeople", "salesperson_version_timeline", "salespeople_as_of"),
        "product": ("current_products", "product_version_timeline", "products_as_of")}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    latest = Model(folder)
    latest.refresh(max(latest.times))
    return folder, Model(folder).replay(), latest


def rows(frame):
    found = [tuple(r) for r in frame.collect()]
    assert len(found) == len(set(found))
    return set(found)


def histories(model, dim):
    """Each member's versions in time order."""
    found = defaultdict(list)
    for v in sorted(model.versions[dim], key=lambda v: v["valid_from"]):
        found[v["bk"]].append(v)
    return found


@pytest.mark.parametrize("dim", NAMES)
def test_current_members_timelines_and_members_at_an_instant(spark, case, dim):
    folder, model, _ = case
    current, timeline, as_of = (getattr(queries, job) for job in JOBS[dim])
    own = histories(model, dim)
    names = lambda v: tuple(v[c] for c in NAMES[dim])
    assert rows(current(spark, folder)) == {(bk, *names(v)) for bk, vs in own.items() for v in vs if v["valid_to"] == OPEN}
    assert rows(timeline(spark, folder)) == {(bk, n, *names(v), v["valid_from"], v["valid_to"], v["valid_to"] == OPEN)
                                             for bk, vs in own.items() for n, v in enumerate(vs, 1)}
    for at in (dt.datetime(2016, 3, 15), model.times[2], model.times[2] - dt.timedelta(seconds=1)):
        assert rows(as_of(spark, folder, at)) == {(bk, *names(v), v["valid_from"], v["valid_to"])
                                                  for bk, vs in own.items() for v in vs if v["valid_from"] <= at < v["valid_to"]}


def test_gaps_of_restored_members(spark, case):
    folder, model, _ = case
    expected = {(dim, bk, a["valid_to"], b["valid_from"]) for dim in NAMES for bk, vs in histories(model, dim).items()
                for a, b in zip(vs, vs[1:]) if a["valid_to"] < b["valid_from"]}
    assert rows(queries.restored_member_gaps(spark, folder)) == expected != set()


def test_key_maps_and_resolved_lines(spark, case):
    folder, model, _ = case
    wh, _ = loads.replayed(spark, folder)
    keys = {(s.name, r[s.business_key]): r[s.surrogate_key] for s in SPECS for r in wh.table(s.table).collect() if r.valid_to == OPEN}
    assert rows(queries.current_key_maps(spark, folder)) == {(*member, key) for member, key in keys.items()}
    assert keys.keys() == {(dim, bk) for dim in NAMES for bk in model.current(dim)}
    headers = {r["order_id"]: r for r in model.src["order_headers"]}
    latest = {r["order_line_id"]: r for r in sorted(model.src["order_line_versions"], key=lambda r: r["extract_no"])}
    expected = set()
    for line, r in latest.items():
        if h := headers.get(r["order_id"]):
            found = keys.get(("customer", h["customer_id"])), keys.get(("salesperson", h["salesperson_person_id"])), keys.get(("product", r["stock_item_id"]))
            if None not in found:
                expected.add((line, *found))
    assert rows(queries.resolved_order_lines(spark, folder)) == expected


def test_a_duplicate_current_member_makes_the_key_map_fail(spark):
    row = (1, 5, "Alpha", None, dt.datetime(2016, 1, 1), OPEN, True)
    dim = spark.createDataFrame([row, (2, *row[1:])], CUSTOMER.schema)
    with pytest.raises(DuplicateCurrentMember):
        current_key_map(dim, CUSTOMER)


def test_edits_that_facts_ignore(spark, case):
    folder, model, _ = case
    latest = {r["order_line_id"]: r for r in sorted(model.src["order_line_versions"], key=lambda r: r["extract_no"])}
    expected = {(i, f["quantity"], f["unit_price"], latest[i]["quantity"], latest[i]["unit_price"]) for i, f in model.facts.items()
                if (f["quantity"], f["unit_price"]) != (latest[i]["quantity"], latest[i]["unit_price"])}
    assert rows(queries.ignored_line_edits(spark, folder)) == expected != set()


def test_star_of_current_versions_and_of_a_first_load(spark, case):
    folder, model, latest = case
    for job, source, only_current in ((queries.sales_star_current_only, model, True), (queries.first_load_sales_star, latest, False)):
        version = {(dim, v["bk"], v["valid_from"]): v for dim in NAMES for v in source.versions[dim]}
        expected = set()
        for line, f in source.facts.items():
            of = {dim: version[dim, *f[dim]] for dim in NAMES}
            if not only_current or all(v["valid_to"] == OPEN for v in of.values()):
                expected.add((line, dt.datetime.strptime(str(f["date_key"]), "%Y%m%d").date(), of["customer"]["customer_name"], of["salesperson"]["employee_full_name"],
                              of["product"]["product_name"], f["quantity"], f["unit_price"], f["sales"].quantize(CENT)))
        assert rows(job(spark, folder)) == expected


def test_counts_after_a_first_load(spark, case):
    folder, _, latest = case
    expected = {(f"dim_{dim}", len(latest.versions[dim])) for dim in NAMES} | {
        ("dim_date", len(latest.dates)), ("fact_sales", len(latest.facts)), ("history_log", sum(map(len, latest.log.values())))}
    assert rows(queries.initial_load_latest_extract(spark, folder)) == expected


def test_keys_of_new_customers_follow_the_existing_ones(spark, case):
    folder, model, _ = case
    first, last = (members(model.src, k)["customer"] for k in (min(model.times), max(model.times)))
    assert rows(queries.surrogate_key_assignment(spark, folder)) == {(bk, n) for n, bk in enumerate(sorted(last.keys() - first.keys()), len(first) + 1)}


def test_load_report(spark, case):
    folder, model, _ = case
    found = {(r.extract_no, r.phase, r.table_name): (r.ok, r.rows_inserted, r.rows_changed, r.lines_skipped) for r in queries.load_report(spark, folder).collect()}
    assert len(found) == 12 * len(model.times)
    loaded = 0
    for report in model.report:
        k = report["extract_no"]
        arrived = len({r["order_line_id"] for r in model.src["order_line_versions"] if r["extract_no"] <= k})
        loaded += report["facts_loaded"]
        assert found[k, "populate", "fact_sales"] == (report["populate_ok"], report["facts_loaded"], 0, arrived - loaded)
        assert found[k, "populate", "dim_date"] == (report["populate_ok"], report["dates_added"], 0, None)
        assert sum(found[k, phase, f"dim_{dim}"][1] for phase in ("update", "populate") for dim in NAMES) == report["versions_opened"]
        assert sum(found[k, "update", f"dim_{dim}"][2] for dim in NAMES) == report["versions_closed"]
        writes = [e for e in model.events["history_log_writes"] if e[0] == k]
        assert found[k, "populate", "history_log"][1] == sum(e[3] == "insert" for e in writes)
        assert found[k, "update", "history_log"][2] == sum(e[3] == "overwrite" for e in writes)
