"""Content drift and members under new ids, against the row-by-row model."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from starspark.plans import loads, rekeyed, validation
from starspark.specs import SPECS
from tests.landing import T1, T2, golden_tables, write_landing
from tests.refresh_model import OPEN, Model


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def contents(model):
    """table -> {row key: {column: value}}."""
    found = defaultdict(dict)
    names = {}
    for dim, versions in model.versions.items():
        of_member = defaultdict(list)
        for v in versions:
            of_member[v["bk"]].append(v)
            names[dim, v["bk"], v["valid_from"]] = (v.get("customer_name"), v.get("customer_category_name"), v.get("employee_full_name"), v.get("product_name"))
        for bk, own in of_member.items():
            for position, v in enumerate(sorted(own, key=lambda v: v["valid_from"], reverse=True)):
                found[f"dim_{dim}"][bk, position] = {**{c: x for c, x in v.items() if c != "bk"}, "is_current": v["valid_to"] == OPEN}
        for bk, (row_hash, time) in model.log[dim].items():
            found["history_log"][dim, bk] = {"row_hash": row_hash, "time_log": time}
    for date, row in model.dates.items():
        found["dim_date"][date] = {c: v for c, v in row.items() if c != "date_key"}
    for line, f in model.facts.items():
        found["fact_sales"][line] = {**{f"{d}_key": names[d, *f[d]] for d in model.versions}, **{c: f[c] for c in ("date_key", "quantity", "unit_price", "sales")}}
    return found


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_rekeyed_members(spark, folder):
    model, expected = Model(folder).replay(), set()
    numbers = {t: k for k, t in model.times.items()}
    for dim, column in (("customer", "customer_name"), ("salesperson", "employee_full_name"), ("product", "product_name")):
        members, closed, opened = defaultdict(list), defaultdict(list), defaultdict(list)
        for v in sorted(model.versions[dim], key=lambda v: v["valid_from"]):
            members[v["bk"]].append(v)
        for bk, own in members.items():
            closed[own[-1]["valid_to"]].append((bk, own[-1][column]))
            opened[own[0]["valid_from"]].append((bk, own[0][column]))
        for time in closed.keys() & numbers.keys():
            for old, old_name in closed[time]:
                for new, new_name in opened[time]:
                    a, b = rekeyed.plain_name(old_name), rekeyed.plain_name(new_name)
                    allowed = max(len(a), len(b)) // 10
                    if old != new and abs(len(a) - len(b)) <= allowed and (edits := distance(a, b)) <= allowed:
                        expected.add((dim, old, new, numbers[time], old_name, new_name, edits))
    found = [tuple(r) for r in rekeyed.rekeyed_members(spark, folder).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected


def test_members_that_changed_their_id(spark, scratch):
    # The made-up shop gives three members new ids in its second extract; two of them keep nearly their names.
    tables = golden_tables()
    tables["customer_extracts"] += [(20, 1, T1, "Meyer & Sons Trading", 1), (21, 2, T2, "MEYER  & Son's Trading", 1), (22, 1, T1, "Quite another name", 1)]
    tables["stock_item_extracts"] += [(200, 1, T1, "Ba\u0301lint mug"), (201, 2, T2, "B\u00e1lint mug"), (202, 2, T2, "Balint mugs")]
    found = {tuple(r) for r in rekeyed.rekeyed_members(spark, write_landing(spark, scratch, tables)).collect()}
    assert found == {("customer", 20, 21, 2, "Meyer & Sons Trading", "MEYER  & Son's Trading", 1), ("product", 200, 201, 2, "Ba\u0301lint mug", "B\u00e1lint mug", 0)}


def test_names_within_the_allowed_edits_share_a_part():
    rng = random.Random(8)
    for length in [*range(1, 45), 99, 100, 101, 255]:
        for _ in range(30):
            old = "".join(rng.choices("abcdef ", k=length))
            new = list(old)
            for _ in range(rng.randint(0, length // 10 + 1)):
                at = rng.randrange(len(new) + 1)
                new[at:at + rng.randint(0, 1)] = rng.choices("xyz", k=rng.randint(0, 1))
            new = "".join(new)
            if distance(old, new) <= max(len(old), len(new)) // 10:
                assert rekeyed.closed_parts(old) & rekeyed.opened_parts(new), (old, new)


def test_faults_of_members_and_facts_are_reported_together(spark, scratch):
    # Made-up faults in one extract: a new customer with an over-long name, and a sale too large to store.
    tables = golden_tables()
    tables["customer_extracts"].append((9, 1, T1, "x" * 101, 1))
    tables["order_headers"].append((9, 9, 10, dt.date(2013, 1, 5), 1))
    tables["order_line_versions"] += [(9, 9, 100, 9999, Decimal("9999999999999999.00"), 1), (10, 1, 100, 1, Decimal("1.00"), 1)]
    landing = write_landing(spark, scratch, tables)
    found = {tuple(r) for r in validation.constraint_violations(spark, landing).collect() if r.extract_no == 1}
    assert found == {(1, "populate", "dim_customer", 9, "customer_name"), (1, "populate", "fact_sales", 9, "sales")}
    wh, _ = loads.replayed(spark, landing)
    failed = next(e for e in loads.phase_entries(wh, "populate") if e["extract_no"] == 1)
    assert not failed["ok"] and failed["tables"] == loads.previous_state(wh, failed)["tables"]


def test_only_refreshes_that_closed_members_are_searched(spark, scratch):
    # The made-up shop opens most members in its first extract, which closes none.
    landing = write_landing(spark, scratch, golden_tables())
    wh, _ = loads.replayed(spark, landing)
    times = spark.createDataFrame(loads.extract_clock(spark, landing), "extract_no int, extracted_at timestamp_ntz")
    for spec in SPECS:
        left, came = rekeyed.moved_members(wh, spec, times)
        assert {r.extract_no for r in came.collect()} <= {r.extract_no for r in left.collect()}
