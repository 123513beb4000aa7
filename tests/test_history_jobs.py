"""Imported product histories, restated sales and line histories against plain Python versions."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from starspark.operators.history_import import judged_history
from starspark.plans import line_history, migration, restatement
from starspark.plans.warehouse import Warehouse
from starspark.specs import PRODUCT
from tests.refresh_model import OPEN, Model, payload, rows, sha, u16len

T1 = dt.datetime(2016, 1, 4, 3)
CENT = Decimal("0.01")


def day(n):
    return dt.datetime(2015, 1, 1) + dt.timedelta(days=n)


# Made-up versions: one sound history and one product for each reason to leave one out.
FAULTS = {
    "name_missing": [(None, day(0), OPEN, True)],
    "name_too_long": [("x" * 256, day(0), OPEN, True)],
    "ends_before_start": [("a", day(5), day(1), False)],
    "current_not_open": [("a", day(0), day(3), True)],
    "open_not_current": [("a", day(0), OPEN, False)],
    "after_import": [("a", T1 + dt.timedelta(seconds=1), OPEN, True)],
    "overlap": [("a", day(0), day(5), False), ("b", day(4), OPEN, True)],
}


def planted():
    found, reasons, key = [], {}, 100
    for sku, (reason, versions) in enumerate(FAULTS.items(), 1):
        for name, start, end, current in versions:
            key += 1
            found.append((key, sku, name, start, end, current))
            reasons[key] = reason
    found += [(1, 50, "x" * 255 + "  ", day(0), day(9), False), (2, 50, "b", day(9), day(9), False), (3, 50, "c", day(9), T1, False),
              (4, 51, "shares", day(0), OPEN, True), (4, 52, "shares", day(0), OPEN, True), (5, 52, "sound itself", day(-9), day(0), False)]
    reasons |= {1: None, 2: None, 3: None, 4: "shared_key", 5: "other_version_at_fault"}
    return found + found[:5], reasons


def test_each_reason_is_found_and_a_history_stays_whole(spark):
    versions, reasons = planted()
    judged = judged_history(spark.createDataFrame(versions, PRODUCT.schema.simpleString()[7:-1].replace(":", " ")), PRODUCT, T1).collect()
    assert len(judged) == len(set(versions))
    assert {r.product_key: r.reason for r in judged} == reasons


def test_import_publishes_once_and_only_into_an_empty_warehouse(spark, scratch):
    versions, _ = planted()
    frame = spark.createDataFrame(versions, PRODUCT.schema.simpleString()[7:-1].replace(":", " "))
    wh = Warehouse(spark, scratch)
    entry = migration.import_product_history(wh, frame, T1)
    assert (entry["report"], entry["counters"]["product_key"]) == ({"imported": 3, "quarantined": 11}, 108)
    assert migration.import_product_history(Warehouse(spark, scratch), frame, T1)["seq"] == entry["seq"]
    assert [(r.log_id, r.row_hash) for r in wh.table("history_log").collect()] == [(50, sha(payload(50, ["c"])))]
    wh.publish({**wh.state(), "phase": "update"})
    other = Warehouse(spark, f"{scratch}/other")
    other.create()
    other.publish({**other.state(), "phase": "update"})
    with pytest.raises(ValueError):
        migration.import_product_history(other, frame, T1)


def sound_histories(folder, first_time):
    """Products whose every legacy version passes, checked pair by pair."""
    versions = {tuple(r.values()) for r in rows(folder, "legacy_product_versions")}
    keys, of_sku = defaultdict(int), defaultdict(list)
    for v in versions:
        keys[v[0]] += 1
        of_sku[v[1]].append(v)
    for sku, own in of_sku.items():
        bad = any(n is None or u16len(n) > 255 or a > b or c != (b == OPEN) or keys[k] > 1 or a > first_time or first_time < b < OPEN for k, _, n, a, b, c in own)
        bad = bad or any(x[0] < y[0] and x[3] < y[4] and y[3] < x[4] for x in own for y in own)
        if not bad:
            yield sku, own


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_migrated_warehouse_continues_the_imported_history(spark, folder):
    model = Model(folder)
    first = min(model.times.values())
    imported = dict(sound_histories(folder, first))
    for sku, own in imported.items():
        for key, _, name, start, end, _ in own:
            model.versions["product"].append({"bk": sku, "product_name": name, "valid_from": start, "valid_to": end, "key": key})
        last = max(own, key=lambda v: (v[3], v[4]))
        model.log["product"][sku] = [sha(payload(sku, [last[2]])), last[3]]
    model.replay()
    found = migration.legacy_history_migration(spark, folder).collect()
    assert sorted((r.sku_number, r.product_name, r.valid_from, r.valid_to, r.is_current) for r in found) == sorted(
        (v["bk"], v["product_name"], v["valid_from"], v["valid_to"], v["valid_to"] == OPEN) for v in model.versions["product"])
    keys = {r.product_key: (r.sku_number, r.valid_from) for r in found}
    assert len(keys) == len(found) > len(imported) > 0
    legacy = rows(folder, "legacy_product_versions")
    assert all(keys[v["key"]] == (v["bk"], v["valid_from"]) for v in model.versions["product"] if "key" in v)
    left_out = {tuple(r)[:6] for r in migration.quarantined_products(spark, folder).collect()}
    assert left_out == {tuple(r.values()) for r in legacy if r["sku_number"] not in imported}
    assert not {v[0] for v in left_out} & set(keys)


def test_sales_restated_at_order_date(spark, folder):
    model = Model(folder).replay()
    versions = defaultdict(list)
    for dim, found in model.versions.items():
        for v in found:
            versions[dim, v["bk"]].append(v)
    expected = {}
    for line, f in model.facts.items():
        date = dt.datetime.strptime(str(f["date_key"]), "%Y%m%d")
        at = {}
        for dim in ("customer", "salesperson", "product"):
            own = sorted(versions[dim, f[dim][0]], key=lambda v: v["valid_from"])
            at[dim] = ([v for v in own if v["valid_from"] <= date] or own[:1])[-1]
        loaded = next(v for v in versions["customer", f["customer"][0]] if v["valid_from"] == f["customer"][1])
        expected[line] = (date.date(), at["customer"]["customer_name"], at["customer"]["customer_category_name"], at["salesperson"]["employee_full_name"],
                          at["product"]["product_name"], loaded["customer_category_name"], f["sales"].quantize(CENT),
                          any(at[d]["valid_from"] != f[d][1] for d in at))
    found = restatement.restate_sales_at_order_date(spark, folder).collect()
    assert len(found) == len(expected)
    assert {r[0]: tuple(r[1:]) for r in found} == expected
    assert {r.restated for r in found} == {True, False}


def test_line_history(spark, folder):
    times = {r["extract_no"]: r["extracted_at"] for r in rows(folder, "category_extracts")}
    lines = defaultdict(dict)
    for r in rows(folder, "order_line_versions"):
        lines[r["order_line_id"]][r["extract_no"]] = (r["order_id"], r["stock_item_id"], r["quantity"], r["unit_price"])
    expected = []
    for line, delivered in lines.items():
        states = []
        for k in sorted(delivered):
            if not states or states[-1][1] != delivered[k]:
                states.append((times[k], delivered[k]))
        worth = Decimal(0)
        for (start, state), (end, _) in zip(states, states[1:] + [(OPEN, None)], strict=True):
            sales = (state[2] * state[3]).quantize(CENT)
            expected.append((line, start, end, end == OPEN, *state, sales, sales - worth))
            worth = sales
    found = [tuple(r) for r in line_history.order_line_history(spark, folder).collect()]
    assert sorted(found, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_returning_values_form_a_new_state_and_repeats_add_nothing(spark):
    times = spark.createDataFrame([(k, day(k)) for k in range(1, 6)], "extract_no int, extracted_at timestamp_ntz")
    made_up = [(1, 9, None, 2, Decimal(5), 1), (1, 9, None, 2, Decimal(5), 2), (1, 9, None, 3, Decimal(5), 4), (1, 9, None, 2, Decimal(5), 5)]
    versions = spark.createDataFrame(made_up * 2, "order_line_id bigint, order_id bigint, stock_item_id bigint, quantity int, unit_price decimal(18,2), extract_no int")
    found = sorted((r.valid_from, r.valid_to, r.quantity, int(r.sales_change)) for r in line_history.line_states(versions, times).collect())
    assert found == [(day(1), day(4), 2, 10), (day(4), day(5), 3, 5), (day(5), OPEN, 2, -5)]


def test_joins_by_date_can_be_split_where_a_member_has_many_sales(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = restatement.restate_sales_at_order_date(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    place = lambda line: len(line) - len(line.lstrip(" :+-"))
    joins = [i for i, line in enumerate(plan) if "SortMergeJoin" in line and "from_date" in line]
    assert len(joins) == 3
    for i in joins:
        below = [k for k in range(i + 1, len(plan)) if place(plan[k]) == place(plan[i]) + 3 and all(place(x) > place(plan[i]) for x in plan[i + 1:k])]
        assert len(below) == 2 and all("Sort " in plan[k] and "Exchange hashpartitioning" in plan[k + 1] for k in below), "\n".join(plan)
