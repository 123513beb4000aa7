"""Operators checked against brute force on small made-up inputs."""

import datetime as dt
import itertools
import random

from starspark.operators.keys import number_rows, running_total
from starspark.operators.quality import overlapping_versions


def test_number_rows_matches_a_global_row_number(spark):
    keys = random.Random(7).sample(range(-10**12, 10**12), 5000) + [2**62, -(2**62)]
    for parts, ranges in ((1, None), (7, 1), (13, 7), (3, 200)):
        df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
        got = {r.k: r.n for r in number_rows(df, ["k"], "n", start=100, ranges=ranges).collect()}
        want = {k: 100 + i + 1 for i, k in enumerate(sorted(keys))}
        assert got == want


def test_running_total_with_ties_in_the_leading_column(spark):
    rows = [(i % 3, i, i % 2) for i in range(1000)]
    df = spark.createDataFrame(rows, "g long, i long, w int").repartition(5)
    got = {r.i: r.s for r in running_total(df, ["g", "i"], "s", weight="w", ranges=16).collect()}
    total, want = 0, {}
    for g, i, w in sorted(rows):
        total += w
        want[i] = total
    assert got == want


def test_number_rows_on_nothing(spark):
    df = spark.createDataFrame([], "k long")
    assert number_rows(df, ["k"], "n", start=5).count() == 0


def test_numbering_needs_no_window_over_all_rows(spark):
    plan = number_rows(spark.range(10), ["id"], "n")._jdf.queryExecution().toString()
    assert "Window" not in plan


def brute_overlaps(rows):
    out = set()
    for a, b in itertools.permutations(rows, 2):
        if a[0] == b[0] and b[1] > a[1] and a[2] < b[3] and b[2] < a[3]:
            out.add((a[0], a[1], b[1]))
    return out


def test_overlaps_match_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for _ in range(600):
        sku = rnd.randint(1, 12)
        start = base + dt.timedelta(days=rnd.randint(0, 60))
        length = rnd.choice([0, 1, 5, 20, -3, 10**5])  # includes empty and inverted intervals
        rows.append((sku, rnd.randint(1, 400), start, start + dt.timedelta(days=length)))
    rows += rows[:20]  # exact repeats
    df = spark.createDataFrame(rows, "sku long, key long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {tuple(r) for r in overlapping_versions(df, "sku", "key").collect()}
    assert got == brute_overlaps(rows)
    # The same with many small ranges, so that groups are split across tasks.
    got = {tuple(r) for r in overlapping_versions(df, "sku", "key", ranges=30).collect()}
    assert got == brute_overlaps(rows)


def test_overlaps_in_one_hot_group(spark):
    """One group holding every row is still ranked across many ranges."""
    rnd = random.Random(11)
    base = dt.datetime(2021, 1, 1)
    rows = []
    for i in range(400):
        start = base + dt.timedelta(hours=rnd.randint(0, 2000))
        rows.append((1, i, start, start + dt.timedelta(hours=rnd.choice([0, 3, 30, -5]))))
    df = spark.createDataFrame(rows, "sku long, key long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {tuple(r) for r in overlapping_versions(df, "sku", "key", ranges=30).collect()}
    assert got == brute_overlaps(rows)


def test_touching_intervals_do_not_overlap(spark):
    t = [dt.datetime(2020, 1, d) for d in (1, 2, 3)]
    df = spark.createDataFrame([(1, 1, t[0], t[1]), (1, 2, t[1], t[2]), (1, 3, t[1], t[1])],
                               "sku long, key long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    assert overlapping_versions(df, "sku", "key").count() == 0


def test_refresh_steps_partition_the_classification(spark):
    """Expiry steps split the closed rows; insert steps number after the given key."""
    import datetime as dt

    from starspark.operators import scd2
    from starspark.operators.changes import detect_changes, with_member_hash
    from starspark.schemas import DIM_CUSTOMER, HISTORY_LOG
    from starspark.specs import CUSTOMER

    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    # Made-up customers: 1 unchanged, 2 renamed, 3 gone, 4 new.
    first = spark.createDataFrame([(1, "Ann", "A"), (2, "Bo", "A"), (3, "Cy", None)],
                                  "customer_id long, customer_name string, customer_category_name string")
    second = spark.createDataFrame([(1, "Ann", "A"), (2, "Bo ", "A"), (4, "Di", "B")],
                                   "customer_id long, customer_name string, customer_category_name string")
    dim = spark.createDataFrame([], DIM_CUSTOMER)
    log = spark.createDataFrame([], HISTORY_LOG)
    dim, log = scd2.scd2_merge(dim, log, with_member_hash(first, CUSTOMER).drop("payload"), CUSTOMER, t0, t0)
    src = with_member_hash(second, CUSTOMER).drop("payload")
    labels = {r.customer_id: r.label for r in detect_changes(src, dim, log, CUSTOMER).collect()}
    assert labels == {1: "unchanged", 2: "changed", 3: "deleted", 4: "new"}

    from starspark.operators.changes import classify

    cls = classify(src, dim.filter("is_current"), dim.filter("NOT is_current").select("customer_id"),
                   log.filter("dim_table = 1"), CUSTOMER)
    assert [r.customer_id for r in scd2.expire_changed(cls, CUSTOMER, t1).collect()] == [2]
    assert [r.customer_id for r in scd2.expire_missing(cls, CUSTOMER, t1).collect()] == [3]
    opened = scd2.insert_versions(cls, CUSTOMER, t1, 3).collect()
    assert [(r.customer_id, r.customer_key, r.customer_name) for r in opened] == [(2, 4, "Bo ")]
    new = scd2.insert_new_members(cls, CUSTOMER, t1, 4).collect()
    assert [(r.customer_id, r.customer_key) for r in new] == [(4, 5)]
    assert [(r.log_id, r.history_log_id) for r in scd2.register_hashes(cls, CUSTOMER, t1, 3).collect()] == [(4, 4)]
    refreshed = {r.log_id: r.time_log for r in scd2.refresh_hashes(cls, t1).collect()}
    assert refreshed == {1: t0, 2: t1, 3: t0}
