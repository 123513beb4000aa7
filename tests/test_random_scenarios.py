"""Random extract sequences: the Spark refresh equals the model, whatever the partitioning."""

import datetime as dt
import random
import tempfile
import unicodedata
from decimal import Decimal

import pytest

from starspark.operators.changes import with_member_hash
from starspark.operators.scd2 import scd2_merge
from starspark.plans.loads import refresh_summary
from starspark.plans.refresh import Refresher
from starspark.plans.warehouse import Warehouse
from starspark.schemas import DIM_CUSTOMER, HISTORY_LOG
from starspark.sources.extracts import read_extracts
from starspark.sources.members import member_source
from starspark.specs import CUSTOMER, SPECS
from tests.landing import write_landing
from tests.refresh_model import Model


def variants(rnd, name):
    """Made-up spellings of a name that differ in bytes only."""
    return rnd.choice([name, name + " ", name.upper(), unicodedata.normalize("NFD", name), name + " II"])


def scenario(seed: int, extracts: int = 5) -> dict:
    rnd = random.Random(seed)
    times = {k: dt.datetime(2020, k, 1, 3) for k in range(1, extracts + 1)}
    names = ["Åke", "Zoë", "Bo", "Li Na", "Ann Marie", "Olé", "Eve"]
    tables = {t: [] for t in ("category_extracts", "customer_extracts", "person_extracts",
                              "stock_item_extracts", "order_headers", "order_line_versions")}
    cust_name = {i: rnd.choice(names) for i in range(1, 16)}
    person_name = {i: rnd.choice(names) + rnd.choice(["", " Berg", " von Ek", " "]) for i in range(20, 30)}
    item_name = {i: rnd.choice(["Mug", "Cap", "Hat", "Pen"]) for i in range(100, 112)}
    order_id, line_id = 0, 0
    lines = {}
    for k, ts in times.items():
        for c in range(1, 5):
            if rnd.random() < 0.9:
                tables["category_extracts"].append((c, k, ts, None if rnd.random() < 0.1 else f"Cat{c % 3}"))
        for i, n in cust_name.items():
            if rnd.random() < 0.8:
                if rnd.random() < 0.2:
                    cust_name[i] = n = variants(rnd, n)
                row = (i, k, ts, n, rnd.choice([1, 2, 3, 4, 4, None, 99]) if rnd.random() < 0.2 else (i % 4) + 1)
                tables["customer_extracts"] += [row] * rnd.choice([1, 1, 2])
        for i, n in person_name.items():
            if rnd.random() < 0.85:
                if rnd.random() < 0.15:
                    person_name[i] = n = variants(rnd, n)
                tables["person_extracts"].append((i, k, ts, n, rnd.choice([True, True, True, False, None])))
        for i, n in item_name.items():
            if rnd.random() < 0.85:
                if rnd.random() < 0.15:
                    item_name[i] = n = variants(rnd, n)
                tables["stock_item_extracts"].append((i, k, ts, n))
        for _ in range(rnd.randint(3, 8)):
            order_id += 1
            landed = min(extracts, k + rnd.choice([0, 0, 0, 1, 2]))
            date = dt.date(2019, 1, 1) + dt.timedelta(days=rnd.randint(0, 400))
            header = (order_id, rnd.choice([*cust_name, None, 77]), rnd.choice([*person_name, None]), date, landed)
            tables["order_headers"] += [header] * rnd.choice([1, 1, 2])
            for _ in range(rnd.randint(1, 3)):
                line_id += 1
                lines[line_id] = (order_id, rnd.choice([*item_name, None]))
                tables["order_line_versions"].append(
                    (line_id, order_id, lines[line_id][1], rnd.randint(1, 50), Decimal(rnd.randint(100, 9999)) / 100, k))
        for lid in rnd.sample(sorted(lines), min(3, len(lines))):
            if k < extracts:
                o, item = lines[lid]
                tables["order_line_versions"].append((lid, o, item, rnd.randint(1, 50), Decimal("1.25"), k + 1))
    return tables


def compare(spark, wh, model):
    got = [r.asDict() for r in refresh_summary(spark, wh).orderBy("extract_no").collect()]
    assert got == model.report
    for spec in SPECS:
        rows = {(r[spec.business_key], tuple(r[a] for a in spec.attributes), r["valid_from"], r["valid_to"])
                for r in wh.table(spec.table).collect()}
        want = {(v["bk"], tuple(v[a] for a in spec.attributes), v["valid_from"], v["valid_to"])
                for v in model.versions[spec.name]}
        assert rows == want, spec.name
    assert {r.order_line_id for r in wh.table("fact_sales").collect()} == set(model.facts)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_sequence_matches_model(spark, seed):
    folder = write_landing(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), scenario(seed))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    Refresher(spark, wh, read_extracts(spark, folder)).replay()
    compare(spark, wh, Model(folder).replay())


def test_keys_do_not_depend_on_partitioning(spark):
    folder = write_landing(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), scenario(4))
    tables = []
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
            Refresher(spark, wh, read_extracts(spark, folder)).replay()
            tables.append({t: sorted(map(tuple, wh.table(t).collect()))
                           for t in ("dim_customer", "dim_salesperson", "dim_product", "fact_sales", "history_log")})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert tables[0] == tables[1]


def test_in_memory_merge_equals_stored_refresh(spark):
    folder = write_landing(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), scenario(5))
    ex = read_extracts(spark, folder)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    r = Refresher(spark, wh, ex, specs=(CUSTOMER,), facts=False)
    r.replay()
    dim = spark.createDataFrame([], DIM_CUSTOMER)
    log = spark.createDataFrame([], HISTORY_LOG)
    for k, ts in r.times():
        source = with_member_hash(member_source(ex, CUSTOMER, k).drop("extract_no"), CUSTOMER).drop("payload")
        dim, log = scd2_merge(dim, log, source, CUSTOMER, ts, ts)
        dim, log = dim.checkpoint(), log.checkpoint()
    stored = wh.table("dim_customer")
    assert sorted(map(tuple, dim.collect())) == sorted(map(tuple, stored.collect()))
    assert sorted(map(tuple, log.drop("history_log_id").collect())) == sorted(
        map(tuple, wh.table("history_log").drop("history_log_id").collect()))
