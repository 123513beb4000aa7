"""The Spark refresh must reach exactly the state the row-by-row model reaches."""

import decimal

import pytest

from starspark.plans.loads import refresh_summary
from starspark.plans.refresh import Refresher
from starspark.plans.warehouse import Warehouse
from starspark.sources.extracts import read_extracts
from starspark.specs import SPECS
from tests.refresh_model import DIM_TABLE, OPEN, Model


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(request, spark, data_dir):
    import tempfile

    folder = f"{data_dir}/{request.param}"
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    Refresher(spark, wh, read_extracts(spark, folder)).replay()
    return wh, Model(folder).replay()


def test_refresh_summary(spark, loaded):
    wh, model = loaded
    got = [r.asDict() for r in refresh_summary(spark, wh).orderBy("extract_no").collect()]
    assert got == model.report


def _versions(wh, spec):
    out = set()
    for r in wh.table(spec.table).collect():
        d = r.asDict()
        attrs = tuple(d[a] for a in spec.attributes)
        out.add((d[spec.business_key], attrs, d["valid_from"], d["valid_to"], d["is_current"]))
    return out


def test_dimensions(loaded):
    wh, model = loaded
    for spec in SPECS:
        want = {(v["bk"], tuple(v[a] for a in spec.attributes), v["valid_from"], v["valid_to"], v["valid_to"] == OPEN)
                for v in model.versions[spec.name]}
        assert _versions(wh, spec) == want, spec.name


def test_surrogate_keys_dense_and_unique(loaded):
    wh, _ = loaded
    for spec in SPECS:
        keys = sorted(r[0] for r in wh.table(spec.table).select(spec.surrogate_key).collect())
        assert keys == list(range(1, len(keys) + 1))
    ids = sorted(r[0] for r in wh.table("history_log").select("history_log_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    fk = sorted(r[0] for r in wh.table("fact_sales").select("fact_sales_key").collect())
    assert fk == list(range(1, len(fk) + 1))


def test_history_log(loaded):
    wh, model = loaded
    got = {(r.dim_table, r.log_id, r.row_hash, r.time_log) for r in wh.table("history_log").collect()}
    want = {(DIM_TABLE[d], bk, h, t) for d in DIM_TABLE for bk, (h, t) in model.log[d].items()}
    assert got == want


def test_calendar(loaded):
    wh, model = loaded
    got = {r.date: r.asDict() for r in wh.table("dim_date").collect()}
    assert set(got) == set(model.dates)
    for d, row in model.dates.items():
        assert got[d] == row, d


def test_facts(loaded):
    wh, model = loaded
    version_of = {}
    for spec in SPECS:
        for r in wh.table(spec.table).collect():
            version_of[(spec.name, r[spec.surrogate_key])] = (r[spec.business_key], r["valid_from"])
    got = {}
    for r in wh.table("fact_sales").collect():
        got[r.order_line_id] = (version_of[("customer", r.customer_key)], version_of[("salesperson", r.salesperson_key)],
                                version_of[("product", r.product_key)], r.date_key, r.quantity, r.unit_price, r.sales)
    want = {lid: (f["customer"], f["salesperson"], f["product"], f["date_key"], f["quantity"], f["unit_price"],
                  f["sales"].quantize(decimal.Decimal("0.01"))) for lid, f in model.facts.items()}
    assert got == want
