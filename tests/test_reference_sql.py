"""Jobs with a reference SQL statement return exactly its rows (DuckDB over the same tables)."""

import datetime as dt
import decimal

import duckdb
import pytest

from starspark.plans import queries
from starspark.plans.reference_sql import ORACLES
from starspark.schemas import SOURCE_SCHEMAS


def norm(v):
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck_rows(folder, sql):
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_dir, sf, name):
    folder = f"{data_dir}/{sf}"
    job = getattr(queries, name)
    got = sorted((tuple(norm(v) for v in r) for r in job(spark, folder).collect()), key=repr)
    assert got == duck_rows(folder, ORACLES[name])
