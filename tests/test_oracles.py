"""Every job that plain SQL can state, against that SQL run in DuckDB on
the same tables."""

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest

from arachne.oracles import ORACLE_SQL
from arachne.plans import jobs

TABLES = ("fetches", "crawl_specs", "crawl_starts", "bench_runs", "run_pages")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return v
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    got = _rows(getattr(jobs, name)(spark, folder).collect())
    want = _rows(_duck(folder, ORACLE_SQL[name]))
    assert len(got) == len(want)
    assert got == want
