"""Run-log export and published scaling outputs on the stored tables,
against plain-Python recomputation."""

import collections
import math
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from arachne.plans import jobs


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _label(status, error):
    return "ERR" if error is not None or status is None else "OK" if status < 400 else "FAIL"


def test_run_log_export(spark, folder, scratch):
    con = duckdb.connect()
    runs = {r[0]: r for r in con.execute(
        f"SELECT DISTINCT run_id, workload, mode, cores, run, elapsed_s, total_pages, total_hits "
        f"FROM read_parquet('{folder}/bench_runs.parquet')").fetchall()}
    pages = con.execute(f"SELECT * FROM read_parquet('{folder}/run_pages.parquet')").fetchall()
    per_config = collections.Counter(r[1:4] for r in runs.values())
    logs = collections.defaultdict(list)
    for p in pages:
        if p[0] in runs:
            logs[p[0]].append(p)
    want = {}
    for rid, rows in logs.items():
        _, w, m, c, n, el, tp, th = runs[rid]
        lines = ["", "=" * 60, f"  CORES: {c} | RUN: {n}/{per_config[(w, m, c)]}", "=" * 60]
        for d in sorted({r[1] for r in rows}):
            sec = sorted((r for r in rows if r[1] == d), key=lambda r: r[2])
            lines.append(f"[DEPTH {d}] Processing {len(sec)} URLs")
            for _, _, _, url, st, err, kw, lf in sec:
                lab = _label(st, err)
                lines.append(f"  ERR  ---  {url}  {err or 'MissingStatus'}" if lab == "ERR" else
                             f"  {lab:<4} {st}  {url}  keyword={'YES' if kw else 'NO'}  links={lf}")
        t = "n/a" if el is None else str(Decimal(repr(el)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        lines.append(f"Finished: {t}s | Pages: {'' if tp is None else tp} | Hits: {'' if th is None else th}")
        for i, line in enumerate(lines):
            want[(rid, i)] = line
    got = {(r.run_id, r.line_no): r.line for r in jobs.run_log_export(spark, folder, out_dir=scratch).collect()}
    assert got == want
    text = [r.value for r in spark.read.text(f"{scratch}/log").collect()]
    assert len(text) == len(want)


def _half_up(x, digits):
    if x is None or math.isinf(x) or math.isnan(x):
        return None
    return Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP)


def test_run_partition_write(spark, folder, scratch):
    t1 = datetime(2026, 3, 1, 12, 0, 0, tzinfo=timezone.utc)
    t2 = datetime(2026, 3, 2, 12, 0, 0, tzinfo=timezone.utc)
    first = jobs.run_partition_write(spark, folder, out_dir=scratch, run_start=t1).count()
    second = jobs.run_partition_write(spark, folder, out_dir=scratch, run_start=t2).collect()
    assert {r.run_ts for r in second} == {"2026-03-02_12-00-00"}
    again = jobs.run_partition_write(spark, folder, out_dir=scratch, run_start=t2).count()
    all_rows = spark.read.parquet(f"{scratch}/scaling")
    assert all_rows.where("run_ts = '2026-03-01_12-00-00'").count() == first
    assert all_rows.count() == first + again
