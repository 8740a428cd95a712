"""Timed crawls, logs read back, and reach over links, on made-up webs."""

import random

import pytest
from pyspark.sql import functions as F

from arachne.operators import links, reports
from arachne.plans import jobs
from arachne.sources.run_logs import import_run_logs
from helpers import graph_fetches, specs_df, starts_df


def test_timed_crawls_add_to_the_history(spark, scratch):
    graph_fetches(spark, [("a", "b"), ("b", "c")], {"b": "the word"}).write.parquet(f"{scratch}/in/fetches.parquet")
    specs_df(spark, [(1, "word", 2, None, False), (2, "word", 0, None, False), (3, None, 1, None, False)]).write.parquet(
        f"{scratch}/in/crawl_specs.parquet")
    starts_df(spark, [(1, "http://g.test/a")]).write.parquet(f"{scratch}/in/crawl_starts.parquet")
    first = jobs.crawl_benchmark(spark, f"{scratch}/in", 2, f"{scratch}/out").collect()
    second = jobs.crawl_benchmark(spark, f"{scratch}/in", 1, f"{scratch}/out").collect()
    assert sorted((r.crawl_id, r.run, r.total_pages, r.total_hits) for r in first) == [(1, 1, 2, 1), (1, 2, 2, 1), (2, 1, 0, 0), (2, 2, 0, 0)]
    assert all(r.elapsed_s >= 0 and r.mode == "sync" for r in first)
    history = spark.read.parquet(f"{scratch}/out/bench_runs.parquet").collect()
    assert {r.run_id for r in history} == {r.run_id for r in first + second} and len(history) == 6
    report = {r.workload: len(r.run_times) for r in jobs.benchmark_scaling(spark, f"{scratch}/out").collect()}
    assert report == {"crawl-1": 3, "crawl-2": 3}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_logs_come_back_as_written(spark, data_dir, scratch, name):
    folder = f"{data_dir}/{name}"
    found = jobs.run_log_import(spark, folder, scratch)
    combined = jobs.run_logs_combined(spark, folder)
    columns = ["cores", "run", "total_runs", "depth", "url", "status_code", "keyword_found", "links_found"]
    failed = F.col("error").isNotNull() | F.col("status_code").isNull()

    def rows(df, *more):
        return sorted(map(repr, df.select(*columns[:5], F.when(~failed, F.struct(*columns[5:])).alias("page"), *more).collect()))

    assert rows(found, "error") == rows(combined, F.when(failed, F.coalesce("error", F.lit("MissingStatus"))).alias("error")) != []
    label = reports.status_label(F.col("status_code"), F.col("error"))
    line = reports.log_line(label, *map(F.col, ("status_code", "error", "url", "keyword_found", "links_found")))
    lines = [r.value for r in spark.read.text(f"{scratch}/export/log").collect() if r.value.startswith(("  OK", "  FAIL", "  ERR"))]
    assert sorted(r.line for r in found.select(line.alias("line")).collect()) == sorted(lines)


def test_logs_may_be_split_anywhere(spark, tmp_path):
    log = ["stray", "  OK   200  http://l.test/early  keyword=NO  links=0"]
    for run in range(3):
        log += ["", "=" * 60, f"  CORES: {run + 1} | RUN: 1/2", "=" * 60, "[DEPTH 0] Processing 2 URLs",
                "  OK   200  http://l.test/a  keyword=x  keyword=YES  links=4", "  ERR  ---  http://l.test/ b   Timeout",
                "[DEPTH 1] Processing 1 URLs", f"  FAIL 404  http://l.test/{run}\r  keyword=NO  links=0",
                "Finished: n/as | Pages: 3 | Hits: " if run else "Finished: 1.50s | Pages: 3 | Hits: 1"]
    results = []
    for size in (len(log), 4, 1):
        folder = tmp_path / f"log{size}"
        folder.mkdir()
        for i in range(0, len(log), size):
            (folder / f"part-{i // size:05}-x.txt").write_text("\n".join(log[i:i + size]) + "\n", newline="")
        found = import_run_logs(spark, str(folder), str(tmp_path / f"out{size}"))
        runs = spark.read.parquet(str(tmp_path / f"out{size}" / "runs"))
        rejected = spark.read.parquet(str(tmp_path / f"out{size}" / "rejected"))
        results.append((sorted(map(tuple, found.collect())), sorted(map(tuple, runs.collect())), sorted(r.line for r in rejected.collect())))
    assert results[0] == results[1] == results[2]
    pages, runs, rejected = results[0]
    assert pages[4] == (1, 1, 2, 1, 2, 0, "http://l.test/ b ", None, "Timeout", False, 0)
    assert [p[:2] for p in pages] == [(r, i) for r in range(3) for i in range(3)] and pages[3][6] == "http://l.test/a  keyword=x"
    assert runs == [(0, 1, 1, 2, 1.5, 3, 1), (1, 2, 1, 2, None, 3, None), (2, 3, 1, 2, None, 3, None)]
    assert rejected == sorted(log[:2])


@pytest.mark.parametrize("max_links", [0, 1, 3])
def test_reach_is_close_to_exact_counts(spark, max_links):
    rng = random.Random(4)
    edges = [(rng.randrange(900), rng.randrange(60)) for _ in range(1500)] + [(rng.randrange(60), 1000 + rng.randrange(5)) for _ in range(60)]
    into = {}
    for a, b in edges:
        into.setdefault(b, set()).add(a)
    pages = spark.createDataFrame([(str(a), [str(t) for s, t in edges if s == a] * 2) for a in {s for s, _ in edges}], "url string, links array<string>")
    found = {int(r.url): r.reached_from for r in links.link_reach(pages, max_links).collect()}
    assert set(found) == {n for e in edges for n in e}
    for node, estimate in found.items():
        reached = {node}
        for _ in range(max_links):
            reached |= {a for b in reached for a in into.get(b, ())}
        assert abs(estimate - len(reached)) <= max(1, 0.1 * len(reached))
