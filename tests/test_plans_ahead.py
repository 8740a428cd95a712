"""Speedup intervals, changes in run times, fetch schedules, link texts and
outdated crawls, against plain-Python versions."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from arachne.functions.columns import normalize_url
from arachne.functions.html import anchor_texts
from arachne.functions.urls import resolve_all
from arachne.operators.frontier import fetch_schedule
from arachne.operators.intervals import _BLOCK, _histories, speedup_intervals
from arachne.operators.reports import crawl_drift
from arachne.operators.shifts import run_time_shifts
from arachne.plans import jobs
from arachne.plans.crawl import crawl_snapshot, crawls_then_and_now
from arachne.schemas import BENCH_RUNS, CRAWL_SPECS
from helpers import T0, fetch_row, fetches_df, page, runs_df, specs_df, starts_df


def test_speedup_intervals_match_resampling(spark):
    draw = random.Random(3)
    times = {1: [draw.uniform(8, 12) for _ in range(7)], 2: [draw.uniform(4, 7) for _ in range(5)], 4: [3.0], 8: [0.0, 0.0],
             16: [draw.lognormvariate(0, 1) for _ in range(2500)]}
    rows = [(1000 * cores + i, "w", "sync", cores, i + 1, t, 1, 1) for cores, ts in times.items() for i, t in enumerate(ts)]
    found = {r.cores: r for r in speedup_intervals(runs_df(spark, rows + rows[:9] + [(-1, "w", "sync", 2, 9, None, 1, 1)])).collect()}
    assert set(found) == set(times) and found[1].low == found[1].high == found[1].speedup == 1
    assert found[8].low == found[8].high == math.inf
    generator = np.random.default_rng(1)
    means = lambda ts: np.array([generator.choice(ts, len(ts)).mean() for _ in range(20_000)])
    for cores in (2, 4, 16):
        ratios = means(times[1]) / means(times[cores])
        assert 0.015 < np.mean(ratios < found[cores].low) < 0.035 and 0.015 < np.mean(ratios > found[cores].high) < 0.035
        assert math.isclose(found[cores].speedup, np.mean(times[1]) / np.mean(times[cores]))
    assert speedup_intervals(spark.createDataFrame([], BENCH_RUNS)).count() == 0


def test_short_histories_are_kept_as_their_runs(spark):
    rows = [(10_000 * cores + i, "w", "sync", cores, i, 1.0 + i, 1, 1) for cores, n in {1: 3, 2: _BLOCK + 1}.items() for i in range(n)]
    found = {r.runs: r for r in _histories(runs_df(spark, rows)).collect()}
    assert set(found) == {3, _BLOCK + 1}
    assert found[3].times == [1.0, 2.0, 3.0] and found[3].totals is None
    assert found[_BLOCK + 1].times is None and len(found[_BLOCK + 1].totals) == 10_000


def cheapest(times):
    """The least cost of cutting a history, and the cost of given cuts."""
    n = len(times)
    ranks = [(sum(u < t for u in times) + (times.count(t) + 1) / 2) / n for t in times]

    def stretch(i, j):
        return 12 * float(np.var(ranks[i:j])) * (j - i)

    best = [-3 * math.log(n)]
    for j in range(1, n + 1):
        best.append(min(best[i] + stretch(i, j) + 3 * math.log(n) for i in range(j)))
    return best[n], lambda cuts: sum(stretch(i, j) for i, j in zip(cuts, cuts[1:] + [n])) + 3 * math.log(n) * (len(cuts) - 1)


def test_run_time_shifts_cost_the_least(spark):
    draw = random.Random(4)
    histories = [[draw.gauss(10, 1) for _ in range(40)] + [draw.gauss(20, 1) for _ in range(30)] + [500.0],
                 [draw.gauss(10, 1) for _ in range(60)], [5.0], [5.0] * 9, [draw.choice([1.0, 2.0, 3.0]) for _ in range(50)]]
    histories += [[draw.gauss(draw.choice([0, 0, 3]) + i // 15, 1) + 20 for i in range(70)] for _ in range(4)]
    rows = [(100 * k + i, None, f"w{k}", "sync", 1, 1, T0 + timedelta(hours=i // 2), t, 1, 1)
            for k, times in enumerate(histories) for i, t in enumerate(times)]
    found = defaultdict(list)
    for r in run_time_shifts(spark.createDataFrame(rows + rows[:5], BENCH_RUNS).repartition(3), 4).collect():
        found[int(r.workload[1:])].append(r)
    for k, times in enumerate(histories):
        stretches = sorted(found[k], key=lambda r: r.first_run_id)
        cuts = [r.first_run_id - 100 * k for r in stretches]
        least, cost = cheapest(times)
        assert cuts[0] == 0 and math.isclose(cost(cuts), least, abs_tol=1e-6)
        assert [r.runs for r in stretches] == [j - i for i, j in zip(cuts, cuts[1:] + [len(times)])]
        assert all(math.isclose(r.median_s, np.median(times[c:c + r.runs])) for r, c in zip(stretches, cuts))
    assert len(found[0]) == 2 and len(found[1]) == 1
    assert run_time_shifts(spark.createDataFrame([], BENCH_RUNS), 2).count() == 0


def test_schedules_are_as_short_as_possible(spark):
    for sizes, at_once in (([9, 1, 1], 2), ([3, 3, 3, 2], 2), ([1] * 25, 10), ([], 3)):
        urls = [(f"http://h{h}.test/{i}", f"h{h}.test") for h, n in enumerate(sizes) for i in range(n)]
        rows = fetch_schedule(spark.createDataFrame(urls, "url string, host string"), at_once, 3).collect()
        assert sorted((r.url, r.host) for r in rows) == sorted(urls)
        assert len({(r.host, r.slot) for r in rows}) == len(rows)
        assert max(Counter(r.slot for r in rows).values(), default=0) <= at_once
        assert len({r.slot for r in rows}) == max(max(sizes, default=0), -(-len(urls) // at_once))


def test_text_of_anchors():
    markup = ('<A href=1>one <b>b&amp;</b><!-- <a href=x> --></A> no <a>nor</a><a title="x > y" href="2">two<script><a href=3></script>'
              '<a href=4>fo<abbr>ur</abbr><p>rest')
    assert anchor_texts(markup) == (["1", "2", "4"], ["one b&", "two", "four" + "rest"])
    assert anchor_texts(None) == (None, None) and anchor_texts("") == ([], [])


def test_link_text_leads(spark, data_dir, scratch):
    folder = f"{scratch}/tables"
    spark.read.parquet(f"{data_dir}/sf0.001/fetches.parquet").write.parquet(f"{folder}/fetches.parquet")
    specs_df(spark, [(1, "", 1, 0, False), (2, "E", 0, 0, True), (3, None, 1, 0, None), (4, "no such text", 1, 0, False)]).write.parquet(
        f"{folder}/crawl_specs.parquet")
    unvisited = {r.url for r in jobs.unvisited_targets(spark, folder).collect()}
    pages = jobs.latest_snapshot(spark, folder).where(
        "error is null and status_code < 400 and html is not null and content_type like '%text/html%'").collect()
    anchors = [(p.url, u, t) for p in pages for hrefs, texts in [anchor_texts(p.html)] for u, t in zip(resolve_all(p.url, hrefs), texts) if u]
    queued = spark.createDataFrame(anchors, "src string, u string, t string").where("u rlike '^[Hh][Tt][Tt][Pp][Ss]?:'").select(
        "src", normalize_url(F.col("u")).alias("u"), "t").collect()
    want = defaultdict(list)
    for spec in spark.read.parquet(f"{folder}/crawl_specs.parquet").where("keyword is not null").collect():
        for src, url, text in queued:
            if url in unvisited and spec.keyword.lower() in text.lower():
                want[spec.crawl_id, url].append(src)
    found = {(r.crawl_id, r.url): (r.links, r.source_pages) for r in jobs.link_text_leads(spark, folder).collect()}
    assert found == {k: (len(v), len(set(v))) for k, v in want.items()} and found


def test_outdated_crawls(spark, tmp_path):
    rows = [fetch_row(1, "http://a.test/", html=page(["http://a.test/b", "http://a.test/c"])),
            fetch_row(2, "http://a.test/b", html=page([], "lumen")), fetch_row(3, "http://a.test/b", html=page([]), minutes=90),
            fetch_row(4, "http://a.test/", html=page(["http://a.test/b", "http://a.test/d"]), minutes=100)]
    specs = spark.createDataFrame([(i, "Lumen", 2, None, "sync", False, 1, T0 + timedelta(minutes=m))
                                   for i, m in enumerate((60, 95, 100, -1))], CRAWL_SPECS)
    starts = starts_df(spark, [(i, "http://a.test/") for i in range(4)])
    fetches = fetches_df(spark, rows + rows[:1])
    then, now = crawls_then_and_now(spark, specs, starts, fetches, str(tmp_path / "drift"))
    key = lambda crawl: sorted((r.crawl_id, r.url, r.depth, r.status_code, r.keyword_found) for r in crawl.collect())
    assert key(now) == key(crawl_snapshot(spark, specs, starts, fetches, str(tmp_path / "plain")))
    found = {(r.crawl_id, r.url[-1]): tuple(r)[2:] for r in crawl_drift(then, now).collect()}
    gone, new = ("lost", 1, None, False, None), ("gained", None, 1, None, False)
    assert found == {(0, "b"): ("changed", 1, 1, True, False), (0, "c"): gone, (0, "d"): new, (1, "c"): gone, (1, "d"): new,
                     (3, "b"): new, (3, "d"): new}
