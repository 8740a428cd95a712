"""Crawl jobs on the stored tables against a plain-Python crawl."""

import collections

import duckdb
import pytest

from arachne.functions.html import text_and_hrefs
from arachne.functions.urls import is_web, normalize, resolve
from arachne.plans import jobs


def _load(folder):
    con = duckdb.connect()
    q = lambda sql: con.execute(sql).fetchall()
    fetches = q(f"SELECT DISTINCT fetch_id, url, fetched_ts, status_code, error, content_type, html "
                f"FROM read_parquet('{folder}/fetches.parquet')")
    specs = q(f"SELECT crawl_id, keyword, max_depth, max_urls, coalesce(parse_error_pages, false) "
              f"FROM read_parquet('{folder}/crawl_specs.parquet')")
    starts = q(f"SELECT crawl_id, url FROM read_parquet('{folder}/crawl_starts.parquet')")
    snap = {}
    for r in fetches:
        if r[1] not in snap or (r[2], r[0]) > (snap[r[1]][2], snap[r[1]][0]):
            snap[r[1]] = r
    return snap, specs, starts, {r[1] for r in fetches}


def _page(snap, url, keyword, per):
    r = snap.get(url)
    if r is None:
        return 404, None, False, []
    _, _, _, status, error, ctype, html = r
    if (error is None and status is not None and html is not None and ctype is not None
            and "text/html" in ctype and (status < 400 or per)):
        text, hrefs = text_and_hrefs(html)
        links = [normalize(a) for a in (resolve(url, h) for h in hrefs) if is_web(a)]
        return status, error, keyword.lower() in text.lower(), links
    return status, error, False, []


def reference(snap, specs, starts, cap=True):
    seeds = collections.defaultdict(set)
    for c, u in starts:
        if u is not None:
            seeds[c].add(u)
    out, cands_log = {}, {}
    for cid, kw, depth, max_urls, per in specs:
        if kw is None or (max_urls is not None and max_urls < 0) or depth < 0:
            continue
        fetched = {}
        cands = set(seeds[cid])
        for d in range(depth):
            cands -= set(fetched)
            if not cands:
                break
            kept = sorted(cands)
            if cap and max_urls:
                kept = kept[:max_urls]
            cands_log[(cid, d)] = (len(cands), len(kept))
            nxt = set()
            for u in kept:
                page = _page(snap, u, kw, per)
                fetched[u] = (d,) + page
                nxt.update(page[3])
            cands = nxt
        for u, v in fetched.items():
            out[(cid, u)] = v
    return out, cands_log


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    snap, specs, starts, stored = _load(folder)
    want, log = reference(snap, specs, starts)
    return folder, snap, specs, starts, stored, want, log


def test_keyword_crawl(spark, case):
    folder, _, _, _, _, want, _ = case
    got = {(r.crawl_id, r.url): (r.depth, r.status_code, r.error, r.keyword_found, r.links)
           for r in jobs.keyword_crawl(spark, folder).collect()}
    assert got == want


def test_crawl_reports(spark, case):
    folder, snap, specs, starts, stored, want, log = case
    depth = collections.Counter((c, v[0]) for (c, _), v in want.items())
    hits = collections.Counter((c, v[0]) for (c, _), v in want.items() if v[3])
    got = {(r.crawl_id, r.depth): (r.pages_crawled, r.keyword_hits)
           for r in jobs.crawl_depth_report(spark, folder).collect()}
    assert got == {k: (n, hits[k]) for k, n in depth.items()}

    valid = [s for s in specs if s[1] is not None and (s[3] is None or s[3] >= 0) and s[2] >= 0]
    totals = {s[0]: (sum(1 for (c, _) in want if c == s[0]),
                     sum(1 for (c, _), v in want.items() if c == s[0] and v[3])) for s in valid}
    assert {r.crawl_id: (r.total_pages, r.total_hits)
            for r in jobs.crawl_totals(spark, folder).collect()} == totals

    cov = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for (c, u), v in want.items():
        x = cov[c]
        x[0] += 1
        x[1] += u in stored
        x[2] += u not in stored
        x[3] += v[2] is not None or (v[1] is not None and v[1] >= 400)
        x[4] += v[3]
    assert {r.crawl_id: (r.pages, r.stored, r.missing, r.failed, r.hits)
            for r in jobs.crawl_coverage(spark, folder).collect()} == {k: tuple(v) for k, v in cov.items()}

    caps = {s[0]: s[3] for s in valid}
    pressure = {k: (n, kept, (n - kept) if caps[k[0]] else 0) for k, (n, kept) in log.items()}
    assert {(r.crawl_id, r.depth): (r.candidates, r.kept, r.cut)
            for r in jobs.cap_pressure(spark, folder).collect()} == pressure

    logs = {k: (v[0], v[1], v[2], v[3], len(v[4])) for k, v in want.items()}
    assert {(r.crawl_id, r.url): (r.depth, r.status_code, r.error, r.keyword_found, r.links_found)
            for r in jobs.crawl_log_rows(spark, folder).collect()} == logs


def test_distances_and_first_frontier(spark, case):
    folder, snap, specs, starts, _, want, _ = case
    dist, _ = reference(snap, specs, starts, cap=False)
    assert {(r.crawl_id, r.url): r.distance for r in jobs.seed_distances(spark, folder).collect()} == \
        {k: v[0] for k, v in dist.items()}
    for k, v in want.items():
        assert v[0] >= dist[k][0]

    two = [s for s in specs if s[2] >= 2]
    want1, _ = reference(snap, [(c, k, 2, u, p) for c, k, d, u, p in two], starts, cap=False)
    frontier = {}
    for c, k, d, u, p in two:
        if k is None or (u is not None and u < 0):
            continue
        level0 = {url for (cc, url), v in want1.items() if cc == c and v[0] == 0}
        cands = sorted({l for (cc, url), v in want1.items() if cc == c and v[0] == 0 for l in v[4]} - level0)
        for rank, url in enumerate(cands, start=1):
            if not u or rank <= u:
                frontier[(c, url)] = rank
    assert {(r.crawl_id, r.url): r.rank for r in jobs.capped_frontier(spark, folder).collect()} == frontier


def test_restart_equals_uninterrupted(spark, case):
    folder, _, _, _, _, want, _ = case
    got = {(r.crawl_id, r.url): (r.depth, r.status_code, r.error, r.keyword_found, r.links)
           for r in jobs.crawl_restart(spark, folder).collect()}
    assert got == want


def test_crawl_entry(spark, case, scratch):
    folder, snap, _, _, _, _, _ = case
    want, _ = reference(snap, [(0, "lumen", 2, 100, False)], [(0, "https://www.hubnest.test/")])
    per_depth = collections.Counter(v[0] for v in want.values())
    hits = collections.Counter(v[0] for v in want.values() if v[3])
    got = {r.depth: (r.pages_crawled, r.keyword_hits)
           for r in jobs.crawl_entry(spark, folder, out_dir=scratch).collect()}
    assert got == {d: (n, hits[d]) for d, n in per_depth.items()}
    assert spark.read.parquet(f"{scratch}/results").count() == len(want)
    with pytest.raises(ValueError):
        jobs.crawl_entry(spark, folder, max_urls=-1, out_dir=f"{scratch}/bad")
    with pytest.raises(ValueError):
        jobs.crawl_entry(spark, folder, max_depth=-1, out_dir=f"{scratch}/bad2")


def test_crawl_entry_text_log(spark, data_dir, scratch):
    jobs.crawl_entry(spark, f"{data_dir}/sf0.01", out_dir=scratch,
                     run_start=__import__("datetime").datetime(2026, 3, 1))
    lines = [r.value for r in spark.read.text(f"{scratch}/log_text/run_ts=2026-03-01_00-00-00").collect()]
    assert lines[0].startswith("[DEPTH 0] Processing ")
    assert lines[-1].startswith("Finished: ") and "| Pages: " in lines[-1]


def test_host_crawl_budget(spark, case):
    folder, _, _, _, _, want, _ = case
    agg = collections.defaultdict(lambda: [0, 0, 0])
    for (c, url), v in want.items():
        host = url.split("://", 1)[1].split("/", 1)[0].split("?", 1)[0].split("#", 1)[0]
        host = host.rsplit("@", 1)[-1].split(":", 1)[0].lower()
        a = agg[(c, host)]
        a[0] += 1
        a[1] += v[3]
        a[2] += v[2] is not None or (v[1] is not None and v[1] >= 400)
    got = {(r.crawl_id, r.host): (r.pages, r.hits, r.failed)
           for r in jobs.host_crawl_budget(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in agg.items()}


def test_crawl_back_links(spark, case):
    folder, _, _, _, _, want, _ = case
    at = {k: v[0] for k, v in want.items()}
    agg = collections.defaultdict(lambda: [0, 0, 0, 0])
    for (c, _), v in want.items():
        for link in v[4]:
            a = agg[(c, v[0])]
            a[0] += 1
            d = at.get((c, link))
            a[1] += d is not None and d < v[0]
            a[2] += d is not None and d == v[0]
            a[3] += d is None
    got = {(r.crawl_id, r.depth): (r.links, r.back_links, r.same_depth_links, r.unfetched_links)
           for r in jobs.crawl_back_links(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in agg.items() if v[0]}


def test_crawl_host_spread(spark, case):
    folder, _, _, _, _, want, _ = case
    per = collections.defaultdict(collections.Counter)
    for (c, url), v in want.items():
        host = url.split("://", 1)[1].split("/", 1)[0].split("?", 1)[0].split("#", 1)[0]
        per[(c, v[0])][host.rsplit("@", 1)[-1].split(":", 1)[0].lower()] += 1
    expected = {k: (sum(h.values()), len(h), max(h.values()), max(h.values()) / sum(h.values()))
                for k, h in per.items()}
    got = {(r.crawl_id, r.depth): (r.pages, r.hosts, r.top_host_pages, r.top_host_share)
           for r in jobs.crawl_host_spread(spark, folder).collect()}
    assert got == expected


def test_crawl_keyword_yield(spark, case):
    folder, _, specs, _, _, want, _ = case
    caps = {s[0]: (s[3] if s[3] else None) for s in specs}
    pages = collections.Counter((c, v[0]) for (c, _), v in want.items())
    hits = collections.Counter((c, v[0]) for (c, _), v in want.items() if v[3])
    expected = {k: (n, hits[k], hits[k] / n, caps[k[0]], (n / caps[k[0]]) if caps[k[0]] else None)
                for k, n in pages.items()}
    got = {(r.crawl_id, r.depth): (r.pages_crawled, r.keyword_hits, r.hit_rate, r.max_urls, r.cap_fill)
           for r in jobs.crawl_keyword_yield(spark, folder).collect()}
    assert got == expected


def test_crawl_revisit_cost(spark, case):
    folder, snap, specs, starts, _, want, _ = case
    seeds = collections.defaultdict(set)
    for c, u in starts:
        if u is not None:
            seeds[c].add(u)
    expected = {}
    for cid, kw, depth, max_urls, per in specs:
        if kw is None or (max_urls is not None and max_urls < 0) or depth < 0:
            continue
        fetched, first_cut = {}, {}
        cands = set(seeds[cid])
        for d in range(depth):
            cands -= set(fetched)
            if not cands:
                break
            kept = sorted(cands)[:max_urls] if max_urls else sorted(cands)
            for u in cands - set(kept):
                first_cut.setdefault(u, d)
            nxt = set()
            for u in kept:
                fetched[u] = d
                nxt.update(want[(cid, u)][4])
            cands = nxt
        for u, d in first_cut.items():
            if u in fetched:
                expected[(cid, u)] = (d, fetched[u], fetched[u] - d)
    got = {(r.crawl_id, r.url): (r.cut_depth, r.fetched_depth, r.delay)
           for r in jobs.crawl_revisit_cost(spark, folder).collect()}
    assert got == expected
