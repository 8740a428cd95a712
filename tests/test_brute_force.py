"""Jobs without a SQL statement, against plain-Python recomputation over
the same tables."""

import collections

import duckdb
import pytest

from arachne.functions.html import anchor_hrefs, text_and_hrefs, visible_text
from arachne.functions.urls import is_web, normalize, resolve
from arachne.plans import jobs

SCALES = ["sf0.01", "odd"]


def _fetch_rows(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT DISTINCT fetch_id, url, host, fetched_ts, status_code, error, content_type, html "
        f"FROM read_parquet('{folder}/fetches.parquet')").fetchall()


def _snapshot(rows):
    best = {}
    for r in rows:
        key = (r[3], r[0])
        if r[1] not in best or key > (best[r[1]][3], best[r[1]][0]):
            best[r[1]] = r
    return best


def _analysis(snap, keyword="lumen", per=False):
    out = {}
    for url, (fid, _, host, _, status, error, ctype, html) in snap.items():
        parsed = (error is None and status is not None and html is not None
                  and ctype is not None and "text/html" in ctype and (status < 400 or per))
        if parsed:
            text, hrefs = text_and_hrefs(html)
            links = [normalize(a) for a in (resolve(url, h) for h in hrefs) if is_web(a)]
            out[url] = (status, error, keyword.lower() in text.lower(), links, host)
        else:
            out[url] = (status, error, False, [], host)
    return out


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    rows = _fetch_rows(folder)
    snap = _snapshot(rows)
    return folder, rows, snap, _analysis(snap)


def test_page_analysis(spark, case):
    folder, _, _, want = case
    got = {r.url: (r.status_code, r.error, r.keyword_found, r.links)
           for r in jobs.page_analysis(spark, folder).collect()}
    assert got == {u: v[:4] for u, v in want.items()}


def test_link_reports(spark, case):
    folder, rows, snap, pages = case
    edges = [(u, i, d) for u, v in pages.items() for i, d in enumerate(v[3])]
    assert sorted(tuple(r) for r in jobs.level_edges(spark, folder).collect()) == sorted(edges)

    stored = {r[1] for r in rows}
    inl = collections.defaultdict(lambda: [set(), 0])
    for s, _, d in edges:
        inl[d][0].add(s)
        inl[d][1] += 1
    got = {r.url: (r.source_pages, r.links, r.stored) for r in jobs.inlink_counts(spark, folder).collect()}
    assert got == {d: (len(v[0]), v[1], d in stored) for d, v in inl.items()}

    unvisited = {d: v[1] for d, v in inl.items() if d not in stored}
    assert {r.url: r.inlinks for r in jobs.unvisited_targets(spark, folder).collect()} == unvisited
    assert {r.url for r in jobs.distinct_links(spark, folder).collect()} == set(inl)

    out = {u: (len(v[3]), len(set(v[3])), sum(1 for d in v[3] if d not in stored))
           for u, v in pages.items()}
    got = {r.url: (r.links_found, r.distinct_targets, r.dangling)
           for r in jobs.outlink_counts(spark, folder).collect()}
    assert got == out


def test_broken_links(spark, case):
    folder, _, snap, pages = case
    want = {}
    for s, v in pages.items():
        if v[0] is None or v[0] >= 400:
            continue
        for d in v[3]:
            t = snap.get(d)
            if t is None:
                want[(s, d)] = ("missing", None)
            elif t[5] is not None:
                want[(s, d)] = ("error", None)
            elif t[4] is not None and t[4] >= 400:
                want[(s, d)] = ("status", t[4])
    got = {(r.src_url, r.dst_url): (r.reason, r.target_status)
           for r in jobs.broken_links(spark, folder).collect()}
    assert got == want


def _host(url):
    auth = url.split("://", 1)[1].split("/", 1)[0].split("?", 1)[0].split("#", 1)[0]
    hp = auth.rsplit("@", 1)[-1]
    return (hp[:hp.index("]") + 1] if hp.startswith("[") else hp.split(":", 1)[0]).lower()


def test_host_graph_and_estimates(spark, case):
    folder, _, _, pages = case
    agg = collections.defaultdict(lambda: [0, set(), set()])
    per_host = collections.defaultdict(set)
    for s, v in pages.items():
        for d in v[3]:
            a = agg[(_host(s), _host(d))]
            a[0] += 1
            a[1].add(s)
            a[2].add(d)
            per_host[_host(s)].add(d)
    got = {(r.src_host, r.dst_host): (r.links, r.source_pages, r.target_urls)
           for r in jobs.host_link_graph(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1]), len(v[2])) for k, v in agg.items()}
    est = {r.src_host: r.approx_targets for r in jobs.approx_distinct_targets(spark, folder).collect()}
    assert set(est) == set(per_host)
    for h, targets in per_host.items():
        n = len(targets)
        if n <= 100:
            assert est[h] == n
        else:
            assert abs(est[h] - n) <= 0.25 * n


def test_keyword_reports(spark, case):
    folder, _, snap, pages = case
    got = {r.url: r.keyword_found for r in jobs.keyword_match(spark, folder).collect()}
    assert got == {u: v[2] for u, v in pages.items()}
    hosts = collections.defaultdict(lambda: [0, 0, 0])
    for u, (fid, _, host, _, status, error, ctype, html) in snap.items():
        h = hosts[host.lower()]
        h[0] += 1
        if (error is None and status is not None and html is not None and ctype is not None
                and "text/html" in ctype and status < 400):
            h[1] += 1
        h[2] += pages[u][2]
    got = {r.host: (r.pages, r.parsed_pages, r.hits, r.hit_rate)
           for r in jobs.keyword_hits_by_host(spark, folder).collect()}
    assert got == {k: (a, b, c, (c / b if b else None)) for k, (a, b, c) in hosts.items()}


def test_keyword_pages(spark, case, data_dir):
    folder, _, snap, _ = case
    specs = duckdb.connect().execute(
        f"SELECT crawl_id, keyword, coalesce(parse_error_pages, false) "
        f"FROM read_parquet('{folder}/crawl_specs.parquet') WHERE keyword IS NOT NULL").fetchall()
    want = set()
    for cid, kw, per in specs:
        for u, (fid, _, host, _, status, error, ctype, html) in snap.items():
            if (error is None and status is not None and html is not None and ctype is not None
                    and "text/html" in ctype and (status < 400 or per)
                    and kw.lower() in visible_text(html).lower()):
                want.add((cid, u))
    assert {(r.crawl_id, r.url) for r in jobs.keyword_pages(spark, folder).collect()} == want


def test_per_fetch_link_jobs(spark, case):
    folder, rows, _, _ = case
    bodies = {r[0]: (r[1], r[7]) for r in rows if r[7] is not None}
    assert {r.fetch_id: r.text for r in jobs.page_text(spark, folder).collect()} == \
        {f: visible_text(h) for f, (_, h) in bodies.items()}
    hrefs = {(f, i): h for f, (_, html) in bodies.items() for i, h in enumerate(anchor_hrefs(html))}
    assert {(r.fetch_id, r.pos): r.href for r in jobs.page_links(spark, folder).collect()} == hrefs
    resolved = {k: resolve(bodies[k[0]][0], h) for k, h in hrefs.items()}
    assert {(r.fetch_id, r.pos): r.abs_url for r in jobs.resolved_links(spark, folder).collect()} == resolved
    web = {k: a for k, a in resolved.items() if is_web(a)}
    assert {(r.fetch_id, r.pos): r.abs_url for r in jobs.web_links(spark, folder).collect()} == web
    assert {(r.fetch_id, r.pos): r.dst_url for r in jobs.normalized_links(spark, folder).collect()} == \
        {k: normalize(a) for k, a in web.items()}
