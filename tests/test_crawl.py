from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from arachne.operators import frontier
from arachne.plans.crawl import crawl_snapshot, run_crawl, SnapshotFetcher
from arachne.plans import storage
from helpers import graph_fetches, specs_df, starts_df

EDGES = [("a", "a"), ("a", "b"), ("a", "c"), ("a", "d"), ("b", "a"), ("b", "d"), ("c", "e")]


def levels(spark, max_depth, max_urls, edges=EDGES, seeds=("a",)):
    fetches = graph_fetches(spark, edges)
    specs = specs_df(spark, [(1, "x", max_depth, max_urls, False)])
    starts = starts_df(spark, [(1, f"http://g.test/{s}") for s in seeds])
    rows = crawl_snapshot(spark, specs, starts, fetches).collect()
    out = defaultdict(list)
    for r in rows:
        out[r.depth].append(r.url.rsplit("/", 1)[1])
    return [sorted(out[d]) for d in sorted(out)]


def test_graph_levels(spark):
    assert levels(spark, 0, None) == []
    assert levels(spark, 2, None) == [["a"], ["b", "c", "d"]]
    assert levels(spark, 9, None) == [["a"], ["b", "c", "d"], ["e"]]
    assert levels(spark, 9, 2) == [["a"], ["b", "c"], ["d", "e"]]
    assert levels(spark, 9, 1) == [["a"], ["b"], ["d"]]


def reference_crawl(edges, seeds, max_depth, max_urls):
    """Level-by-level crawl written plainly, as the test's oracle."""
    out_links = defaultdict(list)
    for a, b in edges:
        out_links[a].append(b)
    fetched = {}
    candidates = set(seeds)
    for d in range(max_depth):
        candidates -= set(fetched)
        if not candidates:
            break
        kept = sorted(candidates, key=lambda n: f"http://g.test/{n}")
        if max_urls:
            kept = kept[:max_urls]
        for n in kept:
            fetched[n] = d
        candidates = {b for n in kept for b in out_links.get(n, [])}
    return fetched


node = st.sampled_from(list("abcdefghij"))


@settings(max_examples=6, deadline=None)
@given(edges=st.lists(st.tuples(node, node), min_size=1, max_size=25),
       max_depth=st.integers(0, 4), max_urls=st.sampled_from([None, 0, 1, 2, 3]))
def test_crawl_matches_reference(spark, edges, max_depth, max_urls):
    seeds = [edges[0][0]]
    fetches = graph_fetches(spark, edges)
    specs = specs_df(spark, [(7, "x", max_depth, max_urls, False)])
    starts = starts_df(spark, [(7, f"http://g.test/{s}") for s in seeds])
    got = {r.url.rsplit("/", 1)[1]: r.depth
           for r in crawl_snapshot(spark, specs, starts, fetches).collect()}
    assert got == reference_crawl(edges, seeds, max_depth, max_urls)


def test_missing_pages_errors_and_keyword(spark):
    from helpers import fetch_row, fetches_df, page
    rows = [
        fetch_row(1, "http://s.test/", html=page(["/ok", "/gone", "/err", "/pdf", "/e404"], "Start")),
        fetch_row(2, "http://s.test/ok", html=page([], "has the WORD here")),
        fetch_row(3, "http://s.test/err", status=None, error="ConnectionError", ctype=None),
        fetch_row(4, "http://s.test/pdf", ctype="application/pdf", html=page([], "word")),
        fetch_row(5, "http://s.test/e404", status=404, html=page(["/deep"], "word")),
        fetch_row(6, "http://s.test/deep", html=page([], "word")),
    ]
    fetches = fetches_df(spark, rows)
    specs = specs_df(spark, [(1, "word", 3, None, False), (2, "word", 3, None, True)])
    starts = starts_df(spark, [(1, "http://s.test/"), (2, "http://s.test/"), (2, None)])
    got = {(r.crawl_id, r.url): r for r in crawl_snapshot(spark, specs, starts, fetches).collect()}
    assert got[(1, "http://s.test/gone")].status_code == 404
    assert got[(1, "http://s.test/err")].error == "ConnectionError"
    assert got[(1, "http://s.test/ok")].keyword_found
    assert not got[(1, "http://s.test/pdf")].keyword_found
    assert not got[(1, "http://s.test/e404")].keyword_found
    assert (1, "http://s.test/deep") not in got
    assert got[(2, "http://s.test/e404")].keyword_found
    assert got[(2, "http://s.test/deep")].depth == 2
    assert got[(1, "http://s.test/")].links == [
        "http://s.test/ok", "http://s.test/gone", "http://s.test/err",
        "http://s.test/pdf", "http://s.test/e404"]


def test_restart_resumes_and_matches(spark):
    fetches = graph_fetches(spark, EDGES)
    specs = specs_df(spark, [(1, "x", 9, None, False)])
    starts = starts_df(spark, [(1, "http://g.test/a")])
    work = storage.new_work_dir(spark, "test-restart")
    fetcher = SnapshotFetcher.materialized(spark, fetches, f"{work}/index")
    partial = run_crawl(spark, specs, starts, fetcher, work, max_levels=1).collect()
    assert [r.url for r in partial] == ["http://g.test/a"]

    calls = []

    def counting(urls):
        calls.append(1)
        return fetcher(urls)

    full = run_crawl(spark, specs, starts, counting, work)
    assert len(calls) == 2  # levels 1 and 2; level 0 was committed before the stop
    clean = crawl_snapshot(spark, specs, starts, fetches)
    key = lambda r: (r.crawl_id, r.url)
    assert sorted(full.collect(), key=key) == sorted(clean.collect(), key=key)


def test_cap_is_exact_with_many_buckets(spark):
    cands = spark.createDataFrame([(1, f"u{i:03d}") for i in range(200)] +
                                  [(2, f"v{i:03d}") for i in range(5)], "crawl_id bigint, url string")
    caps = spark.createDataFrame([(1, 7), (2, None)], "crawl_id bigint, max_urls int")
    kept = frontier.cap_frontier(cands, caps, salt_buckets=16).collect()
    one = sorted((r.url, r.rank) for r in kept if r.crawl_id == 1)
    assert one == [(f"u{i:03d}", i + 1) for i in range(7)]
    assert len([r for r in kept if r.crawl_id == 2]) == 5


def test_rank_in_order(spark):
    rows = spark.createDataFrame([(1, f"k{i:04d}") for i in range(300)] + [(2, "z")],
                                 "g bigint, url string")
    got = {(r.g, r.url): r.rank for r in frontier.rank_in_order(rows, "g", "url", 5).collect()}
    assert got[(1, "k0000")] == 1 and got[(1, "k0299")] == 300 and got[(2, "z")] == 1
    assert sorted(v for (g, _), v in got.items() if g == 1) == list(range(1, 301))


def test_spec_rejections(spark):
    specs = specs_df(spark, [(1, None, 2, 1, None), (2, "k", 2, -1, None), (3, "k", -1, 1, None),
                             (4, "k", 1, None, None), (5, " ", 0, 0, None)])
    starts = starts_df(spark, [(1, "u"), (2, "u"), (3, "u"), (4, None), (5, "u")])
    got = {r.crawl_id: r.reason for r in frontier.spec_rejections(specs, starts).collect()}
    assert got == {1: "null_keyword", 2: "negative_max_urls", 3: "negative_max_depth",
                   4: "no_start_url"}


def test_distances_mode_records_last_level_unfetched(spark):
    fetches = graph_fetches(spark, EDGES)
    specs = specs_df(spark, [(1, "x", 2, 1, False), (2, "x", 3, None, False)])
    starts = starts_df(spark, [(1, "http://g.test/a"), (2, "http://g.test/a")])
    rows = crawl_snapshot(spark, specs, starts, fetches, cap=False, distances_only=True).collect()
    got = {(r.crawl_id, r.url.rsplit("/", 1)[1]): (r.depth, r.status_code) for r in rows}
    assert {k: v[0] for k, v in got.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): 1, (1, "d"): 1,
        (2, "a"): 0, (2, "b"): 1, (2, "c"): 1, (2, "d"): 1, (2, "e"): 2}
    assert got[(1, "b")][1] is None and got[(2, "b")][1] == 200 and got[(2, "e")][1] is None
