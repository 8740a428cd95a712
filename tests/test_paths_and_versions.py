"""Crawl paths, the shared cap, page versions and live crawls over small
invented webs."""

from pyspark.sql import functions as F

from arachne.operators import frontier
from arachne.plans import jobs
from helpers import fetch_row, fetches_df, graph_fetches, page, runs_df, specs_df, starts_df


def _folder(tmp_path, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_paths_follow_the_first_linking_page(spark, tmp_path):
    edges = [("a", "c"), ("a", "b"), ("b", "d"), ("c", "d"), ("d", "a"), ("d", "e")]
    folder = _folder(tmp_path, fetches=graph_fetches(spark, edges), crawl_specs=specs_df(spark, [(1, "x", 4, None, False)]),
                     crawl_starts=starts_df(spark, [(1, "http://g.test/a")]))
    paths = {r.url[-1]: "".join(u[-1] for u in r.path) for r in jobs.crawl_paths(spark, folder).collect()}
    assert paths == {"a": "a", "b": "ab", "c": "ac", "d": "abd", "e": "abde"}


def test_hosts_take_turns_under_the_cap(spark):
    urls = [f"http://{h}/{i}" for h, n in (("a.test", 5), ("B.test", 2), ("c.test", 1)) for i in range(n)] + ["odd"]
    found = spark.createDataFrame([(c, u) for c in (1, 2) for u in urls], "crawl_id long, url string")
    caps = spark.createDataFrame([(1, 6), (2, 0)], "crawl_id long, max_urls int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = frontier.share_frontier(found, caps).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    kept = [r.url for r in sorted((r for r in rows if r.crawl_id == 1), key=lambda r: r.rank)]
    assert kept == ["http://B.test/0", "http://a.test/0", "http://c.test/0", "odd", "http://B.test/1", "http://a.test/1"]
    assert sorted(r.url for r in rows if r.crawl_id == 2) == sorted(urls)


def test_versions_are_compared_with_the_one_before(spark, tmp_path):
    u = "http://g.test/p"
    rows = [fetch_row(1, u, html=page(["http://g.test/x", "http://g.test/y"], "old")),
            fetch_row(2, u, status=500, html=page([]), minutes=1),
            fetch_row(4, u, html=page(["http://g.test/z", "http://g.test/y"], "old"), minutes=2),
            fetch_row(3, u, html=page(["http://g.test/z", "http://g.test/y"], "new"), minutes=3)]
    folder = _folder(tmp_path, fetches=fetches_df(spark, rows + rows[:1]))
    found = {r.fetch_id: tuple(r)[2:] for r in jobs.page_changes(spark, folder).collect()}
    assert found == {4: (1, False, ["http://g.test/z"], ["http://g.test/x"]), 3: (4, True, [], [])}


def test_refusals_span_hours(spark, tmp_path):
    rows = [fetch_row(i, "http://g.test/p", status=s, minutes=m) for i, (s, m) in enumerate(
        [(200, 58.5), (429, 59), (429, 125), (None, 126), (429, 190), (200, 190.5), (429, 240), (429, 300)])]
    folder = _folder(tmp_path, fetches=fetches_df(spark, rows))
    found = {r.first_fetch_id: (r.refused, r.recovered_ts is not None, r.fetches_before)
             for r in jobs.rate_limit_episodes(spark, folder).collect()}
    assert found == {1: (3, True, 1), 6: (2, False, 0)}


def test_fit_of_serial_and_parallel_time(spark, tmp_path):
    runs = runs_df(spark, [(1, "w", "sync", 1, 1, 10.0, 1, 1), (2, "w", "sync", 2, 1, 6.0, 1, 1),
                           (3, "w", "sync", 4, 1, 4.0, 1, 1), (4, "v", "sync", 1, 1, 4.0, 1, 1)])
    row, = jobs.amdahl_fit(spark, _folder(tmp_path, bench_runs=runs)).collect()
    assert [round(x, 9) for x in (row.serial_s, row.parallel_s, row.serial_fraction, row.r_squared)] == [2, 8, 0.2, 1]


def test_live_crawl_records_what_it_fetched(spark, tmp_path):
    web = graph_fetches(spark, [("a", "b"), ("b", "c")]).select("url", "status_code", "error", "content_type", "html")
    folder = _folder(tmp_path, crawl_specs=specs_df(spark, [(1, "x", 2, None, False)]),
                     crawl_starts=starts_df(spark, [(1, "http://g.test/a")]))
    crawl = jobs.live_crawl(spark, folder, lambda urls: urls.join(web, "url"), f"{tmp_path}/work")
    assert sorted((r.url[-1], r.depth) for r in crawl.collect()) == [("a", 0), ("b", 1)]
    assert spark.read.parquet(f"{tmp_path}/work/responses/*").count() == 2


def test_cap_spreads_one_large_crawl_without_broadcasts(spark):
    found = spark.range(20_000).select(F.lit(1).alias("crawl_id"), F.concat(F.lit("http://h.test/"), "id").alias("url"))
    caps = spark.createDataFrame([(1, 0)], "crawl_id int, max_urls int")
    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in off}
    try:
        for k, v in off.items():
            spark.conf.set(k, v)
        tasks = frontier.cap_frontier(found, caps).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert max(r["count"] for r in tasks) < 10_000
