"""Jobs called again with a folder that they have used. Pages are made up."""

from datetime import datetime, timezone

import pytest

from arachne.plans import jobs, storage
from arachne.plans.snapshot_table import read_snapshot, upsert_snapshot
from helpers import fetch_row, fetches_df, graph_fetches, specs_df, starts_df

START = datetime(2026, 3, 5, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("web"))
    graph_fetches(spark, [("a", "b"), ("b", "c"), ("x", "y")], {"b": "lumen", "y": "other"}).write.parquet(f"{root}/fetches.parquet")
    specs_df(spark, [(1, "lumen", 2, None, False)]).write.parquet(f"{root}/crawl_specs.parquet")
    starts_df(spark, [(1, "http://g.test/a")]).write.parquet(f"{root}/crawl_starts.parquet")
    return root


def test_crawls_in_one_folder_stay_apart(spark, folder, scratch):
    def crawl(page, keyword, depth, start=START):
        found = jobs.crawl_entry(spark, folder, f"http://g.test/{page}", keyword, depth, out_dir=scratch, run_start=start)
        return sorted(map(tuple, found.collect()))

    first = [(0, 1, 0), (1, 1, 1)]
    assert crawl("a", "lumen", 2) == first
    assert crawl("x", "other", 1) == [(0, 1, 0)]
    assert crawl("a", "lumen", 2) == first
    assert crawl("a", "lumen", 0) == []


def test_keyword_crawl_can_run_again(spark, folder, scratch):
    first = sorted(map(repr, jobs.keyword_crawl(spark, folder, scratch).collect()))
    assert sorted(map(repr, jobs.keyword_crawl(spark, folder, scratch).collect())) == first != []


def test_upserts_write_only_their_batch(spark, scratch):
    table = f"{scratch}/table"
    upsert_snapshot(spark, fetches_df(spark, [fetch_row(i, f"http://a.test/{i}") for i in range(20)]), table)
    before = set(storage.list_dirs(spark, table))
    upsert_snapshot(spark, fetches_df(spark, [fetch_row(30, "http://a.test/3", status=404, minutes=1)]), table)
    added, = set(storage.list_dirs(spark, table)) - before
    assert spark.read.parquet(f"{table}/{added}").count() == 1
    got = {r.url: r.fetch_id for r in read_snapshot(spark, table).collect()}
    assert got == {f"http://a.test/{i}": 30 if i == 3 else i for i in range(20)}


def test_reports_share_a_stored_crawl(spark, folder, scratch, monkeypatch):
    crawl = jobs.keyword_crawl(spark, folder, scratch)
    reports = (jobs.crawl_depth_report, jobs.crawl_totals, jobs.crawl_results, jobs.crawl_log_rows, jobs.crawl_coverage,
               jobs.crawl_back_links, jobs.host_crawl_budget, jobs.crawl_host_spread, jobs.crawl_keyword_yield,
               jobs.crawl_revisit_cost, jobs.cap_pressure, jobs.crawl_paths)
    fresh = [sorted(map(repr, report(spark, folder).collect())) for report in reports]
    monkeypatch.setattr(jobs, "crawl_snapshot", None)
    assert [sorted(map(repr, report(spark, folder, crawl).collect())) for report in reports] == fresh
