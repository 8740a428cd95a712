import math
import sys
import threading
import time
from datetime import datetime, timezone

from pyspark import cloudpickle
from arachne.sources import fetch as http
from helpers import runs_df


def sample_runs(spark):
    return runs_df(spark, [
        (1, "w", "sync", 1, 1, 10.125, 50, 5), (2, "w", "sync", 1, 2, 10.0, 50, 5),
        (3, "w", "sync", 2, 1, 0.0, 50, 5), (4, "w", "async", 1, 1, 2.5, 50, None),
    ])


def _write_batches(spark, folder, batches, schema, first=0):
    for i, rows in enumerate(batches, start=first):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


# Workers cannot import this test module, so its transport class travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeTransport:
    """Answers from a dict, counting requests in flight; the hosts are made up."""

    def __init__(self, pages, delay=0.02):
        self.pages, self.delay = pages, delay
        self.lock = threading.Lock()
        self.active = self.peak = 0

    def __getstate__(self):
        return {"pages": self.pages, "delay": self.delay}

    def __setstate__(self, state):
        self.__init__(state["pages"], state["delay"])

    def __call__(self, url, timeout):
        with self.lock:
            self.active += 1
            self.peak = max(self.peak, self.active)
        try:
            time.sleep(self.delay)
            if url not in self.pages:
                raise ConnectionError(url)
            return 200, "text/html", self.pages[url]
        finally:
            with self.lock:
                self.active -= 1


def test_fetch_modes_give_same_rows(spark):
    urls = [f"http://f.test/{i}" for i in range(40)]
    transport = FakeTransport({u: f"<p>{u}</p>" for u in urls[:30]})
    frontier = spark.createDataFrame([(u,) for u in urls], "url string")
    seq = sorted(tuple(r) for r in http.fetch_pages(frontier, transport, partitions=2).collect())
    conc = sorted(tuple(r) for r in http.fetch_pages_concurrent(frontier, transport, partitions=2).collect())
    assert seq == conc and len(seq) == 40
    errors = [r for r in seq if r[2] is not None]
    assert len(errors) == 10 and all(r[1] is None and r[2] == "ConnectionError" for r in errors)


def test_requests_in_flight_are_bounded(spark):
    class Counting(FakeTransport):
        def __call__(self, url, timeout):
            status, kind, _ = super().__call__(url, timeout)
            return status, kind, str(self.peak)

    urls = [f"http://f.test/{i}" for i in range(120)]
    frontier = spark.createDataFrame([(u,) for u in urls], "url string")
    for most in (1, 10):
        rows = http.fetch_pages(frontier, Counting(dict.fromkeys(urls, "")), max_concurrent=most, partitions=1).collect()
        assert len(rows) == 120 and max(int(r.html) for r in rows) == most


def test_crawl_over_live_fetcher(spark):
    from arachne.plans import storage
    from arachne.plans.crawl import run_crawl
    from helpers import page, specs_df, starts_df

    site = {"http://l.test/": page(["/a", "/b"], "root"),
            "http://l.test/a": page(["/c"], "has needle"),
            "http://l.test/b": page([], "none")}
    fetcher = http.http_fetcher(FakeTransport(site, delay=0.0), partitions=2)
    specs = specs_df(spark, [(1, "NEEDLE", 3, None, False)])
    starts = starts_df(spark, [(1, "http://l.test/")])
    rows = {r.url: r for r in run_crawl(spark, specs, starts, fetcher,
                                        storage.new_work_dir(spark, "live")).collect()}
    assert set(rows) == {"http://l.test/", "http://l.test/a", "http://l.test/b", "http://l.test/c"}
    assert rows["http://l.test/a"].keyword_found and rows["http://l.test/c"].error == "ConnectionError"
    assert rows["http://l.test/c"].depth == 2


def test_standard_library_transport_records_failures():
    # A made-up host under a reserved suffix: resolution fails without a request.
    row = http._fetch_one(http.urllib_transport(), "http://nothing.invalid/", 2.0)
    assert row["status_code"] is None and row["error"] in ("URLError", "TimeoutError", "OSError")
    bad = http._fetch_one(http.urllib_transport(), " not a url", 2.0)
    assert bad["error"] is not None and bad["html"] is None
