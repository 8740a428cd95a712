"""Builders of small tables for tests. Hosts and pages are made up."""

from datetime import datetime, timedelta, timezone

from arachne.schemas import BENCH_RUNS, CRAWL_SPECS, CRAWL_STARTS, FETCHES

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def page(links, text="plain words"):
    anchors = "".join(f'<a href="{u}">l</a>' for u in links)
    return f"<html><body><p>{text}</p>{anchors}</body></html>"


def fetch_row(fetch_id, url, status=200, error=None, ctype="text/html; charset=utf-8",
              html=None, minutes=0, late_minutes=0, host=None):
    ts = T0 + timedelta(minutes=minutes)
    return (fetch_id, url, host or url.split("/")[2], ts, ts + timedelta(minutes=late_minutes),
            status, error, ctype, html)


def fetches_df(spark, rows):
    return spark.createDataFrame(rows, FETCHES)


def specs_df(spark, rows):
    """rows: (crawl_id, keyword, max_depth, max_urls, parse_error_pages)."""
    full = [(c, k, d, u, "sync", p, 1, T0) for c, k, d, u, p in rows]
    return spark.createDataFrame(full, CRAWL_SPECS)


def starts_df(spark, rows):
    return spark.createDataFrame([(c, u, T0) for c, u in rows], CRAWL_STARTS)


def runs_df(spark, rows):
    """rows: (run_id, workload, mode, cores, run, elapsed_s, pages, hits)."""
    full = [(r, None, w, m, c, n, T0, e, p, h) for r, w, m, c, n, e, p, h in rows]
    return spark.createDataFrame(full, BENCH_RUNS)


def graph_fetches(spark, edges, words=None):
    """A stored web where node ``x`` is ``http://g.test/x``."""
    words = words or {}
    nodes = sorted({n for e in edges for n in e})
    rows = []
    for i, n in enumerate(nodes):
        out = [f"http://g.test/{b}" for a, b in edges if a == n]
        rows.append(fetch_row(i, f"http://g.test/{n}", html=page(out, words.get(n, "plain"))))
    return fetches_df(spark, rows)
