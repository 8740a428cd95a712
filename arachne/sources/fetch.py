"""Live HTTP fetching of a frontier, one row out per URL in.

Each task fetches its share of the frontier with a pluggable transport,
sequentially or with a bounded pool of requests in flight. A failed fetch
is a row naming the exception class, never a lost URL. There is no retry;
Spark's task retries make fetching at-least-once.

Requests in flight across the cluster are at most
``partitions x max_concurrent``; size both with the target sites in mind.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame

from arachne.schemas import RESPONSE

USER_AGENT = "arachne-crawler/0.1"

# transport(url, timeout_s) -> (status_code, content_type, body or None)
Transport = Callable[[str, float], tuple]


def _is_text(content_type: str | None) -> bool:
    ct = (content_type or "").lower()
    return "html" in ct or ct.startswith("text/")


def requests_transport() -> Transport:
    """GET with the ``requests`` library: redirects followed, one
    connection pool per worker thread, undecodable bytes replaced."""
    import requests

    local = threading.local()

    def get(url: str, timeout_s: float):
        session = getattr(local, "session", None)
        if session is None:
            session = local.session = requests.Session()
        r = session.get(url, timeout=timeout_s, headers={"User-Agent": USER_AGENT})
        ctype = r.headers.get("Content-Type")
        body = None
        if _is_text(ctype) and r.content:
            body = r.content.decode(r.encoding or "utf-8", errors="replace")
        return r.status_code, ctype, body

    return get


def urllib_transport() -> Transport:
    """GET with the standard library: redirects followed; an HTTP error
    status is a response, not an exception."""
    import urllib.error
    import urllib.request

    def get(url: str, timeout_s: float):
        req = urllib.request.Request(url, headers={"User-Agent": USER_AGENT})
        try:
            resp = urllib.request.urlopen(req, timeout=timeout_s)
        except urllib.error.HTTPError as err:
            resp = err
        with resp:
            ctype = resp.headers.get("Content-Type")
            raw = resp.read()
        charset = resp.headers.get_content_charset() or "utf-8"
        body = raw.decode(charset, errors="replace") if _is_text(ctype) and raw else None
        return resp.status, ctype, body

    return get


def default_transport() -> Transport:
    """``requests`` when installed, else the standard library."""
    try:
        return requests_transport()
    except ImportError:
        return urllib_transport()


#: Pages that leave a task together; bounds the bodies it holds.
_SLICE = 50


def _fetch_one(transport: Transport, url: str, timeout_s: float) -> dict:
    try:
        status, ctype, body = transport(url, timeout_s)
        return {"url": url, "status_code": int(status), "error": None,
                "content_type": ctype, "html": body}
    except Exception as exc:
        return {"url": url, "status_code": None, "error": type(exc).__name__,
                "content_type": None, "html": None}


def fetch_pages(frontier: DataFrame, transport: Transport | None = None,
                timeout_s: float = 10.0, max_concurrent: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Fetch every ``url`` of ``frontier`` over HTTP: ``url, status_code,
    error, content_type, html``, one row per input row.

    With ``max_concurrent > 1`` each task keeps that many requests in flight
    on a thread pool; the rows are the same as with sequential fetching.
    Empty partitions fetch nothing. ``partitions`` defaults to the
    cluster's default parallelism.
    """
    make_transport = transport

    def fetch_partition(batches):
        get = make_transport or default_transport()
        pool = ThreadPoolExecutor(max_concurrent) if max_concurrent > 1 else None
        try:
            for pdf in batches:
                for at in range(0, len(pdf), _SLICE):
                    urls = pdf["url"].iloc[at:at + _SLICE].tolist()
                    rows = list((pool.map if pool else map)(lambda u: _fetch_one(get, u, timeout_s), urls))
                    out = pd.DataFrame(rows, columns=RESPONSE.fieldNames())
                    out["status_code"] = out["status_code"].astype("Int32")
                    yield out
        finally:
            if pool is not None:
                pool.shutdown(wait=True)

    # Fetching is I/O-bound: spread the frontier over every core (or the
    # given number of tasks) instead of sizing tasks by bytes.
    n = partitions or frontier.sparkSession.sparkContext.defaultParallelism
    return frontier.select("url").repartition(n).mapInPandas(fetch_partition, RESPONSE)


def fetch_pages_concurrent(frontier: DataFrame, transport: Transport | None = None,
                           timeout_s: float = 10.0, max_concurrent: int = 10,
                           partitions: int | None = None) -> DataFrame:
    """``fetch_pages`` with up to ``max_concurrent`` requests in flight per
    task."""
    return fetch_pages(frontier, transport, timeout_s, max_concurrent, partitions)


def http_fetcher(transport: Transport | None = None, timeout_s: float = 10.0,
                 max_concurrent: int = 1, partitions: int | None = None):
    """A crawl fetcher (frontier URLs in, responses out) over live HTTP."""
    def fetch(urls: DataFrame) -> DataFrame:
        return fetch_pages(urls, transport, timeout_s, max_concurrent, partitions)
    return fetch
