"""URL parameters that change nothing, on made-up pages."""

import random

import pytest

from arachne.operators import links
from arachne.plans import jobs


def plain(pages):
    """(host, name) -> groups, differing, ignorable."""
    groups = {}
    for url, host, text in pages:
        before, mark, query = url.partition("#")[0].partition("?")
        after = url[len(before) + len(mark) + len(query):]
        pieces = query.split("&") if mark else []
        for name in {p.split("=")[0] for p in pieces} - {""}:
            rest = tuple(p for p in pieces if p.split("=")[0] != name)
            groups.setdefault((host, name), {}).setdefault((before, rest, after), []).append(text)
    found = {}
    for key, by_rest in groups.items():
        texts = [set(t) for t in by_rest.values() if len(t) > 1]
        if texts:
            differing = sum(len(t) > 1 for t in texts)
            found[key] = (len(texts), differing, not differing)
    return found


def found(df):
    return {(r.host, r.name): (r.groups, r.differing, r.ignorable) for r in df.collect()}


def test_parameters_equal_a_plain_count(spark):
    rng = random.Random(6)
    pages = {"http://p.test/x#?sid=1": ("p.test", "a"), "http://p.test/x?": ("p.test", "a"), "http://p.test/x?&=1&sid": ("p.test", "a")}
    for _ in range(300):
        page, tail = rng.randrange(4), rng.choice(["", "#end", "&", "&sid=9"])
        url = f"http://p.test/x?page={page}&sid={rng.randrange(9)}{tail}" if rng.random() < 0.7 else f"http://p.test/x?SID={page}&page=1"
        pages[url] = (rng.choice(["p.test", "q.test"]), f"text {page}")
    rows = [(url, *rest) for url, rest in pages.items()]
    result = found(links.url_parameters(spark.createDataFrame(rows, "url string, host string, text string")))
    assert result == plain(rows)
    assert result["p.test", "sid"][2] and not result["p.test", "page"][2]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_parameters_of_stored_pages(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    texts = {r.fetch_id: r.text for r in jobs.page_text(spark, folder).collect()}
    pages = jobs.latest_snapshot(spark, folder, ("host",)).where(
        "status_code < 400 and error is null and html is not null and content_type like '%text/html%'").collect()
    assert found(jobs.url_parameters(spark, folder)) == plain([(r.url, r.host.lower(), texts[r.fetch_id]) for r in pages])
