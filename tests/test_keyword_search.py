"""Keyword watch and keyword index, against plain scans. All pages are made up
for the tests."""

import random

import pytest

from arachne.operators import substrings
from arachne.plans import jobs
from helpers import fetch_row, fetches_df, page, specs_df

KEYWORDS = [(1, "LuMen", False), (2, "lumen", True), (3, None, False), (4, "", False), (5, "é", None), (6, "n x", False), (7, "İst", False)]


def fetch_log(seed=2):
    """Fetches of a few URLs with their texts, some delivered twice."""
    rng = random.Random(seed)
    texts, rows = {}, []
    for i in range(90):
        texts[i] = rng.choice(["a lumen x", "LUMEN", "lu men", "café", "İstanbul", "lumen xé", "", "nothing"])
        status = rng.choice([200, 200, 200, 404])
        rows.append(fetch_row(i, f"http://k.test/{i % 20}", status=status, html=page([], texts[i]), minutes=rng.randrange(40)))
    return texts, rows + rng.sample(rows, 20)


def mentions(texts, rows):
    found = {}
    for fetch_id, url, _, ts, _, status, *_ in set(rows):
        for crawl, keyword, errors in KEYWORDS:
            if keyword is not None and (status < 400 or errors) and keyword.lower() in texts[fetch_id].lower():
                found.setdefault((crawl, url), []).append((ts.replace(tzinfo=None), fetch_id))
    return {key: (*min(all_), len(all_)) for key, all_ in found.items()}


def watched(df):
    return {(r.crawl_id, r.url): (r.first_ts, r.first_fetch_id, r.mentions) for r in df.collect()}


def test_index_answers_new_keywords_like_a_scan(spark, scratch):
    _, rows = fetch_log()
    later = [(1, "lu m", True), (2, "zzz", False), (3, "Nothing", False)]
    for name, stored, keywords in (("first", rows, KEYWORDS), ("later", [], later), ("scanned", rows, later)):
        fetches_df(spark, stored).write.parquet(f"{scratch}/{name}/fetches.parquet")
        specs_df(spark, [(c, k, 1, None, e) for c, k, e in keywords]).write.parquet(f"{scratch}/{name}/crawl_specs.parquet")

    def found(df):
        return sorted(map(tuple, df.collect()))

    index = f"{scratch}/index"
    assert found(jobs.keyword_index(spark, f"{scratch}/first", index)) == found(jobs.keyword_pages(spark, f"{scratch}/first")) != []
    # The index is all there is to search by now.
    assert found(jobs.keyword_index(spark, f"{scratch}/later", index)) == found(jobs.keyword_pages(spark, f"{scratch}/scanned")) != []


def test_sequences_count_characters():
    assert [len(substrings.sequences("añ😀b", n)) for n in (1, 2, 3, 4)][:3] == [4, 3, 2]
    assert len(substrings.sequences("", 1)) == 0 and len(substrings.sequences("aaaa", 2)) == 1
    assert not set(substrings.sequences("abc", 2)) & set(substrings.sequences("abc", 3))
