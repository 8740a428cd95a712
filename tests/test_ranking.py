"""Link ranks and searches, against plain-Python versions of both."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from arachne.plans import jobs
from helpers import fetch_row, fetches_df, page, specs_df


def exact_ranks(pages, damping=0.85):
    """Solve the equations of PageRank directly."""
    urls = sorted(set(pages) | {t for targets in pages.values() for t in targets})
    place = {u: i for i, u in enumerate(urls)}
    moves = np.full((len(urls), len(urls)), 1 / len(urls))
    for url, targets in pages.items():
        if targets := set(targets) - {url}:
            moves[:, place[url]] = 0
            moves[[place[t] for t in targets], place[url]] = 1 / len(targets)
    ranks = np.linalg.solve(np.eye(len(urls)) - damping * moves, np.full(len(urls), (1 - damping) / len(urls)))
    return dict(zip(urls, ranks))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_link_rank_of_the_stored_web(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    pages = {r.url: r.links for r in jobs.page_analysis(spark, folder, "").collect()}
    found = {r.url: r.rank for r in jobs.link_rank(spark, folder).collect()}
    assert found == pytest.approx(exact_ranks(pages), rel=0.001)


def test_page_search_scores(spark, tmp_path):
    texts = {"a": "Red fox, red hen", "b": "a fox", "c": "ÉTÉ 42 d'été", "d": "", "e": "fox " * 40 + "dog"}
    rows = [fetch_row(i, f"http://g.test/{n}", html=page([], t)) for i, (n, t) in enumerate(texts.items())]
    rows += [fetch_row(9, "http://g.test/gone", status=404, html=page([], "fox")), fetch_row(10, "http://g.test/none")]
    fetches_df(spark, rows).write.parquet(f"{tmp_path}/fetches.parquet")
    keywords = {1: "fox", 2: " RED fox fox ", 3: "été", 4: None, 5: "?!", 6: "absent"}
    specs_df(spark, [(c, k, 1, None, False) for c, k in keywords.items()]).write.parquet(f"{tmp_path}/crawl_specs.parquet")

    words = {n: re.findall(r"\w+", t.lower()) for n, t in texts.items()}
    mean = sum(map(len, words.values())) / len(words)
    want = {}
    for crawl, keyword in keywords.items():
        for term in set(re.findall(r"\w+", (keyword or "").lower())):
            n = sum(term in w for w in words.values())
            for name, w in words.items():
                if often := Counter(w)[term]:
                    key = crawl, f"http://g.test/{name}"
                    want[key] = want.get(key, 0) + math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * often / (
                        often + 1.2 * (0.25 + 0.75 * len(w) / mean))
    found = jobs.page_search(spark, str(tmp_path)).collect()
    assert {(r.crawl_id, r.url): r.score for r in found} == pytest.approx(want)
