"""Strongly connected pages, against a plain-Python search."""

import random

from arachne.operators.core import web_core


def reach(start, nexts):
    seen, todo = {start}, [start]
    while todo:
        for n in nexts.get(todo.pop(), ()):
            if n not in seen:
                seen.add(n)
                todo.append(n)
    return seen


def expected(urls, edges):
    nexts = {}
    for a, b in edges:
        nexts.setdefault(a, set()).add(b)
    urls = set(urls) | {u for e in edges for u in e}
    reached = {u: reach(u, nexts) for u in urls}
    members = {u: sorted(v for v in reached[u] if u in reached[v]) for u in urls}
    core = min(members.values(), key=lambda m: (-len(m), m[0]), default=[None])[0]

    def region(u):
        return "core" if members[u][0] == core else "in" if core in reached[u] else "out" if u in reached[core] else "other"

    return {(u, members[u][0], len(members[u]), region(u)) for u in urls}


def test_components_equal_a_plain_search(spark):
    draw = random.Random(6)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(300)]
    small = [("a", "b"), ("b", "a"), ("a", "b"), ("c", "d"), ("d", "c"), ("d", "e"), ("a", "a"), ("s", "s")]
    pages = [(f"p{i:03}", f"p{i + 1:03}") for i in range(120)]
    graphs = [
        ([], []),
        (["x"], small + chain + pages + [(b, a) for a, b in pages] + [("c150", "p000"), ("p120", "q")]
         + [(f"n{draw.randrange(150)}", f"n{draw.randrange(150)}") for _ in range(190)]),
    ]
    for urls, edges in graphs:
        found = web_core(spark.createDataFrame([(u,) for u in urls], "url string"),
                         spark.createDataFrame(edges, "src_url string, dst_url string").repartition(3)).collect()
        assert len(found) == len({r.url for r in found})
        assert {tuple(r) for r in found} == expected(urls, edges)
