"""Page text without what a host repeats, on made-up pages."""

from collections import Counter

from arachne.functions.html import text_blocks
from arachne.plans import jobs
from helpers import fetch_row, fetches_df


def test_blocks_of_text():
    markup = "<TITLE>A &amp; b</title><nav><a>Home</a> <b>new</b>s</nav>x<p>\n two\t words<script><p>no</p></script>!<pre/> <param>z<div></div>"
    assert text_blocks(markup) == ["A & b", "Home news", "x", "two words!", "\xa0z"]
    assert text_blocks("") == [] and text_blocks(None) is None


def test_menus_go_and_articles_stay(spark, scratch):
    rows = [fetch_row(i, f"http://m.test/{i}", html=f"<nav>Menu</nav><p>Page {i % 6}</p><p>Own {i}</p><nav>Menu</nav>", host="M.test")
            for i in range(12)]
    rows += [fetch_row(20, "http://n.test/", html="<nav>Menu</nav>"), fetch_row(21, "http://m.test/e", html="", host="m.test"),
             fetch_row(22, "http://m.test/menu", html="<p>Menu")]
    fetches_df(spark, rows + rows[:3]).write.parquet(f"{scratch}/fetches.parquet")
    found = {r.url: (r.main_text, r.removed) for r in jobs.main_text(spark, scratch).collect()}
    assert found == {f"http://m.test/{i}": (f"Page {i % 6}\nOwn {i}", 2) for i in range(12)} | {
        "http://n.test/": ("Menu", 0), "http://m.test/e": ("", 0), "http://m.test/menu": ("", 1)}


def test_stored_pages_equal_a_plain_count(spark, data_dir):
    folder = f"{data_dir}/odd"
    pages = [(r.url, r.host.lower(), text_blocks(r.html)) for r in jobs.latest_snapshot(spark, folder, ("host",)).where(
        "status_code < 400 and error is null and html is not null and content_type like '%text/html%'").collect()]
    held = Counter((host, b) for _, host, blocks in pages for b in set(blocks))
    want = {url: ("\n".join(b for b in blocks if held[host, b] < 5), sum(held[host, b] >= 5 for b in blocks)) for url, host, blocks in pages}
    assert {r.url: (r.main_text, r.removed) for r in jobs.main_text(spark, folder).collect()} == want
