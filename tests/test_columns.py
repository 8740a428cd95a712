import pyarrow as pa
from pyspark.sql import functions as F

from arachne.functions import columns as C
from arachne.functions.urls import normalize

URLS = ["HTTP://User@H.test:80/a;b?#f", "https://x.test", "http://x.test/p;a/q;b?z=1#y",
        "http:foo", "https://[::1]:8/x?", "http://h.test/a b/für"]


def test_normalize_in_jvm_equals_python(spark):
    df = spark.createDataFrame([(u,) for u in URLS], "u string")
    got = [r.n for r in df.select(C.normalize_url(F.col("u")).alias("n")).collect()]
    assert got == [normalize(u) for u in URLS]


def test_udfs_keep_nulls_and_order(spark):
    html = '<a href="/b">x</a><a href="mailto:m@x.test">y</a><a href="http://[bad">z</a>'
    df = spark.createDataFrame([("http://h.test/a", html), ("http://h.test/n", None)],
                               "url string, html string")
    r = df.select(C.text_and_abs_urls("url", "html").alias("s")).collect()
    assert r[0].s.text == "xyz"
    assert r[0].s.abs_urls == ["http://h.test/b", "mailto:m@x.test", None]
    assert r[1].s.text is None and r[1].s.abs_urls is None
    links = df.select(C.web_links(C.text_and_abs_urls("url", "html")["abs_urls"]).alias("l")).collect()
    assert links[0].l == ["http://h.test/b"]


def test_pages_are_unpacked_and_answered_in_slices():
    pages = [f"<p>{i}</p>" + "x" * (1 << 20) for i in range(12)]
    answers = list(C.visible_text.func(iter([pa.array(pages)])))
    assert len(answers) >= 4 and max(a.nbytes for a in answers) < 4 << 20
    assert [t for a in answers for t in a.to_pylist()] == [p.replace("<p>", "").replace("</p>", "") for p in pages]
