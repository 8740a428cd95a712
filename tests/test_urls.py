import pytest

from arachne.functions.urls import is_web, normalize, remove_dot_segments, resolve, web_links

BASE = "http://h.test/a/b.html?q=1"

# href -> normalized web link (None: dropped), on BASE.
CASES = [
    ("c.html", "http://h.test/a/c.html"),
    ("../c", "http://h.test/c"),
    ("/x/./y/../z", "http://h.test/x/z"),
    ("//o.test/p", "http://o.test/p"),
    ("?z=2", "http://h.test/a/b.html?z=2"),
    ("#s", "http://h.test/a/b.html?q=1"),
    ("", "http://h.test/a/b.html?q=1"),
    ("/p?", "http://h.test/p"),
    ("/p;sid=1?x=1#f", "http://h.test/p?x=1"),
    ("/a;v=1/b", "http://h.test/a;v=1/b"),
    ("HTTPS://O.Test:443/P", "https://O.Test:443/P"),
    ("http://o.test", "http://o.test"),
    ("http://o.test/a/../b", "http://o.test/a/../b"),
    ("/für", "http://h.test/für"),
    ("/a b", "http://h.test/a b"),
    ("mailto:a@b.test", None),
    ("javascript:void(0)", None),
    ("ftp://o.test/f", None),
    ("http://[bad", None),
]


@pytest.mark.parametrize("href,expected", CASES)
def test_web_link_cases(href, expected):
    assert web_links(BASE, [href]) == ([] if expected is None else [expected])


# RFC 3986 section 5.4 examples, base http://a/b/c/d;p?q.
RFC_BASE = "http://a/b/c/d;p?q"
RFC = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/",
    "/g": "http://a/g", "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y",
    "g#s": "http://a/b/c/g#s", "g?y#s": "http://a/b/c/g?y#s", ";x": "http://a/b/c/;x",
    "g;x": "http://a/b/c/g;x", "g;x?y#s": "http://a/b/c/g;x?y#s", "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/", "../": "http://a/b/",
    "../g": "http://a/b/g", "../..": "http://a/", "../../": "http://a/", "../../g": "http://a/g",
    "../../../g": "http://a/g", "../../../../g": "http://a/g", "/./g": "http://a/g",
    "/../g": "http://a/g", "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g",
    "g..": "http://a/b/c/g..", "..g": "http://a/b/c/..g", "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h",
    "g;x=1/./y": "http://a/b/c/g;x=1/y", "g;x=1/../y": "http://a/b/c/y",
    "g?y/./x": "http://a/b/c/g?y/./x", "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http:g",
}


@pytest.mark.parametrize("href", sorted(RFC))
def test_rfc3986_examples(href):
    assert resolve(RFC_BASE, href) == RFC[href]


def test_fragment_only_gives_base_without_fragment():
    assert resolve("http://h.test/p?q#old", "#new") == "http://h.test/p?q"
    assert resolve("http://h.test/p#old", "") == "http://h.test/p"


def test_unparsable_base_or_href():
    assert resolve("http://[::1/x", "/y") is None
    assert resolve(BASE, "http://[zz]/") is None
    assert resolve(BASE, "http://[::1]:8080/x") == "http://[::1]:8080/x"
    assert resolve(None, "/x") is None


def test_remove_dot_segments():
    assert remove_dot_segments("/a/b/c/./../../g") == "/a/g"
    assert remove_dot_segments("mid/content=5/../6") == "mid/6"


def test_normalize_and_scheme():
    assert normalize("HTTP://User@H.test:80/a;b?#f") == "http://User@H.test:80/a"
    assert is_web("https:x") and is_web("HtTp://x") and not is_web("httpx://y")
    assert not is_web(None)


from hypothesis import given, settings
from hypothesis import strategies as st

_PIECES = st.sampled_from(["a", "b", ".", "..", "", "x;p=1", "%41", "ü", "?q=1", "?", "#f", "/"])
_HREFS = st.lists(_PIECES, max_size=6).map("/".join) | st.sampled_from(
    ["//o.test/p", "HTTP://H.test/a/../b", "mailto:x@y.test", "http://[::1]/", "http://[bad", ""])


@settings(max_examples=300, deadline=None)
@given(href=_HREFS, base=st.sampled_from([BASE, "https://h.test", "http://h.test/a/b/", RFC_BASE]))
def test_resolution_properties(href, base):
    absolute = resolve(base, href)
    if absolute is None:
        return
    assert resolve(base, absolute) == absolute
    if is_web(absolute):
        once = normalize(absolute)
        assert normalize(once) == once
        assert once.split("://", 1)[0] in ("http", "https")
        assert "#" not in once
