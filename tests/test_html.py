from arachne.functions.html import anchor_hrefs, text_and_hrefs, visible_text


def test_keyword_cases_from_markup():
    assert "sparkling" in visible_text("<title>SPARKling</title>").lower()
    assert visible_text("<b>sp</b>ark") == "spark"
    assert visible_text("&#115;park") == "spark"
    hidden = "<script>spark()</script><style>.spark{}</style><!-- spark -->"
    assert "spark" not in visible_text(hidden)
    assert visible_text('<a href="/spark">x</a>') == "x"


def test_text_rules():
    assert visible_text("") == ""
    assert visible_text(None) is None
    assert visible_text("a<!-- unclosed comment") == "a"
    assert visible_text("a<SCRIPT type=x>var q='</p>b';</Script >c") == "ac"
    assert visible_text("a<template><p>t</p></template>b") == "ab"
    assert visible_text("x<style>never closed") == "x"
    assert visible_text("1 < 2 and 3 <= 4") == "1 < 2 and 3 <= 4"
    assert visible_text("caf&eacute; &amp co &copy; &bogus; &#x41;") == "café & co © &bogus; A"
    assert visible_text("<p>para</p >\n  <br/>end") == "para\n  end"
    assert visible_text("<scripts>kept</scripts>") == "kept"


def test_anchor_rules():
    html = ("<A HREF=/a></A><a href='/a'></a><a name=n></a><link href=/c>"
            '<a class="nav" href=https://x.test/p/>x</a><area href="/z">')
    assert anchor_hrefs(html) == ["/a", "/a", "https://x.test/p/"]
    assert anchor_hrefs('<a href="/p?a=1&amp;b=2">') == ["/p?a=1&b=2"]
    assert anchor_hrefs('<a href="">e</a><a href>bare</a>') == ["", ""]
    assert anchor_hrefs('<!-- <a href="/c"> --><script><a href="/s"></script><a href="/k">') == ["/k"]
    assert anchor_hrefs('<abbr href="/no">') == []
    assert anchor_hrefs('<a\nhref="/nl">') == ["/nl"]


def test_quoted_values_may_hold_the_end_of_a_tag():
    html = '<a title="x > y" href="/a>b">one</a><a href=it\'s>two</a><a title=\'<a href="/no">\' href=/c>three'
    assert anchor_hrefs(html) == ["/a>b", "it's", "/c"]
    assert visible_text('<a title="x > y">z</a>') == ' y">z'
    assert anchor_hrefs('<a href="/cut off><b>') == [""]


def test_one_scan_matches_separate_helpers():
    html = '<p>Hi <a href="/x">there</a></p><script>y</script><a HREF="#top">t</a>'
    assert text_and_hrefs(html) == (visible_text(html), anchor_hrefs(html))
