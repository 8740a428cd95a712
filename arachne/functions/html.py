"""Tolerant HTML scanning: visible text and anchor hrefs.

These are per-row helpers called from Arrow-batched pandas UDFs
(see :mod:`arachne.functions.columns`); Spark distributes the rows.

The scan is a single left-to-right pass over the markup. At each ``<`` the
first rule that applies wins:

* a comment runs from ``<!--`` to the next ``-->`` (or to the end);
* a ``script``, ``style`` or ``template`` element runs from its start tag to
  the next end tag of the same name, in any case (or to the end), and its
  content is never text;
* any other tag is ``<`` followed by a letter, ``/``, ``!`` or ``?``, through
  the next ``>``.

An ``<a>`` tag's attributes are read on from its start, where a ``>`` inside
quotes belongs to the value; its text still begins after the first ``>``.

Everything between matches is text. Pieces are joined without a separator,
so a word split by tags stays one word, and character references are
decoded afterwards (named, decimal and hexadecimal; legacy names may omit
the semicolon; unknown references stay as written).
"""

from __future__ import annotations

import html as _html
import re
from collections.abc import Iterator

_TOKEN = re.compile(
    r"<!--.*?(?:-->|(\Z))"
    r"|<(script|style|template)(?=[\s/>])[^>]*>.*?(?:</\2(?=[\s/>])[^>]*>|(\Z))"
    r"|<[a-zA-Z/!?][^>]*>",
    re.S | re.I,
)

# An <a> start tag: the name is exactly "a", then white space, "/" or ">".
_ANCHOR = re.compile(r"<a(?=[\s/>])", re.I)

# A start or end tag of an anchor.
_ANCHOR_EDGE = re.compile(r"</?a(?=[\s/>])", re.I)

# One attribute: name, optionally "=" and a double-quoted, single-quoted or
# unquoted value (unquoted runs to white space or the tag's end).
_ATTR = re.compile(
    r"""([^\s"'/=>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?"""
)


# Start and end tags at which a page's text falls into blocks.
_BLOCK = re.compile(
    r"</?(?:address|article|aside|blockquote|body|dd|div|dl|dt|footer|form|h[1-6]|head|header|li|main|nav|ol|p|pre"
    r"|section|table|td|th|title|tr|ul)(?=[\s/>])", re.I)


def _decode(s: str) -> str:
    return _html.unescape(s) if "&" in s else s


def _tokens(markup: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, tag) of everything that is not text; ``tag`` is empty for
    comments and for elements dropped with their content.

    No tag ends after the last ``>``, so tags are searched for only up to
    there. Otherwise each ``<`` of a page cut off inside a tag would be
    followed to the end of the page."""
    last = markup.rfind(">") + 1
    for m in _TOKEN.finditer(markup, 0, last):
        if m.group(1) is not None or m.group(3) is not None:
            yield m.start(), len(markup), ""
            return
        comment = m.group(0).startswith("<!--")
        yield m.start(), m.end(), "" if comment or m.group(2) else m.group(0)
    unclosed = markup.find("<!--", last)
    if unclosed >= 0:
        yield unclosed, len(markup), ""


def visible_text(markup: str | None) -> str | None:
    """Text of ``markup`` as a reader sees it; ``None`` for ``None``."""
    return text_and_hrefs(markup)[0]


def _anchor(markup: str, at: int) -> tuple[str | None, int]:
    """The decoded ``href`` of an ``<a>`` tag whose attributes start at ``at``,
    and where the tag ends. A ``>`` inside quotes belongs to the value; a bare
    ``href`` has an empty one."""
    href = None
    while at < len(markup) and markup[at] != ">":
        m = _ATTR.match(markup, at)
        if m and href is None and m[1].lower() == "href":
            href = _decode(next((v for v in m.groups()[1:] if v is not None), ""))
        at = m.end() if m else at + 1
    return href, at


def anchor_hrefs(markup: str | None) -> list[str] | None:
    """Decoded ``href`` values of every ``<a>`` tag outside comments and
    script, style and template content, in document order."""
    return text_and_hrefs(markup)[1]


def text_and_hrefs(markup: str | None) -> tuple[str | None, list[str] | None]:
    """Both results of one scan: ``(visible_text, anchor_hrefs)``."""
    if markup is None:
        return None, None
    parts, hrefs, last, anchor_end = [], [], 0, 0
    for start, end, tag in _tokens(markup):
        parts.append(markup[last:start])
        last = end
        if start >= anchor_end and _ANCHOR.match(tag):
            href, anchor_end = _anchor(markup, start + 2)
            if href is not None:
                hrefs.append(href)
    parts.append(markup[last:])
    return _decode("".join(parts)), hrefs


def anchor_texts(markup: str | None) -> tuple[list[str], list[str]] | tuple[None, None]:
    """The decoded ``href`` of every anchor as in :func:`anchor_hrefs`, and the
    visible text from the end of its tag to the next start or end tag of an
    anchor, or to the end of the page."""
    if markup is None:
        return None, None
    hrefs, texts, href, parts, last, anchor_end = [], [], None, [], 0, 0

    def close():
        if href is not None:
            hrefs.append(href)
            texts.append(_decode("".join(parts)))

    for start, end, tag in _tokens(markup):
        parts.append(markup[last:start])
        last = max(last, end)
        if start >= anchor_end and _ANCHOR_EDGE.match(tag):
            close()
            href, parts = None, []
            if _ANCHOR.match(tag):
                href, anchor_end = _anchor(markup, start + 2)
                last = max(last, anchor_end + 1)
    parts.append(markup[last:])
    close()
    return hrefs, texts


def text_blocks(markup: str | None) -> list[str] | None:
    """Visible text of ``markup`` cut at block tags, each block with runs of
    white space as one space; empty blocks are left out."""
    if markup is None:
        return None
    blocks, last = [[]], 0
    for start, end, tag in _tokens(markup):
        blocks[-1].append(markup[last:start])
        last = end
        if _BLOCK.match(tag):
            blocks.append([])
    blocks[-1].append(markup[last:])
    texts = (re.sub(r"[ \t\n\f\r]+", " ", _decode("".join(b))).strip(" ") for b in blocks)
    return [t for t in texts if t]
