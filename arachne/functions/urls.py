"""Link resolution by RFC 3986 section 5, as a crawler needs it.

Per-row helpers for the Arrow-batched link UDFs. Two departures from the
RFC match how crawlers have always treated links:

* an href with a scheme of its own keeps its path as written, dot segments
  included (the RFC would remove them);
* an empty or fragment-only href gives the base without its fragment.

A reference that cannot be parsed as a URL (an unbalanced or invalid IPv6
bracket in the authority) resolves to ``None``, so one bad link never costs
the rest of its page.
"""

from __future__ import annotations

import ipaddress
import re

# RFC 3986 appendix B, with the scheme restricted to its grammar:
# ALPHA *( ALPHA / DIGIT / "+" / "-" / "." ).
_URI = re.compile(
    r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?\Z",
    re.S,
)

# Leading C0 controls and spaces are ignored, and tabs and line breaks are
# removed anywhere, as browsers do before parsing a URL.
_LEADING = "".join(chr(i) for i in range(0x21))
_STRIP_ANYWHERE = re.compile(r"[\t\r\n]")

_WEB_SCHEMES = ("http", "https")


def _split(ref: str):
    ref = _STRIP_ANYWHERE.sub("", ref.lstrip(_LEADING))
    m = _URI.match(ref)
    scheme, authority, path, query, fragment = m.groups()
    if authority is not None and not _authority_ok(authority):
        return None
    return scheme, authority, path, query, fragment


def _authority_ok(authority: str) -> bool:
    host_port = authority.rpartition("@")[2]
    opened = "[" in host_port
    closed = "]" in host_port
    if opened != closed:
        return False
    if opened:
        inner = host_port[host_port.index("[") + 1:host_port.index("]")]
        if inner[:1] in ("v", "V"):
            return re.fullmatch(r"[vV][0-9A-Fa-f]+\.[A-Za-z0-9\-._~!$&'()*+,;=:]+", inner) is not None
        try:
            ipaddress.IPv6Address(inner.partition("%")[0])
        except ValueError:
            return False
    return True


def remove_dot_segments(path: str) -> str:
    """RFC 3986 section 5.2.4."""
    inp = path
    out: list[str] = []
    while inp:
        if inp.startswith("../"):
            inp = inp[3:]
        elif inp.startswith("./"):
            inp = inp[2:]
        elif inp.startswith("/./"):
            inp = inp[2:]
        elif inp == "/.":
            inp = "/"
        elif inp.startswith("/../"):
            inp = inp[3:]
            if out:
                out.pop()
        elif inp == "/..":
            inp = "/"
            if out:
                out.pop()
        elif inp in (".", ".."):
            inp = ""
        else:
            j = inp.find("/", 1)
            if j < 0:
                j = len(inp)
            out.append(inp[:j])
            inp = inp[j:]
    return "".join(out)


def _merge(base_authority, base_path: str, ref_path: str) -> str:
    if base_authority is not None and base_path == "":
        return "/" + ref_path
    cut = base_path.rfind("/")
    return base_path[:cut + 1] + ref_path


def _compose(scheme, authority, path, query, fragment) -> str:
    out = []
    if scheme is not None:
        out.append(scheme + ":")
    if authority is not None:
        out.append("//" + authority)
    out.append(path)
    if query is not None:
        out.append("?" + query)
    if fragment is not None:
        out.append("#" + fragment)
    return "".join(out)


def resolve(base: str | None, href: str | None) -> str | None:
    """Absolute URL of ``href`` on a page requested as ``base``."""
    if base is None or href is None:
        return None
    b = _split(base)
    r = _split(href)
    if b is None or r is None:
        return None
    bs, ba, bp, bq, _ = b
    rs, ra, rp, rq, rf = r
    if rs is not None:
        return _compose(rs, ra, rp, rq, rf)
    if ra is not None:
        return _compose(bs, ra, remove_dot_segments(rp), rq, rf)
    if rp == "":
        if rq is None:
            # Empty or fragment-only reference: the page itself.
            return _compose(bs, ba, bp, bq, None)
        return _compose(bs, ba, bp, rq, rf)
    if rp.startswith("/"):
        path = remove_dot_segments(rp)
    else:
        path = remove_dot_segments(_merge(ba, bp, rp))
    return _compose(bs, ba, path, rq, rf)


def resolve_all(base: str | None, hrefs) -> list[str | None] | None:
    """``resolve`` over a page's hrefs, keeping their positions."""
    if hrefs is None:
        return None
    return [resolve(base, h) for h in hrefs]


def is_web(abs_url: str | None) -> bool:
    """True for a parsed URL whose scheme is http or https, in any case."""
    if abs_url is None:
        return False
    m = _URI.match(abs_url)
    return m is not None and m.group(1) is not None and m.group(1).lower() in _WEB_SCHEMES


def normalize(abs_url: str) -> str:
    """The URL string a crawler queues and compares: lower-case scheme,
    ``://``, the authority as written, the path without ``;params`` of its
    last segment, and the query only when it is not empty. No fragment."""
    scheme, authority, path, query, _ = _URI.match(abs_url).groups()
    slash = path.rfind("/")
    semi = path.find(";", slash + 1)
    if semi >= 0:
        path = path[:semi]
    out = scheme.lower() + "://" + (authority or "") + path
    if query:
        out += "?" + query
    return out


def web_links(base: str | None, hrefs) -> list[str]:
    """Normalized http(s) links of a page, in order, duplicates kept."""
    if not hrefs:
        return []
    out = []
    for h in hrefs:
        a = resolve(base, h)
        if is_web(a):
            out.append(normalize(a))
    return out
