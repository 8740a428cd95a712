"""Page content operators: which responses are parsed, their visible text,
keyword hits and outgoing links.

A response is scanned once, in one Arrow-batched Python pass that yields
both its visible text and its resolved anchor URLs; bodies that will not be
parsed are nulled before that pass, so Python never sees them. The keyword
test, the scheme filter and URL normalization are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from arachne.functions import columns as C
from arachne.plans import storage

def _empty_links() -> Column:
    return F.array().cast("array<string>")


def _col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def is_html(content_type: Column) -> Column:
    """Content-Type contains ``text/html``, case-sensitively; a missing
    header gives false."""
    return F.coalesce(content_type.contains("text/html"), F.lit(False))


def is_error_page(status_code: Column) -> Column:
    """An HTTP 4xx or 5xx response (false when there is no status)."""
    return F.coalesce(status_code.between(400, 599), F.lit(False))


def body_usable(html: Column, error: Column, status_code: Column,
                parse_error_pages=False) -> Column:
    """A body is searched and followed unless it is missing, the fetch
    raised, or it is an error page and error pages are not parsed."""
    per = F.coalesce(_col(parse_error_pages), F.lit(False))
    return html.isNotNull() & error.isNull() & (~is_error_page(status_code) | per)


def scannable(status_code: Column, error: Column, content_type: Column,
              html: Column) -> Column:
    """A response whose body can be parsed under some error-page policy: it
    has a status, no error, an HTML Content-Type and a body."""
    return (error.isNull() & status_code.isNotNull() & html.isNotNull()
            & is_html(content_type))


def parsed(status_code: Column, error: Column, content_type: Column, html: Column,
           parse_error_pages=False) -> Column:
    """Whether a response is parsed: scannable, and below 400 unless error
    pages are parsed too."""
    per = F.coalesce(_col(parse_error_pages), F.lit(False))
    return scannable(status_code, error, content_type, html) & ((status_code < 400) | per)


def keyword_in(text: Column, keyword) -> Column:
    """Case-insensitive substring test on visible text (full Unicode
    lower-casing on both sides, no word boundaries); null gives false."""
    return F.coalesce(F.lower(text).contains(F.lower(_col(keyword))), F.lit(False))


def scan_responses(responses: DataFrame) -> DataFrame:
    """Add ``_scannable``, ``_text`` and ``_links`` (normalized web links in
    document order) to responses, and drop the body.

    Only scannable bodies reach Python. The result is independent of any
    keyword or error-page policy, so one scan serves every crawl that
    fetched the page.
    """
    ok = scannable(F.col("status_code"), F.col("error"), F.col("content_type"), F.col("html"))
    scanned = responses.withColumn("_scannable", ok).withColumn(
        "_scan", C.text_and_abs_urls(F.col("url"), F.when(ok, F.col("html")))
    )
    return scanned.select(
        *[c for c in responses.columns if c != "html"],
        "_scannable",
        F.col("_scan.text").alias("_text"),
        F.coalesce(C.web_links(F.col("_scan.abs_urls")), _empty_links()).alias("_links"),
    )


def apply_policy(scanned: DataFrame, keyword, parse_error_pages=False,
                 keep=()) -> DataFrame:
    """Page records from scanned responses under a keyword and an
    error-page policy (either may be a column): ``url, status_code, error,
    keyword_found, links`` plus the ``keep`` columns."""
    per = F.coalesce(_col(parse_error_pages), F.lit(False))
    is_parsed = F.col("_scannable") & ((F.col("status_code") < 400) | per)
    return scanned.select(
        *keep,
        "url", "status_code", "error",
        (is_parsed & keyword_in(F.col("_text"), keyword)).alias("keyword_found"),
        F.when(is_parsed, F.col("_links")).otherwise(_empty_links()).alias("links"),
    )


def analyze_pages(responses: DataFrame, keyword, parse_error_pages=False,
                  keep=()) -> DataFrame:
    """One page record per response: status, failure, keyword hit and the
    cleaned outgoing web links (empty for pages that are not parsed)."""
    return apply_policy(scan_responses(responses), keyword, parse_error_pages, keep)


def linked_pages(responses: DataFrame) -> DataFrame:
    """``url, status_code, error, links`` as in :func:`analyze_pages`, for jobs
    that need no keyword: page text never leaves the Python pass."""
    is_parsed = parsed(*map(F.col, ("status_code", "error", "content_type", "html")))
    urls = C.abs_urls(F.col("url"), F.when(is_parsed, F.col("html")))
    return responses.select("url", "status_code", "error", urls.alias("_urls")).select(
        "url", "status_code", "error", F.coalesce(C.web_links(F.col("_urls")), _empty_links()).alias("links"))


def page_texts(pages: DataFrame) -> DataFrame:
    """Visible text of each page with a body: ``fetch_id, text``."""
    return pages.where(F.col("html").isNotNull()).select(
        "fetch_id", C.visible_text(F.col("html")).alias("text")
    )


def page_hrefs(pages: DataFrame) -> DataFrame:
    """Every anchor href of each page with a body, in document order:
    ``fetch_id, pos, href``. Duplicate and empty hrefs are kept."""
    return pages.where(F.col("html").isNotNull()).select(
        "fetch_id", F.posexplode(C.anchor_hrefs(F.col("html"))).alias("pos", "href")
    )


def resolved_hrefs(pages: DataFrame) -> DataFrame:
    """Each href resolved against the page's requested URL:
    ``fetch_id, pos, abs_url`` (null when unparsable)."""
    with_hrefs = pages.where(F.col("html").isNotNull()).select(
        "fetch_id", "url", C.anchor_hrefs(F.col("html")).alias("hrefs")
    )
    return with_hrefs.select(
        "fetch_id",
        F.posexplode(C.resolve_hrefs(F.col("url"), F.col("hrefs"))).alias("pos", "abs_url"),
    )


def web_hrefs(resolved: DataFrame) -> DataFrame:
    """Links a crawler can follow: resolved URLs with an http(s) scheme."""
    return resolved.where(C.is_web_url(F.col("abs_url")))


def normalized_hrefs(web: DataFrame) -> DataFrame:
    """Each followable link as the exact URL string a crawler queues."""
    return web.select("fetch_id", "pos", C.normalize_url(F.col("abs_url")).alias("dst_url"))


# Keywords tested per pass over the pages; more are split into passes so
# the list shipped to every task stays bounded.
MAX_KEYWORDS_PER_PASS = 10_000


def _keyword_matcher(keywords: list[str]):
    """A function from lower-cased text to the keywords it contains."""
    always = [k for k in keywords if k == ""]
    rest = [k for k in keywords if k != ""]
    if len(rest) > 64:
        try:
            import ahocorasick
        except ImportError:
            ahocorasick = None
        if ahocorasick is not None:
            automaton = ahocorasick.Automaton()
            for k in rest:
                automaton.add_word(k, k)
            automaton.make_automaton()
            return lambda text: always + sorted({k for _, k in automaton.iter(text)})
    return lambda text: always + [k for k in rest if k in text]


def match_keywords(pages: DataFrame, keywords: DataFrame) -> DataFrame:
    """Rows of ``pages`` (with a ``_text`` column) paired with every
    lower-cased keyword of ``keywords`` (column ``kw``, distinct) that
    their lower-cased text contains, as column ``kw``.

    Keywords are split into hash groups of about ``MAX_KEYWORDS_PER_PASS``;
    each group is shipped to the tasks and tested in one scan of each text
    (Aho-Corasick for long lists), so no page is paired with every keyword.
    """
    total = keywords.count()
    passes = max(1, -(-total // MAX_KEYWORDS_PER_PASS))
    out = None
    for i in range(passes):
        chunk = keywords if passes == 1 else keywords.where(
            F.pmod(F.xxhash64("kw"), F.lit(passes)) == i)
        kws = [r["kw"] for r in chunk.collect()]
        match = _keyword_matcher(kws)
        matched = C.by_row(lambda text, match=match: [] if text is None else match(text.lower()), ArrayType(StringType()))
        part = pages.withColumn("kw", F.explode(matched(F.col("_text")))).drop("_text")
        out = part if out is None else out.unionByName(part)
    return out


def pages_for_specs(pages: DataFrame, specs: DataFrame) -> DataFrame:
    """``pages`` (scannable, with ``status_code`` and ``_text``) paired with
    the ``crawl_id`` of every spec whose keyword they mention and whose
    error-page policy lets them be parsed. ``pages`` may be a stream."""
    asked = specs.where(F.col("keyword").isNotNull()).select(
        "crawl_id", F.lower("keyword").alias("kw"),
        F.coalesce(F.col("parse_error_pages"), F.lit(False)).alias("_per"))
    return (
        match_keywords(pages, asked.select("kw").distinct())
        .join(asked, "kw")
        .where((F.col("status_code") < 400) | F.col("_per"))
        .drop("kw", "_per")
    )


def main_text(blocks: DataFrame, min_pages: int = 5) -> DataFrame:
    """Each page's text without what its host repeats: ``url, main_text,
    removed``.

    ``blocks`` is a stored table with one row per url: its ``host`` and the
    array ``blocks`` of its text. A block that at least ``min_pages`` pages of
    the host have, such as a menu, is taken out and counted in ``removed``.
    Pages per block are summed map-side, and only the blocks that repeat are
    joined back, so no task gathers a host's pages."""
    digest = F.sha2("block", 256).alias("digest")
    each = blocks.select("host", F.explode(F.array_distinct("blocks")).alias("block")).select("host", digest)
    repeated = storage.reliable_checkpoint(each.groupBy("host", "digest").agg(F.count(F.lit(1)).alias("pages")).where(
        F.col("pages") >= min_pages).select("host", "digest", F.lit(True).alias("repeated")))
    placed = blocks.select("url", "host", F.posexplode_outer("blocks").alias("pos", "block")).withColumn("digest", digest)
    own = F.when(F.col("repeated").isNull() & F.col("block").isNotNull(), F.struct("pos", "block"))
    return placed.join(repeated, ["host", "digest"], "left").groupBy("url").agg(
        F.array_sort(F.collect_list(own)).alias("own"), F.count("repeated").alias("removed")).select(
        "url", F.array_join(F.col("own.block"), "\n").alias("main_text"), "removed")
