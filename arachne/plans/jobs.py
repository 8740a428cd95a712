"""Ready-to-run jobs over a folder of crawler tables.

Each job takes a SparkSession and the folder that holds the tables
(``fetches``, ``crawl_specs``, ``crawl_starts``, ``bench_runs``,
``run_pages``, as ``<name>.parquet``) and returns a DataFrame. Jobs that
write outputs put them under ``out_dir`` (default: a fresh folder under the
session's checkpoint root) and return what they wrote, read back.

Reports on crawls take the ``crawl`` that :func:`keyword_crawl` returned, so
that several can share one; without it, each runs the crawls itself.
"""

from __future__ import annotations

import hashlib
import time
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arachne.functions import columns as C
from arachne.operators import content, core, frontier, intervals, links, ranking, reports, scaling, shifts, snapshot, substrings
from arachne.plans import storage
from arachne.plans.crawl import (
    SnapshotFetcher,
    crawl_one,
    crawl_snapshot,
    crawls_then_and_now,
    frontier_at,
    parse_parallelism,
    recorded,
    run_crawl,
    timed_crawls,
)
from arachne.plans.snapshot_table import read_snapshot, upsert_snapshot
from arachne.sinks import writers
from arachne.sources import fetch as http
from arachne.sources import run_logs
from arachne.sources.tables import read_table, table_path

DEFAULT_KEYWORD = "lumen"


def _fetches(spark, folder):
    return read_table(spark, folder, "fetches")


def _out(spark, out_dir, name):
    return out_dir or storage.new_work_dir(spark, name)


# --- the fetch log and the snapshot --------------------------------------

def fetch_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The fetch log with repeated deliveries removed: one row per fetch."""
    return snapshot.dedupe_fetches(_fetches(spark, folder))


_RESPONSE_COLUMNS = ("fetch_id", "url", "fetched_ts", "status_code", "error", "content_type", "html")


def latest_snapshot(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per URL its latest fetch with the response columns (and ``extra``),
    spread for parsing."""
    fetches = _fetches(spark, folder).select(*_RESPONSE_COLUMNS, *extra)
    return snapshot.latest_fetches(fetches, parse_parallelism(spark))


def _latest(spark, folder, *columns):
    """Per URL its latest fetch, reading only ``columns``: copies of a fetch
    are identical, so the narrow rows de-duplicate the same way."""
    return snapshot.latest_fetches(
        _fetches(spark, folder).select("fetch_id", "url", "fetched_ts", *columns))


def fetch_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the crawls' start URLs from the stored snapshot (unknown URLs
    fetch as 404)."""
    urls = snapshot.distinct_start_urls(read_table(spark, folder, "crawl_starts"))
    return snapshot.fetch_snapshot(urls, snapshot.snapshot_responses(_fetches(spark, folder)))


def html_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Which snapshot responses are parsed as HTML, by Content-Type."""
    return _latest(spark, folder, "content_type").select(
        "url", "content_type", content.is_html(F.col("content_type")).alias("is_html"))


def http_error_gate(spark: SparkSession, folder: str, parse_error_pages: bool = False) -> DataFrame:
    """Which snapshot responses are error pages and whether their body is
    used under the error-page policy."""
    narrow = _fetches(spark, folder).select(
        "fetch_id", "url", "fetched_ts", "status_code", "error",
        F.col("html").isNotNull().alias("has_html"))
    return snapshot.latest_fetches(narrow).select(
        "url", "status_code",
        content.is_error_page(F.col("status_code")).alias("is_error_page"),
        content.body_usable(F.when(F.col("has_html"), F.lit("")), F.col("error"),
                            F.col("status_code"), parse_error_pages).alias("body_usable"),
    )


def failure_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Failed snapshot fetches kept as rows naming the failure."""
    snap = _latest(spark, folder, "status_code", "error")
    return snap.where(F.col("error").isNotNull() | F.col("status_code").isNull()).select(
        "url",
        F.coalesce(F.col("error"), F.lit("MissingStatus")).alias("error"),
        F.lit(False).alias("keyword_found"),
        F.lit(0).alias("links_found"),
    )


def rate_limit_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """When hosts answered 'too many requests', for how long, and how many
    fetches came in the minute before."""
    return snapshot.rate_limit_episodes(_fetches(spark, folder))


def page_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed version of a page against the version before it: whether
    the text changed, and links that came and went.

    Scanned versions are stored, then ranked per URL without gathering a
    URL's versions in one task, and each meets its predecessor by rank."""
    fetches = snapshot.dedupe_fetches(_fetches(spark, folder).select(*_RESPONSE_COLUMNS), parse_parallelism(spark))
    usable = content.parsed(*map(F.col, ("status_code", "error", "content_type", "html")))
    scanned = content.scan_responses(fetches.where(usable)).select(
        "url", "fetch_id", F.struct("fetched_ts", "fetch_id").alias("version"),
        F.sha2("_text", 256).alias("text"), F.array_sort(F.array_distinct("_links")).alias("links"))
    path = storage.write_attempt(scanned, storage.new_work_dir(spark, "page-versions"))
    now = frontier.rank_in_order(spark.read.parquet(path), "url", "version", parse_parallelism(spark))
    before = now.select("url", (F.col("rank") + 1).alias("rank"), F.col("fetch_id").alias("prev_fetch_id"),
                        F.col("text").alias("old_text"), F.col("links").alias("old_links"))
    return now.join(before, ["url", "rank"]).select(
        "fetch_id", "url", "prev_fetch_id", (F.col("text") != F.col("old_text")).alias("text_changed"),
        F.array_except("links", "old_links").alias("links_added"),
        F.array_except("old_links", "links").alias("links_removed"))


def page_analysis(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                  parse_error_pages: bool = False) -> DataFrame:
    """One page record per snapshot URL: status, failure, keyword hit and
    cleaned outgoing web links."""
    return content.analyze_pages(latest_snapshot(spark, folder), keyword, parse_error_pages)


def keyword_match(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Which snapshot pages mention ``keyword`` in their visible text.

    Only bodies of pages that are parsed are scanned, for text alone."""
    snap = latest_snapshot(spark, folder)
    searched = content.parsed(*map(F.col, ("status_code", "error", "content_type", "html")))
    text = C.visible_text(F.when(searched, F.col("html")))
    return snap.select("url", content.keyword_in(text, keyword).alias("keyword_found"))


def keyword_hits_by_host(spark: SparkSession, folder: str,
                         keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Per host: snapshot pages, parsed pages, keyword hits and hit rate.
    One scan of the snapshot; the parse flag comes from the same pass."""
    scanned = content.scan_responses(latest_snapshot(spark, folder, ("host",)))
    is_parsed = F.col("_scannable") & (F.col("status_code") < 400)
    hit = is_parsed & content.keyword_in(F.col("_text"), keyword)
    return (
        scanned.groupBy(F.lower("host").alias("host"))
        .agg(F.count(F.lit(1)).alias("pages"),
             F.count_if(is_parsed).alias("parsed_pages"),
             F.count_if(hit).alias("hits"))
        .withColumn("hit_rate", F.when(F.col("parsed_pages") > 0,
                                       F.col("hits") / F.col("parsed_pages")))
    )


def keyword_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot pages that match each crawl spec's keyword, without
    crawling: ``crawl_id, url``.

    Specs are grouped by lower-cased keyword and policy; every snapshot page
    is scanned once, its text stored, however many keywords there are, and tested against each distinct keyword, then joined
    back to the specs that asked for it.
    """
    pages = storage.write_attempt(_searchable(spark, folder), storage.new_work_dir(spark, "page-texts"))
    return content.pages_for_specs(spark.read.parquet(pages), read_table(spark, folder, "crawl_specs")).select("crawl_id", "url")


def _searchable(spark, folder):
    """Snapshot pages that can be parsed, with their text."""
    scanned = content.scan_responses(latest_snapshot(spark, folder))
    return scanned.where(F.col("_scannable")).select("url", "status_code", "_text")


def keyword_index(spark: SparkSession, folder: str, index_dir: str | None = None) -> DataFrame:
    """Snapshot pages that match each crawl spec's keyword, answered from an
    index of all page text: ``crawl_id, url``.

    The index is written under ``index_dir`` before any keyword is looked at;
    where that folder holds one already, it is used as it is. So new keywords
    cost a look-up, not another scan of the pages."""
    index = _out(spark, index_dir, "keyword-index")
    if not substrings.is_index(spark, index):
        substrings.write_index(_searchable(spark, folder), index)
    specs = read_table(spark, folder, "crawl_specs").where(F.col("keyword").isNotNull()).select(
        "crawl_id", substrings.lower_cased(F.col("keyword")).alias("kw"),
        F.coalesce(F.col("parse_error_pages"), F.lit(False)).alias("per"))
    found = substrings.pages_containing(spark, index, specs.select("kw").distinct())
    return found.join(specs, "kw").where((F.col("status_code") < 400) | F.col("per")).select("crawl_id", "url")


def page_search(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every parsed snapshot page that has a word of a crawl spec's keyword,
    with its BM25 score: ``crawl_id, url, score``.

    Page texts, then the index of their terms, are stored under ``out_dir``;
    searches read only the index."""
    usable = content.parsed(*map(F.col, ("status_code", "error", "content_type", "html")))
    texts = latest_snapshot(spark, folder).where(usable).select("url", C.visible_text(F.col("html")).alias("text"))
    out = _out(spark, out_dir, "page-search")
    texts = spark.read.parquet(storage.write_attempt(texts, f"{out}/texts"))
    index = spark.read.parquet(storage.write_attempt(ranking.term_index(texts), f"{out}/terms"))
    return ranking.best_matches(index, texts.count(), read_table(spark, folder, "crawl_specs"))


def main_text(spark: SparkSession, folder: str, min_pages: int = 5) -> DataFrame:
    """What each snapshot page itself says, without menus, footers and other
    text that at least ``min_pages`` pages of its host repeat."""
    usable = content.parsed(*map(F.col, ("status_code", "error", "content_type", "html")))
    blocks = latest_snapshot(spark, folder, ("host",)).where(usable).select(
        "url", F.lower("host").alias("host"), C.text_blocks(F.col("html")).alias("blocks"))
    path = storage.write_attempt(blocks, storage.new_work_dir(spark, "text-blocks"))
    return content.main_text(spark.read.parquet(path), min_pages)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every stored HTML body, one row per fetch."""
    pages = _fetches(spark, folder).select("fetch_id", "html").where(F.col("html").isNotNull())
    return content.page_texts(snapshot.dedupe_fetches(pages, parse_parallelism(spark)))


def _fetch_bodies(spark, folder):
    pages = _fetches(spark, folder).select("fetch_id", "url", "html").where(F.col("html").isNotNull())
    return snapshot.dedupe_fetches(pages, parse_parallelism(spark))


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every anchor href of every stored HTML body, in document order."""
    return content.page_hrefs(_fetch_bodies(spark, folder))


def resolved_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each href resolved against the URL requested for its page."""
    return content.resolved_hrefs(_fetch_bodies(spark, folder))


def web_links(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved links with an http or https scheme."""
    return content.web_hrefs(resolved_links(spark, folder))


def normalized_links(spark: SparkSession, folder: str) -> DataFrame:
    """Followable links as the exact URL strings a crawler queues."""
    return content.normalized_hrefs(web_links(spark, folder))


# --- the link graph of the snapshot ----------------------------------------

def _linked(spark, folder):
    return content.linked_pages(latest_snapshot(spark, folder))


def _edges(spark, folder):
    return links.flatten_links(_linked(spark, folder))


def _stored_urls(spark, folder):
    return _fetches(spark, folder).select("url").distinct()


def level_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot's link graph: ``src_url, pos, dst_url``."""
    return _edges(spark, folder)


def distinct_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct URL that parsed snapshot pages link to."""
    return links.distinct_targets(_edges(spark, folder))


def unvisited_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets never fetched, with the links pointing to them."""
    return links.unvisited_targets(_edges(spark, folder), _fetches(spark, folder))


def fetch_schedule(spark: SparkSession, folder: str, max_concurrent: int = 10) -> DataFrame:
    """When to fetch every linked URL that was never fetched: time slots with at
    most ``max_concurrent`` URLs and one URL per host, as few as possible."""
    found = unvisited_targets(spark, folder).select("url", links.url_host(F.col("url")).alias("host"))
    path = storage.write_attempt(found, storage.new_work_dir(spark, "unvisited"))
    return frontier.fetch_schedule(spark.read.parquet(path), max_concurrent, parse_parallelism(spark))


def link_text_leads(spark: SparkSession, folder: str) -> DataFrame:
    """URLs never fetched whose links' own text mentions a crawl spec's keyword,
    with these links and the pages they stand on, to fetch the most promising
    first. Only links to such URLs are searched."""
    usable = content.parsed(*map(F.col, ("status_code", "error", "content_type", "html")))
    pages = latest_snapshot(spark, folder).where(usable).select("url", C.link_texts(F.col("url"), F.col("html")).alias("found"))
    anchors = pages.select(F.col("url").alias("src_url"), F.explode(F.arrays_zip("found.abs_urls", "found.texts")).alias("link")).where(
        C.is_web_url(F.col("link.abs_urls"))).select("src_url", C.normalize_url(F.col("link.abs_urls")).alias("url"), F.col("link.texts").alias("_text"))
    unfetched = anchors.join(_fetches(spark, folder).select("url"), "url", "left_anti")
    path = storage.write_attempt(unfetched, storage.new_work_dir(spark, "link-texts"))
    asked = read_table(spark, folder, "crawl_specs").where(F.col("keyword").isNotNull()).select("crawl_id", F.lower("keyword").alias("kw"))
    return content.match_keywords(spark.read.parquet(path), asked.select("kw").distinct()).join(asked, "kw").groupBy(
        "crawl_id", "url").agg(F.count(F.lit(1)).alias("links"), F.count_distinct("src_url").alias("source_pages"))


def inlink_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per linked URL: linking pages, links and whether it is stored."""
    return links.inlink_counts(_edges(spark, folder), _stored_urls(spark, folder))


def outlink_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot page: web links, distinct targets and dangling links."""
    return links.outlink_counts(_linked(spark, folder), _stored_urls(spark, folder))


def host_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """How often pages of one host link to another."""
    return links.host_link_graph(_edges(spark, folder))


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links from healthy pages to missing or failing targets."""
    healthy = _linked(spark, folder).where(F.col("status_code") < 400)
    return links.broken_links(links.flatten_links(healthy),
                              _latest(spark, folder, "status_code", "error"))


def link_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every stored or linked URL, to see which pages matter most
    and which unfetched ones to fetch first."""
    return ranking.link_rank(_linked(spark, folder))


def web_core(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages can reach each other by links, and how all others connect to
    the largest such group, to choose start URLs that reach much."""
    path = storage.write_attempt(_linked(spark, folder).select("url", "links"), storage.new_work_dir(spark, "links"))
    pages = spark.read.parquet(path)
    return core.web_core(pages, links.flatten_links(pages))


def link_reach(spark: SparkSession, folder: str, max_links: int = 3) -> DataFrame:
    """From about how many URLs each URL can be reached within ``max_links``
    links, to see which pages crawls will hardly ever find."""
    return links.link_reach(_linked(spark, folder), max_links)


def url_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Which URL parameters of each host never change what a page says, such as
    session ids, so that crawls can ignore them."""
    usable = content.parsed(*map(F.col, ("status_code", "error", "content_type", "html")))
    pages = latest_snapshot(spark, folder, ("host",)).where(usable & F.col("url").contains("?"))
    return links.url_parameters(pages.select("url", F.lower("host").alias("host"), C.visible_text(F.col("html")).alias("text")))


def approx_distinct_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct link targets per source host."""
    return links.approx_distinct_targets(_edges(spark, folder))


# --- data quality of the fetch log ------------------------------------------

def fetch_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily repeats, late arrivals, malformed rows and missing bodies."""
    return snapshot.fetch_quality_report(_fetches(spark, folder))


def late_fetches(spark: SparkSession, folder: str, threshold_s: float = 3600.0) -> DataFrame:
    """Fetches that reached the table long after they happened."""
    return snapshot.late_fetches(_fetches(spark, folder), threshold_s)


def url_fetch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per URL: fetch count, first and last time, last outcome, changes."""
    return snapshot.url_fetch_history(_fetches(spark, folder))


def host_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per host: successes, client and server errors, exceptions."""
    return snapshot.host_failure_rates(_fetches(spark, folder))


def snapshot_upsert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the fetch log into the snapshot table (validated, repeated
    deliveries dropped, malformed rows quarantined) and read it back."""
    out = _out(spark, out_dir, "snapshot")
    upsert_snapshot(spark, _fetches(spark, folder), f"{out}/snapshot", f"{out}/quarantine")
    return read_snapshot(spark, f"{out}/snapshot")


# --- crawls ---------------------------------------------------------------

def _specs_starts(spark, folder):
    return read_table(spark, folder, "crawl_specs"), read_table(spark, folder, "crawl_starts")


def crawl_spec_check(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rejected crawl specs with the first failing reason, quarantined."""
    specs, starts = _specs_starts(spark, folder)
    out = f"{_out(spark, out_dir, 'spec-check')}/rejected"
    frontier.spec_rejections(specs, starts).write.parquet(out)
    return spark.read.parquet(out)


def seed_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-0 frontier of every valid crawl."""
    return frontier.seed_frontier(*_specs_starts(spark, folder))


def keyword_crawl(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run every requested crawl over the stored web.

    Writes the crawl table (committed level by level), the rejected specs,
    per-depth statistics and per-crawl totals under ``out_dir``. Called again
    with the same folder, it finishes a crawl that was cut off and repeats
    nothing that is complete."""
    specs, starts = _specs_starts(spark, folder)
    out = _out(spark, out_dir, "keyword-crawl")
    crawl = crawl_snapshot(spark, specs, starts, _fetches(spark, folder), f"{out}/work")
    storage.step(spark, f"{out}/rejected", lambda: frontier.spec_rejections(specs, starts))
    storage.step(spark, f"{out}/depth_stats", lambda: reports.depth_stats(crawl))
    storage.step(spark, f"{out}/totals", lambda: reports.crawl_totals(crawl, frontier.valid_specs(specs)))
    return crawl


def _crawl(spark, folder, crawl=None, cap=True, distances_only=False):
    if crawl is not None:
        return crawl
    specs, starts = _specs_starts(spark, folder)
    return crawl_snapshot(spark, specs, starts, _fetches(spark, folder), cap=cap,
                          distances_only=distances_only)


def crawl_depth_report(spark: SparkSession, folder: str, crawl: DataFrame | None = None) -> DataFrame:
    """Pages fetched and keyword hits per crawl and depth."""
    return reports.depth_stats(_crawl(spark, folder, crawl))


def crawl_totals(spark: SparkSession, folder: str, crawl: DataFrame | None = None) -> DataFrame:
    """Total pages and hits of every valid crawl (zeros included)."""
    specs = read_table(spark, folder, "crawl_specs")
    return reports.crawl_totals(_crawl(spark, folder, crawl), frontier.valid_specs(specs))


def crawl_results(spark: SparkSession, folder: str, crawl: DataFrame | None = None) -> DataFrame:
    """Each attempted URL of each crawl with its keyword flag and depth."""
    return reports.crawl_results(_crawl(spark, folder, crawl))


def crawl_log_rows(spark: SparkSession, folder: str, crawl: DataFrame | None = None) -> DataFrame:
    """The crawls' log entries with status and links found."""
    return reports.crawl_log(_crawl(spark, folder, crawl))


def crawl_coverage(spark: SparkSession, folder: str, crawl: DataFrame | None = None) -> DataFrame:
    """Per crawl: pages the snapshot answered, lacked or that failed."""
    return reports.crawl_coverage(_crawl(spark, folder, crawl), _stored_urls(spark, folder))


def crawl_back_links(spark: SparkSession, folder: str, crawl: DataFrame | None = None) -> DataFrame:
    """Per crawl and depth: links to pages fetched earlier, at the same depth or never."""
    return reports.crawl_back_links(_crawl(spark, folder, crawl))


def host_crawl_budget(spark: SparkSession, folder: str, crawl: DataFrame | None = None) -> DataFrame:
    """Per crawl and host: pages fetched, keyword hits and failures."""
    return reports.host_crawl_budget(_crawl(spark, folder, crawl))


def crawl_host_spread(spark: SparkSession, folder: str, crawl: DataFrame | None = None) -> DataFrame:
    """Per crawl and depth: distinct hosts and the busiest host's share of the level."""
    return reports.crawl_host_spread(_crawl(spark, folder, crawl))


def crawl_keyword_yield(spark: SparkSession, folder: str, crawl: DataFrame | None = None) -> DataFrame:
    """Per crawl and depth: hits per fetched page and how full the cap was."""
    specs = read_table(spark, folder, "crawl_specs")
    return reports.crawl_keyword_yield(_crawl(spark, folder, crawl), frontier.valid_specs(specs))


def crawl_revisit_cost(spark: SparkSession, folder: str, crawl: DataFrame | None = None) -> DataFrame:
    """URLs cut by the cap at one level and fetched at a later one, with the delay."""
    specs, starts = _specs_starts(spark, folder)
    return reports.crawl_revisit_cost(_crawl(spark, folder, crawl), frontier.seed_frontier(specs, starts))


def crawl_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Which results of the requested crawls are out of date: each crawl over the
    web as stored when it was requested, against the same crawl now."""
    specs, starts = _specs_starts(spark, folder)
    return reports.crawl_drift(*crawls_then_and_now(spark, specs, starts, _fetches(spark, folder), storage.new_work_dir(spark, "drift")))


def cap_pressure(spark: SparkSession, folder: str, crawl: DataFrame | None = None) -> DataFrame:
    """Per crawl and depth: candidates, URLs kept and URLs the cap cut."""
    specs, starts = _specs_starts(spark, folder)
    crawl = _crawl(spark, folder, crawl)
    return reports.cap_pressure(crawl, frontier.seed_frontier(specs, starts),
                                frontier.valid_specs(specs))


def host_balanced_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Run every requested crawl with its per-level cap shared among hosts in
    turns, so that hosts early in URL order don't use it up."""
    specs, starts = _specs_starts(spark, folder)
    return crawl_snapshot(spark, specs, starts, _fetches(spark, folder), choose=frontier.share_frontier)


def live_crawl(spark: SparkSession, folder: str, fetcher=None, work_dir: str | None = None) -> DataFrame:
    """Run every requested crawl over live HTTP, with up to ten requests in
    flight per task, or with another ``fetcher``."""
    specs, starts = _specs_starts(spark, folder)
    work = work_dir or storage.new_work_dir(spark, "live-crawl")
    return run_crawl(spark, specs, starts, recorded(fetcher or http.http_fetcher(max_concurrent=10), work), work)


def crawl_paths(spark: SparkSession, folder: str, crawl: DataFrame | None = None) -> DataFrame:
    """How each crawl reached each page: the page that led to it and the
    chain of links from a start URL. Paths grow level by level, each level
    stored before the next uses it."""
    work = storage.new_work_dir(spark, "crawl-paths")
    pages = spark.read.parquet(storage.write_attempt(
        reports.crawl_parents(_crawl(spark, folder, crawl)), f"{work}/parents"))
    start = F.array("url").alias("path")
    done = [storage.write_attempt(pages.where("depth = 0").select("*", start), f"{work}/level-0")]
    for depth in range(1, (pages.agg(F.max("depth")).first()[0] or 0) + 1):
        above = spark.read.parquet(done[-1]).select("crawl_id", F.col("url").alias("parent"), F.col("path").alias("above"))
        level = pages.where(F.col("depth") == depth).join(above, ["crawl_id", "parent"]).select(
            *pages.columns, F.concat("above", F.array("url")).alias("path"))
        done.append(storage.write_attempt(level, f"{work}/level-{depth}"))
    return reduce(DataFrame.unionByName, map(spark.read.parquet, done))


def capped_frontier(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Depth-1 frontier of each crawl with at least two levels, after
    de-duplication, removal of depth-0 URLs and the cap, with each URL's
    rank in URL order."""
    specs, starts = _specs_starts(spark, folder)
    two_levels = specs.where(F.col("max_depth") >= 2)
    out = _out(spark, out_dir, "capped-frontier")
    crawl_snapshot(spark, two_levels.withColumn("max_depth", F.lit(2)), starts,
                   _fetches(spark, folder), out, distances_only=True)
    kept = frontier_at(spark, out, 1)
    if kept is None:
        return spark.createDataFrame([], "crawl_id bigint, url string, rank int")
    ranked = kept.where(F.col("rank").isNotNull())
    free = frontier.rank_in_order(kept.where(F.col("rank").isNull()).drop("rank"),
                                  "crawl_id", "url", parse_parallelism(spark))
    return ranked.unionByName(free).select("crawl_id", "url", "rank")


def seed_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest link distance from each crawl's start URLs to every URL it
    reaches within its depth, ignoring the cap."""
    return _crawl(spark, folder, cap=False, distances_only=True).select(
        "crawl_id", "url", F.col("depth").alias("distance"))


def crawl_restart(spark: SparkSession, folder: str, work_dir: str | None = None,
                  stop_after_levels: int | None = 1) -> DataFrame:
    """Run the crawls, stopping after ``stop_after_levels`` committed levels,
    then resume in the same working folder and finish.

    Resuming reads the committed levels back instead of fetching them
    again, so the final table equals that of an uninterrupted run."""
    specs, starts = _specs_starts(spark, folder)
    fetches = _fetches(spark, folder)
    work = work_dir or storage.new_work_dir(spark, "crawl-restart")
    fetcher = SnapshotFetcher.materialized(spark, fetches, f"{work}/snapshot_index")
    if stop_after_levels is not None:
        run_crawl(spark, specs, starts, fetcher, work, max_levels=stop_after_levels)
    return run_crawl(spark, specs, starts, fetcher, work)


def crawl_entry(spark: SparkSession, folder: str,
                start_url: str = "https://www.hubnest.test/", keyword: str = "lumen",
                max_depth: int = 2, max_urls: int | None = 100,
                parse_error_pages: bool = False, out_dir: str | None = None,
                run_start: datetime | None = None, fetcher=None) -> DataFrame:
    """Crawl from one start URL over the stored web, or with a ``fetcher`` such
    as ``http_fetcher()`` over the live one, and report pages and hits per depth. Results, log rows and depth statistics are filed under
    the run's start time in ``out_dir``.

    Each run works in a folder of its own, named by its start time and all
    that it was asked for. So a run that was cut off is resumed when it is
    asked for again, and never taken for another."""
    started = time.perf_counter()
    out = _out(spark, out_dir, "crawl-entry")
    run_ts = writers.run_timestamp(run_start or datetime.now(timezone.utc))
    asked = repr((folder, start_url, keyword, max_depth, max_urls, parse_error_pages))
    run = f"run_ts={run_ts}/crawl={hashlib.sha256(asked.encode()).hexdigest()[:16]}"
    if fetcher is None:
        fetcher = SnapshotFetcher.materialized(spark, _fetches(spark, folder), f"{out}/work/{run}/snapshot_index")
    else:
        fetcher = recorded(fetcher, f"{out}/work/{run}")
    crawl = crawl_one(spark, fetcher, start_url, keyword, max_depth, max_urls,
                      parse_error_pages, work_dir=f"{out}/work/{run}")
    writers.write_run_partition(reports.crawl_results(crawl).drop("crawl_id"), f"{out}/results", run_ts)
    writers.write_run_partition(reports.crawl_log(crawl).drop("crawl_id"), f"{out}/log", run_ts)
    stats = reports.depth_stats(crawl).drop("crawl_id")
    writers.write_run_partition(stats, f"{out}/depth_stats", run_ts)
    if not storage.is_committed(spark, f"{out}/log_text/{run}"):
        lines = reports.crawl_log_lines(reports.crawl_log(crawl), time.perf_counter() - started,
                                        parse_parallelism(spark))
        writers.write_text_lines(lines, f"{out}/log_text/{run}", ("line_no",))
    return stats.select("depth", "pages_crawled", "keyword_hits")


def fetch_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the crawls' distinct start URLs over live HTTP, sequentially
    within each task."""
    urls = snapshot.distinct_start_urls(read_table(spark, folder, "crawl_starts"))
    return http.fetch_pages(urls, partitions=spark.sparkContext.defaultParallelism)


def fetch_pages_concurrent(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the crawls' distinct start URLs over live HTTP with up to ten
    requests in flight per task."""
    urls = snapshot.distinct_start_urls(read_table(spark, folder, "crawl_starts"))
    return http.fetch_pages_concurrent(urls, partitions=spark.sparkContext.defaultParallelism)


# --- page logs of timed runs -------------------------------------------------

def _runs(spark, folder):
    return read_table(spark, folder, "bench_runs")


def _pages(spark, folder):
    return read_table(spark, folder, "run_pages")


def run_page_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the logged runs of a workload crawled the same pages."""
    return reports.run_page_overlap(_pages(spark, folder), scaling.dedupe_runs(_runs(spark, folder)))


def status_labels(spark: SparkSession, folder: str) -> DataFrame:
    """OK/FAIL/ERR label and rendered log line of every page-log entry."""
    return reports.status_labels(_pages(spark, folder))


def log_depth_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Start and size of each depth section of every run's log."""
    return reports.depth_sections(_pages(spark, folder))


def run_logs_combined(spark: SparkSession, folder: str) -> DataFrame:
    """All runs' page logs stacked and tagged with their configuration."""
    return reports.combine_run_logs(_pages(spark, folder), scaling.dedupe_runs(_runs(spark, folder)))


def run_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded run totals reconciled with the page logs."""
    return reports.run_total_check(_pages(spark, folder), scaling.dedupe_runs(_runs(spark, folder)))


def failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failed page fetches per mode and failure kind."""
    return reports.failure_counts(_pages(spark, folder), scaling.dedupe_runs(_runs(spark, folder)))


def run_log_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the text crawl log of every logged run (runs ordered by
    cores, run and run_id) and return its lines.

    The numbered lines are stored once as Parquet; the text log is written
    from that table, so the log is computed a single time."""
    runs = scaling.dedupe_runs(_runs(spark, folder))
    out = _out(spark, out_dir, "run-log")
    lines = reports.run_log_lines(_pages(spark, folder), runs, parse_parallelism(spark)).join(
        runs.select("run_id", "cores", "run"), "run_id")
    lines.write.parquet(f"{out}/lines")
    stored = spark.read.parquet(f"{out}/lines")
    writers.write_text_lines(stored, f"{out}/log", ("cores", "run", "run_id", "line_no"))
    return stored.select("run_id", "line_no", "line")


def run_log_import(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The page rows of every logged run, read back from the text log that
    ``run_log_export`` writes. Pages, one record per run, and lines that fit
    no form of the log are stored under ``out_dir``."""
    out = _out(spark, out_dir, "run-log-import")
    run_log_export(spark, folder, f"{out}/export")
    return run_logs.import_run_logs(spark, f"{out}/export/log", f"{out}/imported")


# --- scaling reports ----------------------------------------------------------

def _scaling_outputs(spark, runs, out, run_start):
    report = scaling.scaling_report(runs)
    run_ts = writers.run_timestamp(run_start or datetime.now(timezone.utc))
    writers.write_scaling_csv(scaling.run_times_wide(report, runs), f"{out}/{run_ts}/csv")
    writers.write_scaling_json(report, f"{out}/{run_ts}/json")
    return writers.read_scaling_json(spark, f"{out}/{run_ts}/json")


def benchmark_scaling(spark: SparkSession, folder: str, out_dir: str | None = None,
                      run_start: datetime | None = None) -> DataFrame:
    """The scaling report, written as rounded CSV and full-precision JSON
    lines under the run's start time."""
    return _scaling_outputs(spark, _runs(spark, folder), _out(spark, out_dir, "benchmark"), run_start)


def crawl_benchmark(spark: SparkSession, folder: str, num_runs: int = 3, out_dir: str | None = None) -> DataFrame:
    """Run every requested crawl ``num_runs`` times over the stored web and
    return one record per crawl and run, with its time, pages and hits.

    Records are added to the run history ``bench_runs`` in ``out_dir``, which
    keeps those of earlier calls, so ``benchmark_scaling(spark, out_dir)``
    reports on all of them. The report of these runs alone is written too."""
    specs, starts = _specs_starts(spark, folder)
    out = _out(spark, out_dir, "crawl-benchmark")
    started = datetime.now(timezone.utc)
    records = timed_crawls(spark, specs, starts, _fetches(spark, folder), num_runs, storage.new_work_dir(spark, "timed-crawls"))
    records.write.mode("append").parquet(table_path(out, "bench_runs"))
    _scaling_outputs(spark, records, f"{out}/reports", started)
    return records


def run_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per configuration: run count, ordered run times, mean and sample standard deviation."""
    return scaling.run_time_stats(_runs(spark, folder))


def first_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per configuration: the page and hit counts of its first run."""
    return scaling.first_run_counts(_runs(spark, folder))


def speedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per configuration: speedup over the series' smallest core count."""
    return scaling.speedup_report(_runs(spark, folder))


def karp_flatt(spark: SparkSession, folder: str) -> DataFrame:
    """Per configuration: the Karp-Flatt serial fraction from its speedup."""
    return scaling.karp_flatt_report(_runs(spark, folder))


def run_times_wide(spark: SparkSession, folder: str, num_runs: int = 3) -> DataFrame:
    """The scaling report in wide form with one column per run."""
    runs = _runs(spark, folder)
    return scaling.run_times_wide(scaling.scaling_report(runs), runs, num_runs)


def warm_scaling_report(spark: SparkSession, folder: str, warmup: int = 1) -> DataFrame:
    """The scaling report without warm-up runs."""
    return scaling.warm_scaling_report(_runs(spark, folder), warmup)


def run_validation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Runs that cannot enter the report, quarantined with their reasons."""
    out = f"{_out(spark, out_dir, 'run-validation')}/rejected"
    scaling.run_validation(_runs(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def speedup_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How far each configuration's speedup is from linear speedup."""
    return scaling.speedup_gap(scaling.scaling_report(_runs(spark, folder)))


def speedup_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """How far each configuration's speedup can be trusted, given how much its
    run times vary."""
    return intervals.speedup_intervals(_runs(spark, folder))


def run_time_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When a configuration's run times changed lastingly, such as after a
    slow-down."""
    return shifts.run_time_shifts(_runs(spark, folder), parse_parallelism(spark))


def scaling_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Change in time and serial fraction from one core count to the next."""
    return scaling.scaling_trend(scaling.scaling_report(_runs(spark, folder)))


def amdahl_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Amdahl's law fitted to each series: serial and parallel seconds."""
    return scaling.amdahl_fit(scaling.speedup_report(_runs(spark, folder)))


def compare_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Synchronous over asynchronous mean time at equal core counts."""
    return scaling.compare_modes(scaling.scaling_report(_runs(spark, folder)))


def crawl_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Pages per second of each configuration, ranked within its series."""
    return scaling.crawl_throughput(scaling.scaling_report(_runs(spark, folder)))


def approx_run_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of run time per configuration."""
    return scaling.run_time_quantiles(_runs(spark, folder))


def scaling_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the rounded wide report as CSV and read it back."""
    out = f"{_out(spark, out_dir, 'scaling-csv')}/csv"
    writers.write_scaling_csv(run_times_wide(spark, folder), out)
    return writers.read_scaling_csv(spark, out)


def scaling_json(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the report as JSON lines and read it back."""
    out = f"{_out(spark, out_dir, 'scaling-json')}/json"
    writers.write_scaling_json(scaling.scaling_report(_runs(spark, folder)), out)
    return writers.read_scaling_json(spark, out)


def run_partition_write(spark: SparkSession, folder: str, out_dir: str | None = None,
                        run_start: datetime | None = None) -> DataFrame:
    """File the scaling report under its run's start time, leaving other
    runs' partitions untouched; return this run's partition."""
    out = f"{_out(spark, out_dir, 'runs')}/scaling"
    run_ts = writers.run_timestamp(run_start or datetime.now(timezone.utc))
    report = scaling.scaling_report(_runs(spark, folder)).select(
        "workload", "mode", "cores", "avg_time", "speedup", "karp_flatt")
    writers.write_run_partition(report, out, run_ts)
    return spark.read.parquet(out).where(F.col("run_ts") == run_ts).select(
        "run_ts", "workload", "mode", "cores", "avg_time", "speedup", "karp_flatt")


# --- streaming ----------------------------------------------------------------

def fetch_status_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hourly fetch and failure counts per host, maintained by a streaming
    query over the fetch log; returns the final counts."""
    from arachne.streaming import jobs as streams

    out = _out(spark, out_dir, "fetch-status")
    stream = streams.read_table_stream(spark, folder, "fetches")
    streams.run_fetch_status_stream(stream, f"{out}/checkpoint", f"{out}/counts")
    return streams.read_fetch_status(spark, f"{out}/counts")


def keyword_watch(spark: SparkSession, folder: str, out_dir: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """When each page first mentioned each requested keyword, and how many of
    its fetches did, kept current by a streaming query over the fetch log.

    Called again with the same ``out_dir``, it goes on with the fetches that
    came since. ``max_files`` bounds the files read per micro-batch."""
    from arachne.streaming import jobs as streams

    out = _out(spark, out_dir, "keyword-watch")
    stream = streams.read_table_stream(spark, folder, "fetches", max_files)
    streams.run_keyword_watch_stream(stream, read_table(spark, folder, "crawl_specs"), f"{out}/checkpoint", f"{out}/mentions")
    return streams.read_keyword_watch(spark, f"{out}/mentions")


def snapshot_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The snapshot table kept current by a streaming query over the fetch
    log; returns the final table."""
    from arachne.streaming import jobs as streams

    out = _out(spark, out_dir, "snapshot-stream")
    stream = streams.read_table_stream(spark, folder, "fetches")
    streams.run_snapshot_stream(stream, f"{out}/checkpoint", f"{out}/snapshot", f"{out}/quarantine")
    return read_snapshot(spark, f"{out}/snapshot")


def run_stream_scaling(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The scaling report maintained by a streaming query over the run
    history; returns the report after the last micro-batch."""
    from arachne.streaming import jobs as streams

    out = _out(spark, out_dir, "run-stream")
    stream = streams.read_table_stream(spark, folder, "bench_runs")
    streams.run_scaling_stream(stream, f"{out}/checkpoint", f"{out}/out")
    return streams.read_scaling_stream(spark, f"{out}/out")
