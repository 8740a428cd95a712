"""Reports over a crawl table and over runs' page logs.

A crawl table has one row per fetched page:
``crawl_id, url, depth, status_code, error, keyword_found, links``.
A page log (``run_pages``) has one row per attempted page of a timed run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arachne.operators.frontier import rank_in_order
from arachne.operators.snapshot import failed

RULE = "=" * 60


def crawl_results(crawl: DataFrame) -> DataFrame:
    """Each attempted URL with its keyword flag and depth."""
    return crawl.select("crawl_id", "url", "keyword_found", "depth")


def links_found(links: Column) -> Column:
    """Web links on a page: the length of its link array (0 when absent)."""
    return F.coalesce(F.size(links), F.lit(0)).cast("int")


def crawl_log(crawl: DataFrame) -> DataFrame:
    """The crawl's log entries: status and the number of web links found,
    counted before de-duplication, per attempted page."""
    return crawl.select(
        "crawl_id", "url", "depth", "status_code", "error", "keyword_found",
        links_found(F.col("links")).alias("links_found"),
    )


def depth_stats(crawl: DataFrame) -> DataFrame:
    """Pages fetched and keyword hits per crawl and depth reached."""
    return crawl.groupBy("crawl_id", "depth").agg(
        F.count(F.lit(1)).alias("pages_crawled"),
        F.count_if("keyword_found").alias("keyword_hits"),
    )


def crawl_totals(crawl: DataFrame, specs: DataFrame) -> DataFrame:
    """Total pages and hits for every crawl of ``specs`` (zeros for a crawl
    that fetched nothing)."""
    totals = crawl.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("total_pages"),
        F.count_if("keyword_found").alias("total_hits"),
    )
    return specs.select("crawl_id").join(totals, "crawl_id", "left").select(
        "crawl_id",
        F.coalesce(F.col("total_pages"), F.lit(0)).alias("total_pages"),
        F.coalesce(F.col("total_hits"), F.lit(0)).alias("total_hits"),
    )


def crawl_coverage(crawl: DataFrame, stored_urls: DataFrame) -> DataFrame:
    """Per crawl: pages, those the snapshot could answer, those it lacked,
    failed pages (missing ones included) and keyword hits."""
    marked = stored_urls.select("url", F.lit(True).alias("_stored"))
    rows = crawl.join(marked, "url", "left")
    stored = F.col("_stored").isNotNull()
    return rows.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(stored).alias("stored"),
        F.count_if(~stored).alias("missing"),
        F.count_if(failed(F.col("status_code"), F.col("error"))).alias("failed"),
        F.count_if("keyword_found").alias("hits"),
    )


def crawl_back_links(crawl: DataFrame) -> DataFrame:
    """Per crawl and depth: web links of the pages fetched at that depth,
    and how many point to URLs the crawl fetched at an earlier depth
    (back links), the same depth, or never."""
    out = crawl.select("crawl_id", "depth", F.explode("links").alias("url"))
    seen = crawl.select("crawl_id", "url", F.col("depth").alias("_at"))
    joined = out.join(seen, ["crawl_id", "url"], "left")
    return joined.groupBy("crawl_id", "depth").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(F.col("_at") < F.col("depth")).alias("back_links"),
        F.count_if(F.col("_at") == F.col("depth")).alias("same_depth_links"),
        F.count_if(F.col("_at").isNull()).alias("unfetched_links"),
    )


def host_crawl_budget(crawl: DataFrame) -> DataFrame:
    """Per crawl and host (lower-cased, without port or user info): pages
    fetched, keyword hits and failed pages, to see which hosts a crawl's
    per-level budget goes to."""
    from arachne.operators.links import url_host

    return crawl.groupBy("crawl_id", url_host(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if("keyword_found").alias("hits"),
        F.count_if(failed(F.col("status_code"), F.col("error"))).alias("failed"),
    )


def crawl_host_spread(crawl: DataFrame) -> DataFrame:
    """Per crawl and depth: pages fetched, distinct hosts, the pages of the
    busiest host and its share of the level, to see whether a capped crawl
    stays on one site."""
    from arachne.operators.links import url_host

    per_host = crawl.groupBy("crawl_id", "depth", url_host(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("_n"))
    return per_host.groupBy("crawl_id", "depth").agg(
        F.sum("_n").alias("pages"),
        F.count(F.lit(1)).alias("hosts"),
        F.max("_n").alias("top_host_pages"),
    ).withColumn("top_host_share", F.col("top_host_pages") / F.col("pages"))


def crawl_keyword_yield(crawl: DataFrame, specs: DataFrame) -> DataFrame:
    """Per crawl and depth: pages, keyword hits, hits per page, and how
    full the level's cap was (null without a cap), to judge whether deeper
    levels still pay off."""
    stats = depth_stats(crawl)
    cap = F.when(F.coalesce(F.col("max_urls"), F.lit(0)) > 0, F.col("max_urls"))
    return stats.join(specs.select("crawl_id", "max_urls"), "crawl_id", "left").select(
        "crawl_id", "depth", "pages_crawled", "keyword_hits",
        (F.col("keyword_hits") / F.col("pages_crawled")).alias("hit_rate"),
        cap.alias("max_urls"),
        (F.col("pages_crawled") / cap).alias("cap_fill"),
    )


def crawl_revisit_cost(crawl: DataFrame, seeds: DataFrame) -> DataFrame:
    """URLs the per-level cap cut at some depth and the crawl fetched at a
    later one: ``crawl_id, url, cut_depth`` (the first depth it was cut),
    ``fetched_depth`` and ``delay`` (levels lost to the cap)."""
    later = (
        crawl.select("crawl_id", (F.col("depth") + 1).alias("depth"), F.explode("links").alias("url"))
        .unionByName(seeds.select("crawl_id", F.lit(0).alias("depth"), "url"))
        .distinct()
    )
    fetched = crawl.select("crawl_id", "url", F.col("depth").alias("fetched_depth"))
    return (
        later.join(fetched, ["crawl_id", "url"])
        .where(F.col("fetched_depth") > F.col("depth"))
        .groupBy("crawl_id", "url", "fetched_depth")
        .agg(F.min("depth").alias("cut_depth"))
        .select("crawl_id", "url", "cut_depth", "fetched_depth",
                (F.col("fetched_depth") - F.col("cut_depth")).alias("delay"))
    )


def cap_pressure(crawl: DataFrame, seeds: DataFrame, specs: DataFrame) -> DataFrame:
    """Per crawl and fetched depth: new candidates (after removing URLs
    fetched at earlier depths), URLs kept, and how many the cap cut.

    Derived from the crawl table alone: depth-0 candidates are the distinct
    start URLs (``seeds``: ``crawl_id, url``); depth ``d`` candidates are
    the distinct links of depth ``d - 1`` pages that the crawl did not fetch
    before ``d``.
    """
    kept = crawl.groupBy("crawl_id", "depth").agg(F.count(F.lit(1)).alias("kept"))
    later = (
        crawl.select("crawl_id", (F.col("depth") + 1).alias("depth"),
                     F.explode("links").alias("url"))
        .distinct()
    )
    fetched = crawl.select("crawl_id", "url", F.col("depth").alias("_fetched_at"))
    new = later.join(fetched, ["crawl_id", "url"], "left").where(
        F.col("_fetched_at").isNull() | (F.col("_fetched_at") >= F.col("depth"))
    )
    first = seeds.select("crawl_id", "url").distinct().withColumn("depth", F.lit(0))
    candidates = (
        first.unionByName(new.select("crawl_id", "depth", "url"))
        .groupBy("crawl_id", "depth").agg(F.count(F.lit(1)).alias("candidates"))
    )
    capped = F.coalesce(F.col("max_urls"), F.lit(0)) > 0
    return (
        kept.join(candidates, ["crawl_id", "depth"], "left")
        .join(specs.select("crawl_id", "max_urls"), "crawl_id", "left")
        .select(
            "crawl_id", "depth",
            F.coalesce(F.col("candidates"), F.col("kept")).alias("candidates"),
            "kept",
            F.when(capped, F.coalesce(F.col("candidates"), F.col("kept")) - F.col("kept"))
            .otherwise(F.lit(0)).cast("bigint").alias("cut"),
        )
    )


# --- page logs of timed runs ---------------------------------------------

def status_label(status_code: Column, error: Column) -> Column:
    """``ERR`` for an exception or without a status, ``OK`` below 400, ``FAIL``
    otherwise."""
    return (
        F.when(error.isNotNull() | status_code.isNull(), F.lit("ERR"))
        .when(status_code < 400, F.lit("OK"))
        .otherwise(F.lit("FAIL"))
    )


def log_line(label: Column, status_code: Column, error: Column, url: Column,
             keyword_found: Column, links: Column) -> Column:
    """One crawl-log line, as in ``  OK   200  <url>  keyword=YES  links=4``
    or ``  ERR  ---  <url>  <exception>``. An entry with neither status nor
    error is shown with ``MissingStatus`` as its error."""
    page = F.concat(
        F.lit("  "), F.rpad(label, 4, " "), F.lit(" "),
        status_code.cast("string"),
        F.lit("  "), url, F.lit("  keyword="),
        F.when(keyword_found, F.lit("YES")).otherwise(F.lit("NO")),
        F.lit("  links="), links.cast("string"),
    )
    err = F.concat(F.lit("  ERR  ---  "), url, F.lit("  "), F.coalesce(error, F.lit("MissingStatus")))
    return F.when(label == "ERR", err).otherwise(page)


def status_labels(run_pages: DataFrame) -> DataFrame:
    """Label and rendered log line of every page-log entry."""
    label = status_label(F.col("status_code"), F.col("error"))
    return run_pages.select(
        "run_id", "seq", label.alias("label"),
        log_line(label, F.col("status_code"), F.col("error"), F.col("url"),
                 F.col("keyword_found"), F.col("links_found")).alias("line"),
    )


def depth_sections(run_pages: DataFrame) -> DataFrame:
    """Where each depth section of a run's log starts, how many URLs it has
    and how many matched."""
    return run_pages.groupBy("run_id", "depth").agg(
        F.count(F.lit(1)).alias("urls"),
        F.min("seq").alias("first_seq"),
        F.count_if("keyword_found").alias("hits"),
    )


def log_totals(run_pages: DataFrame) -> DataFrame:
    """Per run: pages in its log and those that matched."""
    return run_pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("log_pages"),
        F.count_if("keyword_found").alias("log_hits"),
    )


def runs_per_config(runs: DataFrame) -> DataFrame:
    """Distinct runs of each (workload, mode, cores)."""
    return runs.groupBy("workload", "mode", "cores").agg(
        F.count_distinct("run_id").alias("total_runs")
    )


def combine_run_logs(run_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Page logs of all runs stacked, tagged with the run's configuration,
    repetition, number of runs of that configuration and log totals.
    ``runs`` must hold one row per run."""
    tagged = runs.select("run_id", "workload", "mode", "cores", "run").join(
        runs_per_config(runs), ["workload", "mode", "cores"]
    )
    return (
        run_pages.join(tagged, "run_id")
        .join(log_totals(run_pages), "run_id")
        .select(
            "run_id", "seq", "workload", "mode", "cores", "run", "total_runs",
            "depth", "url", "status_code", "error", "keyword_found", "links_found",
            "log_pages", "log_hits",
        )
    )


def run_total_check(run_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Recorded run totals against the run's page log."""
    return log_totals(run_pages).join(
        runs.select("run_id", "total_pages", "total_hits"), "run_id"
    ).select(
        "run_id", "log_pages", "total_pages", "log_hits", "total_hits",
        F.coalesce(
            (F.col("log_pages") == F.col("total_pages"))
            & (F.col("log_hits") == F.col("total_hits")),
            F.lit(False),
        ).alias("consistent"),
    )


def failure_counts(run_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Failed page fetches per fetching mode and failure kind: log entries
    and distinct runs. ``runs`` must hold one row per run."""
    bad = run_pages.where(failed(F.col("status_code"), F.col("error")))
    return (
        bad.join(runs.select("run_id", "mode"), "run_id", "left")
        .groupBy("mode", "status_code", "error")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("run_id").alias("runs"))
    )


def _fmt_elapsed(elapsed: Column) -> Column:
    return F.coalesce(
        F.round(elapsed, 2).cast("decimal(20,2)").cast("string"), F.lit("n/a")
    )


def run_log_lines(run_pages: DataFrame, runs: DataFrame, partitions: int = 8) -> DataFrame:
    """The human-readable log of every logged run, one row per line:
    ``run_id, line_no, line``.

    A run's lines are a blank line and a banner naming cores and
    repetition, then per depth a header and one line per page in ``seq``
    order, then a footer with elapsed time, pages and hits. Line numbers
    come from per-depth offsets and a range-partitioned rank of ``seq``
    (``partitions`` ranges), so no run's log is numbered in one task.
    """
    logged = runs.join(run_pages.select("run_id").distinct(), "run_id", "left_semi")
    heads = logged.join(runs_per_config(runs), ["workload", "mode", "cores"])
    banner = F.concat(
        F.lit("  CORES: "), F.col("cores").cast("string"), F.lit(" | RUN: "),
        F.col("run").cast("string"), F.lit("/"), F.col("total_runs").cast("string"),
    )
    header_lines = heads.select(
        "run_id",
        F.explode(F.array(
            F.struct(F.lit(0).alias("line_no"), F.lit("").alias("line")),
            F.struct(F.lit(1).alias("line_no"), F.lit(RULE).alias("line")),
            F.struct(F.lit(2).alias("line_no"), banner.alias("line")),
            F.struct(F.lit(3).alias("line_no"), F.lit(RULE).alias("line")),
        )).alias("l"),
    ).select("run_id", "l.line_no", "l.line")

    sections = depth_sections(run_pages)
    before = Window.partitionBy("run_id").orderBy("depth").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sections = sections.withColumn(
        "start", F.lit(4) + F.coalesce(F.sum(F.col("urls") + 1).over(before), F.lit(0))
    )
    section_lines = sections.select(
        "run_id", F.col("start").cast("int").alias("line_no"),
        F.concat(F.lit("[DEPTH "), F.col("depth").cast("string"), F.lit("] Processing "),
                 F.col("urls").cast("string"), F.lit(" URLs")).alias("line"),
    )
    label = status_label(F.col("status_code"), F.col("error"))
    entries = run_pages.join(runs.select("run_id"), "run_id", "left_semi")
    ranked = rank_in_order(entries, ["run_id", "depth"], "seq", partitions, "_pos")
    page_lines = (
        ranked.join(sections.select("run_id", "depth", "start"), ["run_id", "depth"])
        .select(
            "run_id",
            (F.col("start") + F.col("_pos")).cast("int").alias("line_no"),
            log_line(label, F.col("status_code"), F.col("error"), F.col("url"),
                     F.col("keyword_found"), F.col("links_found")).alias("line"),
        )
    )
    sizes = sections.groupBy("run_id").agg(
        (F.sum("urls") + F.count(F.lit(1))).alias("body")
    )
    footer = F.concat(
        F.lit("Finished: "), _fmt_elapsed(F.col("elapsed_s")), F.lit("s | Pages: "),
        F.coalesce(F.col("total_pages").cast("string"), F.lit("")), F.lit(" | Hits: "),
        F.coalesce(F.col("total_hits").cast("string"), F.lit("")),
    )
    footer_lines = logged.join(sizes, "run_id").select(
        "run_id", (F.lit(4) + F.col("body")).cast("int").alias("line_no"), footer.alias("line")
    )
    return (
        header_lines.unionByName(section_lines)
        .unionByName(page_lines)
        .unionByName(footer_lines)
        .join(logged.select("run_id"), "run_id", "left_semi")
    )


def crawl_log_lines(log: DataFrame, elapsed_s: float | None, partitions: int = 8) -> DataFrame:
    """The text log of one crawl run, one row per line (``line_no, line``):
    per depth a header and one line per page in URL order, then a footer
    with the elapsed time, pages and hits.

    ``log`` is a crawl log (``crawl_log``) of a single crawl."""
    sections = log.groupBy("depth").agg(F.count(F.lit(1)).alias("urls"))
    before = Window.orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    sections = sections.withColumn(
        "start", F.coalesce(F.sum(F.col("urls") + 1).over(before), F.lit(0)))
    headers = sections.select(
        F.col("start").cast("int").alias("line_no"),
        F.concat(F.lit("[DEPTH "), F.col("depth").cast("string"), F.lit("] Processing "),
                 F.col("urls").cast("string"), F.lit(" URLs")).alias("line"),
    )
    label = status_label(F.col("status_code"), F.col("error"))
    ranked = rank_in_order(log, "depth", "url", partitions, "_pos")
    pages = ranked.join(sections.select("depth", "start"), "depth").select(
        (F.col("start") + F.col("_pos")).cast("int").alias("line_no"),
        log_line(label, F.col("status_code"), F.col("error"), F.col("url"),
                 F.col("keyword_found"), F.col("links_found")).alias("line"),
    )
    totals = log.agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("keyword_found").alias("hits"))
    elapsed = F.lit(None).cast("double") if elapsed_s is None else F.lit(float(elapsed_s))
    footer = totals.join(
        sections.agg((F.sum("urls") + F.count(F.lit(1))).alias("body"))
    ).select(
        F.coalesce(F.col("body"), F.lit(0)).cast("int").alias("line_no"),
        F.concat(F.lit("Finished: "), _fmt_elapsed(elapsed), F.lit("s | Pages: "),
                 F.col("pages").cast("string"), F.lit(" | Hits: "),
                 F.col("hits").cast("string")).alias("line"),
    )
    return headers.unionByName(pages).unionByName(footer)


def run_page_overlap(run_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """How far each logged run crawled the same pages as the first logged
    run of its workload: shared pages, their share of the pages of either
    run, and shared pages that only one of the two found the keyword on.
    ``runs`` must hold one row per run.

    Runs meet their base run on the page's URL, so a workload with a long
    history is spread over tasks."""
    pages = run_pages.groupBy("run_id", "url").agg(F.max("keyword_found").alias("hit"))
    logged = pages.groupBy("run_id").agg(F.count(F.lit(1)).alias("pages")).join(
        runs.select("run_id", "workload", "started_ts"), "run_id")
    first = F.min_by(F.struct("run_id", "pages"), F.struct("started_ts", "run_id"))
    based = logged.join(logged.groupBy("workload").agg(first.alias("base")), "workload").select(
        "run_id", "workload", "pages", F.col("base.run_id").alias("base_run_id"),
        F.col("base.pages").alias("base_pages"))
    base_pages = pages.join(based.select(F.col("base_run_id").alias("run_id")).distinct(), "run_id").select(
        F.col("run_id").alias("base_run_id"), "url", F.col("hit").alias("base_hit"))
    shared = (
        pages.join(based.select("run_id", "base_run_id"), "run_id")
        .join(base_pages, ["base_run_id", "url"])
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("common"),
             F.count_if(F.col("hit") != F.col("base_hit")).alias("changed_hits"))
    )
    common = F.coalesce("common", F.lit(0))
    return based.join(shared, "run_id", "left").select(
        "run_id", "workload", "base_run_id", "pages", common.alias("common"),
        (common / (F.col("pages") + F.col("base_pages") - common)).alias("overlap"),
        F.coalesce("changed_hits", F.lit(0)).alias("changed_hits"),
    )


def crawl_parents(crawl: DataFrame) -> DataFrame:
    """Crawled pages with ``parent``: of the pages the crawl fetched one
    depth earlier that link to the page, the first in URL order (null for
    start URLs)."""
    linked = (
        crawl.select("crawl_id", F.col("url").alias("parent"), (F.col("depth") + 1).alias("depth"),
                     F.explode(F.array_distinct("links")).alias("url"))
        .groupBy("crawl_id", "depth", "url").agg(F.min("parent").alias("parent"))
    )
    return crawl.select("crawl_id", "url", "depth", "keyword_found").join(
        linked, ["crawl_id", "depth", "url"], "left"
    ).select("crawl_id", "url", "depth", "keyword_found", "parent")


def crawl_drift(then: DataFrame, now: DataFrame) -> DataFrame:
    """What two crawl tables of the same crawls disagree on: URLs that only one
    of them fetched (``gained`` now, or ``lost``), and URLs whose depth or
    keyword hit ``changed``."""
    def told(crawl: DataFrame, name: str) -> DataFrame:
        return crawl.select("crawl_id", "url", F.col("depth").alias(f"{name}_depth"), F.col("keyword_found").alias(f"{name}_found"))

    change = F.when(F.col("then_depth").isNull(), "gained").when(F.col("now_depth").isNull(), "lost").otherwise("changed")
    same = F.col("then_depth").eqNullSafe(F.col("now_depth")) & F.col("then_found").eqNullSafe(F.col("now_found"))
    return told(then, "then").join(told(now, "now"), ["crawl_id", "url"], "full").where(~same).select(
        "crawl_id", "url", change.alias("change"), "then_depth", "now_depth", "then_found", "now_found")
