"""The breadth-first keyword crawl, over the stored web or live HTTP.

Many crawls run together, one level at a time. For level ``d``:

1. candidates are the crawls' start URLs (``d = 0``) or the distinct links
   of their pages at ``d - 1``, minus every URL the crawl fetched before;
2. each crawl keeps its first ``max_urls`` candidates in URL order;
3. the distinct URLs of the level are fetched once, scanned once in an
   Arrow-batched Python pass, and judged per crawl (keyword and error-page
   policy are the crawl's own);
4. the level's page records are written as Parquet and committed.

Each step (frontier, level) writes a fresh attempt folder and counts once
Spark has committed it; nothing written before is ever replaced or removed.
Only committed steps are read, so a job stopped at any point and started
again with the same working folder continues after the last committed level
and ends with the same table as an uninterrupted run. The driver learns only
whether a level's frontier came out empty; the frontier, the visited set and
all pages stay distributed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arachne.operators import content, frontier, reports, snapshot
from arachne.plans import storage
from arachne.schemas import BENCH_RUNS, CRAWL_PAGE

Fetcher = Callable[[DataFrame], DataFrame]

_SPEC_COLUMNS = ("crawl_id", "keyword", "max_depth", "max_urls", "parse_error_pages")


class SnapshotFetcher:
    """Answers fetches from a stored fetch log instead of the network.

    The latest fetch of each URL (ties to the larger ``fetch_id``) is found
    once with a narrow aggregate and kept as an index ``url -> fetch_id``;
    each level then looks its URLs up in the index and pulls only those
    fetches' bodies. A URL that was never fetched answers 404 with no body.
    """

    def __init__(self, fetches: DataFrame, index: DataFrame | None = None):
        self.fetches = fetches.select("fetch_id", "status_code", "error", "content_type", "html")
        if index is None:
            index = (
                fetches.groupBy("url")
                .agg(F.max(F.struct("fetched_ts", "fetch_id")).alias("_latest"))
                .select("url", F.col("_latest.fetch_id").alias("fetch_id"))
            )
        self.index = index

    @classmethod
    def materialized(cls, spark: SparkSession, fetches: DataFrame, path: str) -> "SnapshotFetcher":
        """A fetcher whose index is stored at ``path`` (reused when already
        committed there, as on a restart)."""
        index = storage.step(spark, path, lambda: cls(fetches).index)
        return cls(fetches, spark.read.parquet(index))

    def __call__(self, urls: DataFrame) -> DataFrame:
        hits = urls.select("url").join(self.index, "url", "left")
        wanted = hits.select("fetch_id").where(F.col("fetch_id").isNotNull())
        bodies = self.fetches.join(wanted, "fetch_id", "left_semi").distinct()
        return hits.join(bodies, "fetch_id", "left").select(
            "url",
            F.when(F.col("fetch_id").isNull(), F.lit(404))
            .otherwise(F.col("status_code")).alias("status_code"),
            "error", "content_type", "html",
        )


class ParsedSnapshot:
    """The stored web, parsed once for a set of crawls.

    Page bodies are read a single time, however deep the crawls go: into one
    table of pages with their links and one of the pages that mention each
    crawl's keyword. Levels are then answered by joins with these."""

    def __init__(self, pages: DataFrame, mentions: DataFrame):
        self.pages, self.mentions = pages, mentions

    @classmethod
    def materialized(cls, spark: SparkSession, fetches: DataFrame, specs: DataFrame, path: str) -> "ParsedSnapshot":
        """Both tables, stored under ``path`` (reused when already committed
        there, as on a restart)."""
        columns = ("fetch_id", "url", "fetched_ts", "status_code", "error", "content_type", "html")
        scanned = spark.read.parquet(storage.step(spark, f"{path}/pages", lambda: content.scan_responses(
            snapshot.latest_fetches(fetches.select(*columns), parse_parallelism(spark)))))
        keywords = specs.select(F.lower("keyword").alias("kw")).where("kw is not null").distinct()
        mentions = storage.step(spark, f"{path}/mentions", lambda: content.match_keywords(
            scanned.where("_scannable").select("url", "_text"), keywords))
        return cls(scanned.select("url", "status_code", "error", "_scannable", "_links"), spark.read.parquet(mentions))

    def level(self, kept: DataFrame, specs: DataFrame) -> DataFrame:
        """Page records of the URLs ``kept`` (crawl_id, url) of each crawl. A
        URL that was never fetched answers 404."""
        asked = kept.select("crawl_id", "url").join(specs.select(
            "crawl_id", F.lower("keyword").alias("kw"), F.coalesce("parse_error_pages", F.lit(False)).alias("per")), "crawl_id")
        found = asked.join(self.pages.withColumn("stored", F.lit(True)), "url", "left").join(
            self.mentions.withColumn("mentioned", F.lit(True)), ["url", "kw"], "left")
        return self.records(found, F.col("stored").isNotNull())

    @staticmethod
    def records(found: DataFrame, stored: Column) -> DataFrame:
        """Page records of URLs joined with what is stored of them."""
        parsed = F.coalesce(F.col("_scannable") & ((F.col("status_code") < 400) | F.col("per")), F.lit(False))
        return found.select(
            "crawl_id", "url", F.when(~stored, 404).otherwise(F.col("status_code")).alias("status_code"), "error",
            (parsed & F.col("mentioned").isNotNull()).alias("keyword_found"),
            F.when(parsed, F.col("_links")).otherwise(F.array().cast("array<string>")).alias("links"))


class ParsedHistory(ParsedSnapshot):
    """The stored web as it was at a moment of each crawl's own.

    ``pages`` and ``mentions`` hold every fetch, not only the latest of its URL,
    with the ``fetch_id`` in both; ``moments`` has (crawl_id, moment). A URL
    answers with its latest fetch up to the crawl's moment, found by a narrow
    aggregate that combines map-side, and with 404 when there was none."""

    def __init__(self, pages: DataFrame, mentions: DataFrame, moments: DataFrame):
        super().__init__(pages, mentions)
        self.moments = moments

    @staticmethod
    def parsed(spark: SparkSession, fetches: DataFrame, specs: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
        """The pages and mentions of all fetches, each parsed once and stored
        under ``path``."""
        columns = ("fetch_id", "url", "fetched_ts", "status_code", "error", "content_type", "html")
        scanned = spark.read.parquet(storage.step(spark, f"{path}/pages", lambda: content.scan_responses(
            snapshot.dedupe_fetches(fetches.select(*columns), parse_parallelism(spark)))))
        keywords = specs.select(F.lower("keyword").alias("kw")).where("kw is not null").distinct()
        mentions = storage.step(spark, f"{path}/mentions", lambda: content.match_keywords(
            scanned.where("_scannable").select("fetch_id", "_text"), keywords))
        return scanned.drop("_text", "content_type"), spark.read.parquet(mentions)

    def level(self, kept: DataFrame, specs: DataFrame) -> DataFrame:
        asked = kept.select("crawl_id", "url").join(self.moments, "crawl_id")
        latest = asked.join(self.pages.select("url", "fetched_ts", "fetch_id"), "url").where("fetched_ts <= moment").groupBy(
            "crawl_id", "url").agg(F.max(F.struct("fetched_ts", "fetch_id"))["fetch_id"].alias("fetch_id"))
        answers = latest.join(self.pages.drop("url", "fetched_ts"), "fetch_id")
        found = kept.select("crawl_id", "url").join(specs.select(
            "crawl_id", F.lower("keyword").alias("kw"), F.coalesce("parse_error_pages", F.lit(False)).alias("per")), "crawl_id").join(
            answers, ["crawl_id", "url"], "left").join(
            self.mentions.withColumn("mentioned", F.lit(True)), ["fetch_id", "kw"], "left")
        return self.records(found, F.col("fetch_id").isNotNull())


def crawls_then_and_now(spark: SparkSession, specs: DataFrame, starts: DataFrame, fetches: DataFrame,
                        work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Every valid crawl over the web as stored when it was submitted, and over
    the web as stored now. Page bodies are parsed once for both."""
    valid = frontier.valid_specs(specs)
    pages, mentions = ParsedHistory.parsed(spark, fetches, valid, f"{work_dir}/parsed")
    moments = {"then": F.col("submitted_ts"), "now": F.lit(datetime(9999, 1, 1, tzinfo=timezone.utc))}
    then, now = (run_crawl(spark, specs, starts, ParsedHistory(pages, mentions, valid.select("crawl_id", moment.alias("moment"))),
                           f"{work_dir}/{name}") for name, moment in moments.items())
    return then, now


def recorded(fetcher: Fetcher, work_dir: str) -> Fetcher:
    """``fetcher`` with its responses written under ``work_dir`` and read
    back. A live page may answer differently when asked again, so a lost
    executor must not cause stored URLs to be fetched anew."""
    def fetch(urls: DataFrame) -> DataFrame:
        return urls.sparkSession.read.parquet(storage.write_attempt(fetcher(urls), f"{work_dir}/responses"))

    return fetch


def parse_parallelism(spark: SparkSession) -> int:
    """Partitions for the Python parsing stage.

    Parsing is CPU-bound, so it is spread over at least every core rather
    than sized by bytes, which would pack a level's pages into few tasks."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


def fetch_level(kept: DataFrame, specs: DataFrame, fetcher: Fetcher | ParsedSnapshot, depth: int,
                partitions: int) -> DataFrame:
    """Fetch and analyse one level: each distinct URL is fetched and scanned
    once, then judged per crawl with its keyword and error-page policy."""
    if isinstance(fetcher, ParsedSnapshot):
        return fetcher.level(kept, specs).select(
            "crawl_id", "url", F.lit(depth).cast("int").alias("depth"), "status_code", "error", "keyword_found", "links")
    urls = kept.select("url").distinct()
    # Round-robin, so the spread is never elided as already satisfied by an
    # upstream hash partitioning (which adaptive execution may coalesce).
    responses = fetcher(urls).repartition(partitions)
    scanned = content.scan_responses(responses)
    judged = (
        kept.select("crawl_id", "url")
        .join(specs.select("crawl_id", "keyword", "parse_error_pages"), "crawl_id")
        .join(scanned, "url")
    )
    pages = content.apply_policy(
        judged, F.col("keyword"), F.col("parse_error_pages"), keep=("crawl_id",)
    )
    return pages.select(
        "crawl_id", "url", F.lit(depth).cast("int").alias("depth"),
        "status_code", "error", "keyword_found", "links",
    )


def _level_path(work_dir: str, depth: int) -> str:
    return f"{work_dir}/levels/depth={depth:05d}"


def _frontier_path(work_dir: str, depth: int) -> str:
    return f"{work_dir}/frontiers/depth={depth:05d}"


def _unfetched(kept: DataFrame, depth: int) -> DataFrame:
    """Page records for URLs that are reached but not fetched."""
    return kept.select(
        "crawl_id", "url", F.lit(depth).cast("int").alias("depth"),
        F.lit(None).cast("int").alias("status_code"), F.lit(None).cast("string").alias("error"),
        F.lit(False).alias("keyword_found"), F.array().cast("array<string>").alias("links"),
    )


def run_crawl(spark: SparkSession, specs: DataFrame, starts: DataFrame, fetcher: Fetcher | ParsedSnapshot,
              work_dir: str, salt_buckets: int = 64, cap: bool = True,
              max_levels: int | None = None, distances_only: bool = False,
              choose=frontier.cap_frontier,
              on_level: Callable[[int], None] = lambda depth: None) -> DataFrame:
    """Run every valid crawl spec; returns the crawl table
    ``crawl_id, url, depth, status_code, error, keyword_found, links``.

    ``work_dir`` holds the committed frontiers and levels; passing the
    folder of an interrupted run resumes it. With ``cap=False`` the
    per-level cap is ignored, which makes ``depth`` the shortest link
    distance. ``max_levels`` stops after that many committed levels (the
    rest can be resumed later). With ``distances_only`` a crawl's last level
    is recorded without being fetched (its pages' links would not be
    followed), so only ``crawl_id``, ``url`` and ``depth`` of those rows are
    meaningful. ``choose`` applies the cap to a level's candidates;
    ``on_level`` is told the depth of each level once it is committed.
    """
    specs_path = storage.step(spark, f"{work_dir}/specs",
                              lambda: frontier.valid_specs(specs).select(*_SPEC_COLUMNS))
    valid = spark.read.parquet(specs_path)
    if not cap:
        valid = valid.withColumn("max_urls", F.lit(None).cast("int"))
    partitions = parse_parallelism(spark)

    levels: list[DataFrame] = []
    level_paths: list[str] = []
    depth = 0
    while max_levels is None or depth < max_levels:
        level_path = storage.committed_attempt(spark, _level_path(work_dir, depth))
        if level_path is None:

            def candidates_at(depth=depth):
                active = valid.where(F.col("max_depth") > depth)
                if depth == 0:
                    found = (
                        starts.where(F.col("url").isNotNull())
                        .select("crawl_id", "url")
                        .join(active.select("crawl_id"), "crawl_id", "left_semi")
                        .distinct()
                    )
                else:
                    visited = spark.read.schema(CRAWL_PAGE).parquet(*level_paths) \
                        .select("crawl_id", "url")
                    found = frontier.exclude_visited(
                        frontier.next_candidates(levels[-1])
                        .join(active.select("crawl_id"), "crawl_id", "left_semi"),
                        visited,
                    )
                return choose(found, active, salt_buckets)

            kept = spark.read.parquet(
                storage.step(spark, _frontier_path(work_dir, depth), candidates_at))
            if kept.isEmpty():
                break
            if distances_only:
                last = valid.where(F.col("max_depth") == depth + 1).select("crawl_id")
                more = valid.where(F.col("max_depth") > depth + 1).select("crawl_id")
                level = _unfetched(kept.join(last, "crawl_id", "left_semi"), depth)
                inner = kept.join(more, "crawl_id", "left_semi")
                if not inner.isEmpty():
                    level = fetch_level(inner, valid, fetcher, depth, partitions).unionByName(level)
            else:
                level = fetch_level(kept, valid, fetcher, depth, partitions)
            level_path = storage.write_attempt(level, _level_path(work_dir, depth))
            on_level(depth)
        level_paths.append(level_path)
        levels.append(spark.read.schema(CRAWL_PAGE).parquet(level_path))
        depth += 1
    if not level_paths:
        return spark.createDataFrame([], CRAWL_PAGE)
    return spark.read.schema(CRAWL_PAGE).parquet(*level_paths)


def frontier_at(spark: SparkSession, work_dir: str, depth: int) -> DataFrame | None:
    """The committed capped frontier of a crawl run at ``depth``:
    ``crawl_id, url, rank`` (rank is null for uncapped crawls)."""
    path = storage.committed_attempt(spark, _frontier_path(work_dir, depth))
    return None if path is None else spark.read.parquet(path)


def crawl_snapshot(spark: SparkSession, specs: DataFrame, starts: DataFrame,
                   fetches: DataFrame, work_dir: str | None = None,
                   cap: bool = True, distances_only: bool = False,
                   choose=frontier.cap_frontier,
                   on_level: Callable[[int], None] = lambda depth: None) -> DataFrame:
    """Run the crawls over the stored web of ``fetches``."""
    work_dir = work_dir or storage.new_work_dir(spark, "crawl")
    fetcher = ParsedSnapshot.materialized(spark, fetches, frontier.valid_specs(specs), f"{work_dir}/parsed")
    return run_crawl(spark, specs, starts, fetcher, work_dir, cap=cap,
                     distances_only=distances_only, choose=choose, on_level=on_level)


def timed_crawls(spark: SparkSession, specs: DataFrame, starts: DataFrame, fetches: DataFrame,
                 num_runs: int, work_dir: str) -> DataFrame:
    """Run every valid crawl ``num_runs`` times, each time anew, and return one
    run record per crawl and run.

    The crawls of a run share their levels, so each crawl's time ends when the
    last level it has pages in is committed; one that fetches nothing ends
    with the first level. Run ids are hashes of a fresh id of this call, so
    they differ from those of all other calls."""
    call, paths = uuid.uuid4().hex, []
    for run in range(1, num_runs + 1):
        started, clock, ends = datetime.now(timezone.utc), time.perf_counter(), []
        crawl = crawl_snapshot(spark, specs, starts, fetches, f"{work_dir}/run={run}",
                               on_level=lambda depth: ends.append(time.perf_counter() - clock))
        ends = ends or [time.perf_counter() - clock]
        valid = frontier.valid_specs(specs)
        last = crawl.groupBy("crawl_id").agg(F.max("depth").alias("last"))
        record = reports.crawl_totals(crawl, valid).join(last, "crawl_id", "left").join(valid.select("crawl_id", "mode"), "crawl_id")
        paths.append(storage.write_attempt(record.select(
            F.xxhash64(F.lit(call), "crawl_id", F.lit(run)).bitwiseAND(F.lit((1 << 63) - 1)).alias("run_id"), "crawl_id",
            F.concat(F.lit("crawl-"), "crawl_id").alias("workload"),
            F.when(F.lower(F.trim("mode")) == "async", "async").otherwise("sync").alias("mode"),
            F.lit(spark.sparkContext.defaultParallelism).alias("cores"), F.lit(run).alias("run"),
            F.lit(started).alias("started_ts"), F.lit(ends)[F.coalesce("last", F.lit(0))].alias("elapsed_s"),
            "total_pages", "total_hits"), f"{work_dir}/records"))
    return spark.read.schema(BENCH_RUNS).parquet(*paths) if paths else spark.createDataFrame([], BENCH_RUNS)


def crawl_one(spark: SparkSession, fetcher: Fetcher, start_url: str, keyword: str,
              max_depth: int = 2, max_urls: int | None = 100,
              parse_error_pages: bool = False, work_dir: str | None = None) -> DataFrame:
    """Crawl from one start URL with the given keyword, depth and cap.

    Raises ``ValueError`` for a negative depth or cap."""
    if max_depth is None or max_depth < 0:
        raise ValueError(f"max_depth must be at least 0, got {max_depth!r}")
    if max_urls is not None and max_urls < 0:
        raise ValueError(f"max_urls must be at least 0 or None, got {max_urls!r}")
    if keyword is None:
        raise ValueError("keyword must not be None")
    specs = spark.createDataFrame(
        [(0, keyword, max_depth, max_urls, bool(parse_error_pages))],
        "crawl_id bigint, keyword string, max_depth int, max_urls int, parse_error_pages boolean",
    )
    starts = spark.createDataFrame([(0, start_url)], "crawl_id bigint, url string")
    work_dir = work_dir or storage.new_work_dir(spark, "crawl")
    return run_crawl(spark, specs, starts, fetcher, work_dir)
