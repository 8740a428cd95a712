"""Crawl frontier operators: spec validation, seeding, visited-set
exclusion and the per-level cap.

A single crawl may hold a large share of all candidates (one crawl can have
very many start URLs), so the cap never sorts a whole crawl in one task:
candidates are salted into buckets, each bucket keeps its own first
``max_urls`` URLs, and only those survivors are ranked per crawl. The
global first ``max_urls`` of a crawl are always among its buckets' first
``max_urls``, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arachne.plans import storage


def valid_spec(keyword="keyword", max_urls="max_urls", max_depth="max_depth"):
    """A crawl spec is valid with a keyword, a cap that is null or at least
    0, and a depth of at least 0."""
    return (
        F.col(keyword).isNotNull()
        & (F.col(max_urls).isNull() | (F.col(max_urls) >= 0))
        & (F.col(max_depth) >= 0)
    )


def valid_specs(specs: DataFrame) -> DataFrame:
    """Valid specs with ``parse_error_pages`` defaulted to false."""
    return specs.where(valid_spec()).withColumn(
        "parse_error_pages", F.coalesce(F.col("parse_error_pages"), F.lit(False))
    )


def spec_rejections(specs: DataFrame, starts: DataFrame) -> DataFrame:
    """Rejected specs with the first failing reason: ``null_keyword``,
    ``negative_max_urls``, ``negative_max_depth`` or ``no_start_url``."""
    has_start = (
        starts.where(F.col("url").isNotNull())
        .select("crawl_id").distinct()
        .withColumn("_has_start", F.lit(True))
    )
    reason = (
        F.when(F.col("keyword").isNull(), F.lit("null_keyword"))
        .when(F.col("max_urls") < 0, F.lit("negative_max_urls"))
        .when(F.col("max_depth") < 0, F.lit("negative_max_depth"))
        .when(F.col("_has_start").isNull(), F.lit("no_start_url"))
    )
    return (
        specs.join(has_start, "crawl_id", "left")
        .select("crawl_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def seed_frontier(specs: DataFrame, starts: DataFrame) -> DataFrame:
    """Depth-0 frontier of every valid crawl: its distinct non-null start
    URLs, verbatim."""
    ok = specs.where(valid_spec()).select("crawl_id")
    return (
        starts.where(F.col("url").isNotNull())
        .select("crawl_id", "url")
        .join(ok, "crawl_id", "left_semi")
        .distinct()
        .withColumn("depth", F.lit(0))
    )


def exclude_visited(candidates: DataFrame, visited: DataFrame) -> DataFrame:
    """Candidates whose (crawl_id, url) was not fetched before."""
    return candidates.join(visited.select("crawl_id", "url"), ["crawl_id", "url"], "left_anti")


def next_candidates(level: DataFrame) -> DataFrame:
    """Distinct link targets of a level's pages, per crawl."""
    return level.select("crawl_id", F.explode("links").alias("url")).distinct()


def _with_caps(candidates: DataFrame, caps: DataFrame, salt_buckets: int) -> DataFrame:
    """Candidates with their crawl's ``max_urls`` and a ``_salt``. Caps are
    repeated for every salt and joined on both, so a join that shuffles
    spreads a large crawl too, and the windows after it keep that spread."""
    salted = candidates.withColumn("_salt", F.pmod(F.xxhash64("url"), F.lit(salt_buckets)))
    repeated = caps.select("crawl_id", "max_urls", F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))).alias("_salt"))
    return salted.join(repeated, ["crawl_id", "_salt"])


def cap_frontier(candidates: DataFrame, caps: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Keep, per crawl, the first ``max_urls`` candidate URLs in binary
    string order; a null or 0 cap keeps all.

    ``candidates`` has distinct ``(crawl_id, url)`` and may carry more
    columns; ``caps`` has ``crawl_id, max_urls``. Capped rows gain their
    1-based ``rank``; uncapped rows get a null ``rank``.

    One pass: every row is ranked inside its (crawl, salt) bucket and only
    bucket ranks up to the cap survive; the survivors of a capped crawl are
    then ranked together. Uncapped rows keep their salt in the second
    window too, so a large uncapped crawl is never gathered in one task.
    """
    capped = F.coalesce(F.col("max_urls"), F.lit(0)) > 0
    salted = _with_caps(candidates, caps, salt_buckets)
    local = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy("crawl_id", "_salt").orderBy("url"))
    ).where(~capped | (F.col("_r") <= F.col("max_urls")))
    group = F.when(capped, F.lit(-1)).otherwise(F.col("_salt"))
    ranked = local.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(F.col("crawl_id"), group).orderBy("url"))
    ).where(~capped | (F.col("_rank") <= F.col("max_urls")))
    return ranked.withColumn(
        "rank", F.when(capped, F.col("_rank")).cast("int")
    ).drop("_salt", "_r", "_rank", "max_urls")


def url_host(url):
    """The lower-cased host part of a URL column, '' without ``://``."""
    return F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))


def share_frontier(candidates: DataFrame, caps: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Like :func:`cap_frontier`, but hosts take turns: first every host's
    first URL, then every host's second, and so on, each turn in URL order.

    Each step ranks within salted buckets first and keeps only what can
    still be among the first ``max_urls``, so neither a large host nor a
    large crawl is ranked whole in one task."""
    capped = F.coalesce(F.col("max_urls"), F.lit(0)) > 0
    rows = _with_caps(candidates, caps, salt_buckets).withColumn("_host", url_host("url"))

    def first(rows, keys, *order):
        ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        return ranked.where(F.col("_rank") <= F.col("max_urls"))

    turns = first(rows.where(capped), ["crawl_id", "_salt", "_host"], "url")
    turns = first(turns, ["crawl_id", "_host"], "url").withColumn("_turn", F.col("_rank"))
    kept = first(first(turns, ["crawl_id", "_salt"], "_turn", "url"), ["crawl_id"], "_turn", "url")
    return kept.select(*candidates.columns, F.col("_rank").cast("int").alias("rank")).unionByName(
        rows.where(~capped).select(*candidates.columns, F.lit(None).cast("int").alias("rank")))


def rank_in_order(rows: DataFrame, group, order: str, partitions: int,
                  name: str = "rank", kind: str = "int") -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order`` within
    its group (one column name or a list of them), without putting any
    group into one task.

    Rows are range-partitioned on ``(group, order)``, so a large group spans
    many partitions in order. Per-partition counts give each partition's
    starting offset within its group, and a row's rank is that offset plus
    its position inside the partition. The partitioned rows are checkpointed
    so both uses see the same partitioning. ``order`` values must be
    distinct within a group. ``kind`` is the rank's type: groups of over two
    thousand million rows need ``bigint``.
    """
    keys = [group] if isinstance(group, str) else list(group)
    parts = storage.reliable_checkpoint(
        rows.repartitionByRange(partitions, *keys, order)
        .withColumn("_pid", F.spark_partition_id())
    )
    counts = parts.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))
    ).drop("_n")
    inside = Window.partitionBy(*keys, "_pid").orderBy(order)
    return (
        parts.join(offsets, [*keys, "_pid"])
        .withColumn(name, (F.col("_offset") + F.row_number().over(inside)).cast(kind))
        .drop("_pid", "_offset")
    )


def fetch_schedule(urls: DataFrame, max_concurrent: int, partitions: int) -> DataFrame:
    """Give each distinct URL of ``urls`` (url, host) a time ``slot``, from 0, so
    that no slot has more than ``max_concurrent`` URLs or two of one host, in
    as few slots as that allows.

    That number is the busiest host's count of URLs or, if larger, what
    ``max_concurrent`` at a time takes. URLs in order of host are dealt to the
    slots in turns: a host's URLs follow each other and are no more than the
    slots, so they never meet."""
    if max_concurrent < 1:
        raise ValueError(f"max_concurrent must be at least 1, got {max_concurrent!r}")
    per_host = urls.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    busiest, total = per_host.agg(F.max("n"), F.sum("n")).first()
    slots = max(busiest or 1, -(-(total or 0) // max_concurrent))
    ordered = urls.select(F.lit(0).alias("_all"), F.struct("host", "url").alias("_order"))
    return rank_in_order(ordered, "_all", "_order", partitions, "_rank", "bigint").select(
        "_order.url", "_order.host", ((F.col("_rank") - 1) % slots).alias("slot"))
