"""Link-graph operators over analysed pages.

The edge table ``(src_url, pos, dst_url)`` is the flattened form of the
pages' link arrays. Everything here is a join or an aggregate on it; counts
of distinct values use Spark's two-level distinct aggregation, so a URL
linked from a large share of all pages is combined map-side instead of
landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arachne.plans import storage

# Authority of an absolute URL (leading white space tolerated).
_AUTHORITY = r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute URL, without user info or port."""
    authority = F.regexp_extract(url, _AUTHORITY, 1)
    host_port = F.regexp_extract(authority, r"([^@]*)$", 1)
    host = F.when(
        host_port.startswith("["), F.regexp_extract(host_port, r"^(\[[^\]]*\])", 1)
    ).otherwise(F.regexp_extract(host_port, r"^([^:]*)", 1))
    return F.lower(host)


def flatten_links(pages: DataFrame, src: str = "url") -> DataFrame:
    """One row per element of each page's ``links`` array:
    ``src_url, pos, dst_url``; duplicates and self-links kept."""
    return pages.select(
        F.col(src).alias("src_url"),
        F.posexplode("links").alias("pos", "dst_url"),
    )


def distinct_targets(edges: DataFrame) -> DataFrame:
    """Every distinct linked URL, compared as exact strings."""
    return edges.select(F.col("dst_url").alias("url")).distinct()


def inlink_counts(edges: DataFrame, stored_urls: DataFrame) -> DataFrame:
    """Per linked URL: distinct linking pages, links, and whether the URL
    is stored (``stored_urls`` has one ``url`` column, distinct)."""
    counts = edges.groupBy(F.col("dst_url").alias("url")).agg(
        F.count_distinct("src_url").alias("source_pages"),
        F.count(F.lit(1)).alias("links"),
    )
    marked = stored_urls.select("url", F.lit(True).alias("_stored"))
    return counts.join(marked, "url", "left").select(
        "url", "source_pages", "links",
        F.coalesce(F.col("_stored"), F.lit(False)).alias("stored"),
    )


def outlink_counts(pages: DataFrame, stored_urls: DataFrame) -> DataFrame:
    """Per page: its web links, distinct targets, and links (duplicates
    counted) to URLs that are not stored.

    One pass over the pages: the per-page counts travel with each exploded
    link, so the pages are analysed once."""
    exploded = pages.select(
        "url",
        F.size("links").alias("links_found"),
        F.size(F.array_distinct("links")).alias("distinct_targets"),
        F.explode_outer("links").alias("dst_url"),
    )
    marked = stored_urls.select(F.col("url").alias("dst_url"), F.lit(True).alias("_stored"))
    dangling = F.col("dst_url").isNotNull() & F.col("_stored").isNull()
    return (
        exploded.join(marked, "dst_url", "left")
        .groupBy("url")
        .agg(
            F.first("links_found").alias("links_found"),
            F.first("distinct_targets").alias("distinct_targets"),
            F.count_if(dangling).cast("int").alias("dangling"),
        )
    )


def host_link_graph(edges: DataFrame) -> DataFrame:
    """Edges aggregated to host pairs: links, distinct source pages and
    distinct target URLs; same-host pairs included."""
    return edges.groupBy(
        url_host(F.col("src_url")).alias("src_host"),
        url_host(F.col("dst_url")).alias("dst_host"),
    ).agg(
        F.count(F.lit(1)).alias("links"),
        F.count_distinct("src_url").alias("source_pages"),
        F.count_distinct("dst_url").alias("target_urls"),
    )


def broken_links(edges: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Links whose target is missing from the snapshot, raised an error or
    returned 400 or above: one row per (src_url, dst_url) pair.

    ``edges`` should come from healthy pages (status below 400)."""
    pairs = edges.select("src_url", "dst_url").distinct()
    targets = snapshot.select(
        F.col("url").alias("dst_url"),
        F.col("status_code").alias("_status"),
        F.col("error").alias("_error"),
        F.lit(True).alias("_stored"),
    )
    reason = (
        F.when(F.col("_stored").isNull(), F.lit("missing"))
        .when(F.col("_error").isNotNull(), F.lit("error"))
        .when(F.col("_status") >= 400, F.lit("status"))
    )
    return (
        pairs.join(targets, "dst_url", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "src_url", "dst_url", "reason",
            F.when(F.col("reason") == "status", F.col("_status")).alias("target_status"),
        )
    )


def unvisited_targets(edges: DataFrame, fetched_urls: DataFrame) -> DataFrame:
    """Linked URLs never fetched at all, with the number of links to them.
    ``fetched_urls`` has a ``url`` column (duplicates allowed)."""
    inlinks = edges.groupBy(F.col("dst_url").alias("url")).agg(
        F.count(F.lit(1)).alias("inlinks")
    )
    return inlinks.join(fetched_urls.select("url"), "url", "left_anti")


def approx_distinct_targets(edges: DataFrame, rsd: float = 0.02,
                            exact_below: int = 150) -> DataFrame:
    """Per source host, an estimate of the distinct URLs its pages link to.

    A HyperLogLog++ sketch (relative standard deviation ``rsd``) estimates
    every host; hosts whose estimate is at most ``exact_below`` are then
    counted exactly, so small counts are never off. Only the small hosts'
    distinct pairs are shuffled for that exact pass. The narrow
    ``(src_host, dst_url)`` rows are checkpointed first, so both passes read
    them instead of recomputing the edges.
    """
    keyed = storage.reliable_checkpoint(
        edges.select(url_host(F.col("src_url")).alias("src_host"), "dst_url"))
    approx = keyed.groupBy("src_host").agg(
        F.approx_count_distinct("dst_url", rsd).alias("_estimate")
    )
    small = approx.where(F.col("_estimate") <= exact_below).select("src_host")
    exact = (
        keyed.join(small, "src_host", "left_semi")
        .distinct()
        .groupBy("src_host")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return approx.join(exact, "src_host", "left").select(
        "src_host",
        F.coalesce(F.col("_exact"), F.col("_estimate")).cast("bigint").alias("approx_targets"),
    )


def link_reach(pages: DataFrame, max_links: int = 3, precision: int = 12) -> DataFrame:
    """From how many URLs each page and link target can be reached by
    following at most ``max_links`` links, itself included: ``url,
    reached_from``, an estimate.

    Every URL starts with a sketch of itself and, once per link of the
    allowed distance, adds the sketches of the pages that link to it. Sketches
    have a fixed size and merge map-side, so neither a URL that half of the
    web leads to nor a long way back costs more than others. ``precision`` is
    the binary logarithm of a sketch's registers: at 12 the standard error is
    1.6 %, and small numbers are nearly exact."""
    edges = storage.reliable_checkpoint(flatten_links(pages).where("src_url <> dst_url").select("src_url", "dst_url").distinct())
    urls = pages.select("url").union(edges.select("dst_url")).distinct()
    reach = storage.reliable_checkpoint(urls.groupBy("url").agg(F.hll_sketch_agg("url", precision).alias("sketch")))
    for _ in range(max_links):
        passed = edges.join(reach.withColumnRenamed("url", "src_url"), "src_url").select(F.col("dst_url").alias("url"), "sketch")
        reach = storage.reliable_checkpoint(reach.union(passed).groupBy("url").agg(F.hll_union_agg("sketch").alias("sketch")))
    return reach.select("url", F.hll_sketch_estimate("sketch").alias("reached_from"))


# A URL with a query: what comes before it, the query, and the fragment.
_QUERY = r"(?s)^([^?#]*)\?([^#]*)(.*)$"


def url_parameters(pages: DataFrame) -> DataFrame:
    """Per host and URL parameter, whether it ever changes what a page says:
    ``host, name, groups, differing, ignorable``.

    ``pages`` has one row per url with its ``host`` and ``text``. Pages whose
    URLs are equal but for one parameter form a group; only groups of two or
    more count. ``differing`` are those whose pages don't all have the same
    text; a parameter without any can be ignored. Texts meet as digests, which
    are combined map-side, so a host of any size is no burden to one task."""
    def name(piece: Column) -> Column:
        return F.substring_index(piece, "=", 1)

    split = pages.where(F.col("url").rlike(_QUERY)).select(
        "host", F.sha2("text", 256).alias("text"), F.regexp_extract("url", _QUERY, 1).alias("before"),
        F.split(F.regexp_extract("url", _QUERY, 2), "&").alias("pieces"), F.regexp_extract("url", _QUERY, 3).alias("after"))
    named = split.withColumn("name", F.explode(F.array_distinct(F.transform("pieces", name)))).where("name <> ''")
    rest = F.filter("pieces", lambda piece: name(piece) != F.col("name")).alias("rest")
    groups = named.groupBy("host", "name", "before", rest, "after").agg(
        F.count(F.lit(1)).alias("pages"), (F.min("text") != F.max("text")).alias("differs")).where("pages > 1")
    return groups.groupBy("host", "name").agg(
        F.count(F.lit(1)).alias("groups"), F.count_if("differs").alias("differing")).withColumn("ignorable", F.col("differing") == 0)
