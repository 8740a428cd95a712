"""Operators over the fetch log: de-duplication, the latest-response
snapshot, answering fetches from it, and data-quality reports.

The fetch log may deliver a row twice (same ``fetch_id``, identical values)
and a popular URL may be fetched very often, so nothing here groups whole
rows of one URL into one task: the latest fetch per URL is found with a
narrow aggregate over ``(url, fetched_ts, fetch_id)``, which combines
map-side, and the wide rows then move only on their unique ``fetch_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def failed(status_code: Column, error: Column) -> Column:
    """A fetch failed when it raised or returned 400 or above. Without
    either the test is null, which filters and ``count_if`` treat as not
    failed; kept free of functions so scans can push it down."""
    return error.isNotNull() | (status_code >= 400)


def dedupe_fetches(fetches: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per ``fetch_id``.

    Repeated deliveries are identical rows, so a hash aggregate over the
    whole row drops them without sorting page bodies. With ``partitions``
    the rows are first hash-partitioned on ``fetch_id`` into that many
    partitions; the aggregate reuses that partitioning, so a later CPU-heavy
    stage gets a fixed spread at the cost of no extra shuffle.
    """
    if partitions:
        fetches = fetches.repartition(partitions, "fetch_id")
    return fetches.distinct()


def latest_fetches(fetches: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per exact ``url`` string, its fetch with the latest ``fetched_ts``,
    ties going to the larger ``fetch_id``; repeated rows count once.
    Keeps every column of ``fetches``; ``partitions`` as in
    :func:`dedupe_fetches`."""
    winners = (
        fetches.groupBy("url")
        .agg(F.max(F.struct("fetched_ts", "fetch_id")).alias("latest"))
        .select(F.col("latest.fetch_id").alias("fetch_id"))
    )
    return dedupe_fetches(fetches.join(winners, "fetch_id", "left_semi"), partitions)


def snapshot_responses(fetches: DataFrame) -> DataFrame:
    """The stored web: the latest response per URL, with the response
    columns a fetcher returns."""
    return latest_fetches(
        fetches.select("fetch_id", "url", "fetched_ts", "status_code", "error",
                       "content_type", "html")
    ).select("url", "status_code", "error", "content_type", "html")


def fetch_snapshot(frontier: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Answer each frontier URL from the stored snapshot instead of the
    network. A URL the snapshot lacks fetches as 404 with no body.

    ``frontier`` needs a ``url`` column and may carry others (such as
    ``crawl_id``); they are kept. Matching is on the exact string.
    """
    stored = snapshot.select(
        "url", "status_code", "error", "content_type", "html",
        F.lit(True).alias("_stored"),
    )
    joined = frontier.join(stored, "url", "left")
    return joined.select(
        *[c for c in frontier.columns],
        F.when(F.col("_stored"), F.col("status_code")).otherwise(F.lit(404)).alias("status_code"),
        "error",
        "content_type",
        "html",
    )


def distinct_start_urls(starts: DataFrame) -> DataFrame:
    """The distinct non-null start URLs, verbatim: a frontier."""
    return starts.select("url").where(F.col("url").isNotNull()).distinct()


# --- validation and quarantine -------------------------------------------

def malformed(status_code: Column, error: Column) -> Column:
    """A fetch row must carry exactly one of a status and an error."""
    return status_code.isNull() == error.isNull()


def quarantine_reason(status_code: Column, error: Column) -> Column:
    return (
        F.when(status_code.isNull() & error.isNull(), F.lit("no_status_or_error"))
        .when(status_code.isNotNull() & error.isNotNull(), F.lit("status_and_error"))
    )


def split_malformed(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``: quarantined rows carry a ``reason``."""
    bad = malformed(F.col("status_code"), F.col("error"))
    valid = fetches.where(~bad)
    quarantined = fetches.where(bad).withColumn(
        "reason", quarantine_reason(F.col("status_code"), F.col("error"))
    )
    return valid, quarantined


def snapshot_rows(fetches: DataFrame) -> DataFrame:
    """The latest-response-per-URL snapshot table over well-formed fetches:
    ``url, fetch_id, fetched_ts, status_code, error, content_type, html``."""
    valid, _ = split_malformed(fetches)
    return latest_fetches(
        valid.select("url", "fetch_id", "fetched_ts", "status_code", "error",
                     "content_type", "html")
    )


# --- reports -------------------------------------------------------------

def fetch_quality_report(fetches: DataFrame) -> DataFrame:
    """Per UTC day of ``fetched_ts``: rows, distinct fetches, repeated rows,
    late arrivals (ingested over an hour after the fetch), malformed rows
    and 200 responses without a stored body."""
    day = utc_day(F.col("fetched_ts"))
    narrow = fetches.select(
        "fetch_id", day.alias("day"),
        (F.unix_micros("ingested_ts") - F.unix_micros("fetched_ts") > _MICROS_PER_HOUR).alias("late"),
        malformed(F.col("status_code"), F.col("error")).alias("malformed"),
        ((F.col("status_code") == 200) & F.col("html").isNull()).alias("html_missing"),
    )
    rows = narrow.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    per_fetch = narrow.distinct().groupBy("day").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("late").alias("late"),
        F.count_if("malformed").alias("malformed"),
        F.count_if("html_missing").alias("html_missing"),
    )
    return rows.join(per_fetch, "day").select(
        "day", "rows", "fetches",
        (F.col("rows") - F.col("fetches")).alias("repeated_rows"),
        "late", "malformed", "html_missing",
    )


def late_fetches(fetches: DataFrame, threshold_s: float = 3600.0) -> DataFrame:
    """Fetches that reached the table more than ``threshold_s`` seconds
    after they happened, with their lateness in seconds."""
    lateness_us = F.unix_micros("ingested_ts") - F.unix_micros("fetched_ts")
    return (
        fetches.select("fetch_id", "url", "fetched_ts", "ingested_ts")
        .where(lateness_us > F.lit(int(round(threshold_s * 1_000_000))))
        .distinct()
        .select("fetch_id", "url", "fetched_ts", "ingested_ts",
                (lateness_us / F.lit(1_000_000.0)).alias("lateness_s"))
    )


def host_failure_rates(fetches: DataFrame) -> DataFrame:
    """Per lower-cased host: fetches, successes, client and server errors,
    exceptions and the failure rate, over distinct fetches."""
    narrow = fetches.select(
        "fetch_id", F.lower("host").alias("host"), "status_code", "error"
    ).distinct()
    sc = F.col("status_code")
    return narrow.groupBy("host").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(sc < 400).alias("ok"),
        F.count_if(sc.between(400, 499)).alias("client_errors"),
        F.count_if(sc.between(500, 599)).alias("server_errors"),
        F.count_if(F.col("error").isNotNull()).alias("exceptions"),
    ).withColumn(
        "failure_rate", (F.col("fetches") - F.col("ok")) / F.col("fetches")
    )


def url_fetch_history(fetches: DataFrame) -> DataFrame:
    """Per exact URL: number of fetches, first and last fetch time, the
    last outcome, successes, and how often the outcome changed between
    consecutive fetches (ordered by ``fetched_ts`` then ``fetch_id``).

    The outcome is the status code, or the error when there is no status.
    A URL fetched very often is split into hourly chunks: changes inside a
    chunk come from a window over that chunk alone, changes across chunk
    borders from a second, much smaller window over chunk summaries.
    """
    f = fetches.select(
        "url", "fetch_id", "fetched_ts", "status_code",
        F.when(F.col("status_code").isNull(), F.col("error")).alias("err"),
        "error",
    ).distinct()
    f = f.withColumn("chunk", utc_hour(F.col("fetched_ts")))
    w = Window.partitionBy("url", "chunk").orderBy("fetched_ts", "fetch_id")
    prev_status = F.lag("status_code").over(w)
    prev_err = F.lag("err").over(w)
    first_in_chunk = F.row_number().over(w) == 1
    changed = ~first_in_chunk & ~(
        F.col("status_code").eqNullSafe(prev_status) & F.col("err").eqNullSafe(prev_err)
    )
    f = f.withColumn("changed", changed)
    order = F.struct("fetched_ts", "fetch_id")
    chunks = f.groupBy("url", "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("changed").alias("inner_changes"),
        F.count_if(F.col("status_code") < 400).alias("ok"),
        F.min("fetched_ts").alias("first_ts"),
        F.max("fetched_ts").alias("last_ts"),
        F.min_by(F.struct("status_code", "err"), order).alias("first_outcome"),
        F.max_by(F.struct("status_code", "error", "err"), order).alias("last_fetch"),
    )
    wc = Window.partitionBy("url").orderBy("chunk")
    prev_last = F.lag("last_fetch").over(wc)
    border_change = prev_last.isNotNull() & ~(
        F.col("first_outcome.status_code").eqNullSafe(prev_last["status_code"])
        & F.col("first_outcome.err").eqNullSafe(prev_last["err"])
    )
    chunks = chunks.withColumn("border_change", border_change)
    return chunks.groupBy("url").agg(
        F.sum("n").alias("fetches"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max_by("last_fetch", "chunk").alias("last"),
        F.sum("ok").alias("ok_fetches"),
        (F.sum("inner_changes") + F.count_if("border_change")).alias("changes"),
    ).select(
        "url", "fetches", "first_ts", "last_ts",
        F.col("last.status_code").alias("last_status"),
        F.col("last.error").alias("last_error"),
        "ok_fetches", "changes",
    )


def rate_limit_episodes(fetches: DataFrame, seconds_before: int = 60) -> DataFrame:
    """Runs of consecutive 429 responses of a host: the first and last, how
    many, when the host answered otherwise again, and how many fetches the
    host had in the ``seconds_before`` before the first.

    A busy host is never ordered in one task: responses are ordered within
    (host, hour), and an hour's first and last responses carry an episode
    over to the next. Fetches shortly before a full hour also count in the
    hour after it."""
    reach = seconds_before * 1_000_000
    micros = F.unix_micros("fetched_ts")
    hour = lambda at: F.floor(at / F.lit(_MICROS_PER_HOUR))
    rows = fetches.select("fetch_id", F.lower("host").alias("host"), "fetched_ts", "status_code").distinct().select(
        "*", micros.alias("_at"), F.explode(F.sequence(hour(micros), hour(micros + reach))).alias("_hour"))
    shortly = Window.partitionBy("host", "_hour").orderBy("_at").rangeBetween(-reach, -1)
    responses = rows.withColumn("fetches_before", F.count(F.lit(1)).over(shortly)).where(
        (F.col("_hour") == hour(F.col("_at"))) & F.col("status_code").isNotNull())

    response = F.struct("fetched_ts", "fetch_id", "fetches_before", (F.col("status_code") == 429).alias("refused"))
    order = Window.partitionBy("host", "_hour").orderBy("fetched_ts", "fetch_id")
    rows = responses.select("host", "_hour", "fetched_ts", "fetch_id", response.alias("r")).select(
        "*", F.lag("r").over(order).alias("before"), F.lead("r").over(order).alias("after"))
    starts = F.col("r.refused") & ~F.col("before.refused")
    rows = rows.withColumn("start", F.last(F.when(starts, F.col("r")), ignorenulls=True).over(order))

    hours = Window.partitionBy("host").orderBy("_hour")
    ends = rows.groupBy("host", "_hour").agg(
        F.min("r").alias("first"), F.max("r").alias("last"), F.max("start").alias("last_start"))
    fresh = F.col("first.refused") & ~F.coalesce(F.lag("last.refused").over(hours), F.lit(False))
    ends = ends.withColumn("opening", F.when(fresh, F.col("first"))).select(
        "host", "_hour", F.lead("first").over(hours).alias("next_first"),
        F.coalesce("opening", F.last(F.coalesce("last_start", "opening"), ignorenulls=True).over(
            hours.rowsBetween(Window.unboundedPreceding, -1))).alias("carried"))

    following = F.coalesce("after", "next_first")
    return (
        rows.where("r.refused").join(ends, ["host", "_hour"])
        .select("host", "fetched_ts", F.coalesce("start", "carried").alias("episode"), following.alias("next"))
        .groupBy("host", "episode")
        .agg(F.max("fetched_ts").alias("last_ts"), F.count(F.lit(1)).alias("refused"),
             F.max(F.when(~F.col("next.refused"), F.col("next.fetched_ts"))).alias("recovered_ts"))
        .select("host", F.col("episode.fetch_id").alias("first_fetch_id"), F.col("episode.fetched_ts").alias("first_ts"),
                "last_ts", "refused", "recovered_ts", F.col("episode.fetches_before").alias("fetches_before"))
    )
