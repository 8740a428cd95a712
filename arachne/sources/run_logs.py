"""Reads text logs of crawl runs back into tables.

A log's page lines don't say which run and depth they belong to; headers
above them do. Spark reads a log in splits of bounded size, in any order, so
what a split leaves open is taken from a summary of the splits before it: one
row for each, however long the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arachne.plans import storage

# The forms of a line, as its groups.
_RUN = r"^  CORES: (-?\d+) \| RUN: (-?\d+)/(\d+)$"
_DEPTH = r"^\[DEPTH (-?\d+)\] Processing \d+ URLs$"
_PAGE = r"(?s)^  (?:OK  |FAIL) (-?\d+)  (.*)  keyword=(YES|NO)  links=(-?\d+)$"
_ERROR = r"(?s)^  ERR  ---  (.*)  (.*)$"
_FOOTER = r"^Finished: (n/a|-?[\d.]+)s \| Pages: (-?\d*) \| Hits: (-?\d*)$"
_RULE = r"^=*$"

_SPLIT = ["file", "start"]


def _part(pattern: str, group: int, kind: str = "string") -> Column:
    found = F.regexp_extract("line", pattern, group)
    return found if kind == "string" else F.expr(f"try_cast(nullif(regexp_extract(line, r'{pattern}', {group}), '') as {kind})")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its kind and place: the number in its file's name, the
    split's start there, and its position in the split."""
    read = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("name"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"))
    number = F.coalesce(F.expr("try_cast(regexp_extract(name, '([0-9]+)', 1) as long)"), F.lit(0))
    kind = F.lit("other")
    for name, pattern in (("rule", _RULE), ("footer", _FOOTER), ("error", _ERROR), ("page", _PAGE), ("depth", _DEPTH), ("run", _RUN)):
        kind = F.when(F.col("line").rlike(pattern), name).otherwise(kind)
    return read.select("line", F.struct(number.alias("number"), "name").alias("file"), "start", "at", kind.alias("kind"))


def _placed(lines: DataFrame) -> DataFrame:
    """``lines`` with the run number, header and depth above each, and the
    number of page lines before it since that header."""
    is_page = F.col("kind").isin("page", "error")
    lines = lines.withColumns({
        "header": F.when(F.col("kind") == "run", F.struct(
            _part(_RUN, 1, "int").alias("cores"), _part(_RUN, 2, "int").alias("run"), _part(_RUN, 3, "long").alias("total_runs"))),
        "depth": F.when(F.col("kind") == "depth", _part(_DEPTH, 1, "int"))})
    so_far = Window.partitionBy(*_SPLIT).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    inside = lines.withColumns({"runs": F.count("header").over(so_far), "pages": F.count_if(is_page).over(so_far)})
    inside = inside.withColumn("at_header", F.when(F.col("kind") == "run", F.struct("header", "pages")))
    inside = inside.withColumns({"at_header": F.last("at_header", True).over(so_far), "depth": F.last("depth", True).over(so_far)})

    ends = lines.groupBy(*_SPLIT).agg(F.count("header").alias("runs"), F.count_if(is_page).alias("pages"))
    last = inside.groupBy(*_SPLIT).agg(F.max_by("at_header", "at").alias("last"), F.max_by("depth", "at").alias("last_depth"))
    before = Window.orderBy(*_SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.join(last, _SPLIT).withColumn("pages_before", F.coalesce(F.sum("pages").over(before), F.lit(0)))
    carried = F.when(F.col("last").isNotNull(), F.struct(
        F.col("last.header").alias("header"), (F.col("last.pages") + F.col("pages_before")).alias("pages")))
    starts = starts.withColumn("carried", carried).select(
        *_SPLIT, "pages_before", F.coalesce(F.sum("runs").over(before), F.lit(0)).alias("runs_before"),
        F.last("carried", True).over(before).alias("carried"), F.last("last_depth", True).over(before).alias("depth_before"))
    own = F.when(F.col("at_header").isNotNull(), F.struct(
        F.col("at_header.header").alias("header"), (F.col("at_header.pages") + F.col("pages_before")).alias("pages")))
    return inside.join(starts, _SPLIT).withColumn("above", F.coalesce(own, "carried")).select(
        "line", "kind", (F.col("runs") + F.col("runs_before") - 1).alias("run_no"), "above.header.*",
        F.coalesce("depth", "depth_before").alias("depth"),
        (F.col("pages") + F.col("pages_before") - F.col("above.pages") - 1).cast("int").alias("pos"))


def import_run_logs(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Page rows of the text logs at ``path``: run_no, pos, cores, run,
    total_runs, depth, url, status_code, error, keyword_found, links_found.

    Runs are numbered in the log's order from 0, the pages of each likewise.
    The rows are written to ``out``/pages. ``out``/runs gets one record per
    run with its footer's time, pages and hits, null where the footer is
    missing or says so. Lines of no known form, and page lines with no run or
    depth above them, go to ``out``/rejected."""
    lines = spark.read.parquet(storage.write_attempt(_lines(spark, path), f"{out}/lines"))
    placed = spark.read.parquet(storage.write_attempt(_placed(lines), f"{out}/placed"))
    run = ["run_no", "cores", "run", "total_runs"]
    is_page, failed = F.col("kind").isin("page", "error"), F.col("kind") == "error"
    homeless = is_page & (F.col("cores").isNull() | F.col("depth").isNull())
    placed.where((F.col("kind") == "other") | homeless).select("line").write.parquet(f"{out}/rejected")
    placed.where(F.col("kind").isin("run", "footer") & (F.col("run_no") >= 0)).groupBy(*run).agg(
        F.max(_part(_FOOTER, 1, "double")).alias("elapsed_s"), F.max(_part(_FOOTER, 2, "long")).alias("total_pages"),
        F.max(_part(_FOOTER, 3, "long")).alias("total_hits")).write.parquet(f"{out}/runs")
    placed.where(is_page & ~homeless).select(
        "run_no", "pos", *run[1:], "depth", F.when(failed, _part(_ERROR, 1)).otherwise(_part(_PAGE, 2)).alias("url"),
        _part(_PAGE, 1, "int").alias("status_code"), F.when(failed, _part(_ERROR, 2)).alias("error"),
        (_part(_PAGE, 3) == "YES").alias("keyword_found"),
        F.coalesce(_part(_PAGE, 4, "int"), F.lit(0)).alias("links_found")).write.parquet(f"{out}/pages")
    return spark.read.parquet(f"{out}/pages")
