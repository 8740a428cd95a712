"""Declared schemas of the crawler's tables and records."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One row per HTTP fetch of a URL: the stored web snapshot.
FETCHES = StructType([
    StructField("fetch_id", LongType()),
    StructField("url", StringType()),
    StructField("host", StringType()),
    StructField("fetched_ts", TimestampType()),
    StructField("ingested_ts", TimestampType()),
    StructField("status_code", IntegerType()),
    StructField("error", StringType()),
    StructField("content_type", StringType()),
    StructField("html", StringType()),
])

# One row per requested crawl.
CRAWL_SPECS = StructType([
    StructField("crawl_id", LongType()),
    StructField("keyword", StringType()),
    StructField("max_depth", IntegerType()),
    StructField("max_urls", IntegerType()),
    StructField("mode", StringType()),
    StructField("parse_error_pages", BooleanType()),
    StructField("cores", IntegerType()),
    StructField("submitted_ts", TimestampType()),
])

# Start URLs of each crawl.
CRAWL_STARTS = StructType([
    StructField("crawl_id", LongType()),
    StructField("url", StringType()),
    StructField("added_ts", TimestampType()),
])

# One row per timed crawl run.
BENCH_RUNS = StructType([
    StructField("run_id", LongType()),
    StructField("crawl_id", LongType()),
    StructField("workload", StringType()),
    StructField("mode", StringType()),
    StructField("cores", IntegerType()),
    StructField("run", IntegerType()),
    StructField("started_ts", TimestampType()),
    StructField("elapsed_s", DoubleType()),
    StructField("total_pages", LongType()),
    StructField("total_hits", LongType()),
])

# The page log of a run, one row per attempted page.
RUN_PAGES = StructType([
    StructField("run_id", LongType()),
    StructField("depth", IntegerType()),
    StructField("seq", IntegerType()),
    StructField("url", StringType()),
    StructField("status_code", IntegerType()),
    StructField("error", StringType()),
    StructField("keyword_found", BooleanType()),
    StructField("links_found", IntegerType()),
])

TABLES = {
    "fetches": FETCHES,
    "crawl_specs": CRAWL_SPECS,
    "crawl_starts": CRAWL_STARTS,
    "bench_runs": BENCH_RUNS,
    "run_pages": RUN_PAGES,
}

# A response to one fetch: an HTTP status or an exception class name.
RESPONSE = StructType([
    StructField("url", StringType()),
    StructField("status_code", IntegerType()),
    StructField("error", StringType()),
    StructField("content_type", StringType()),
    StructField("html", StringType()),
])

# One analysed page of a crawl.
CRAWL_PAGE = StructType([
    StructField("crawl_id", LongType()),
    StructField("url", StringType()),
    StructField("depth", IntegerType()),
    StructField("status_code", IntegerType()),
    StructField("error", StringType()),
    StructField("keyword_found", BooleanType()),
    StructField("links", ArrayType(StringType())),
])

# One row of the scaling report.
SCALING = StructType([
    StructField("workload", StringType()),
    StructField("mode", StringType()),
    StructField("cores", IntegerType()),
    StructField("run_times", ArrayType(DoubleType())),
    StructField("avg_time", DoubleType()),
    StructField("std_time", DoubleType()),
    StructField("total_pages", LongType()),
    StructField("total_hits", LongType()),
    StructField("speedup", DoubleType()),
    StructField("karp_flatt", DoubleType()),
    StructField("ideal_speedup", DoubleType()),
])
