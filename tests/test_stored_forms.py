"""Tables as folders of part files, names that CSV could spoil, and pages cut
off inside a tag. All markup is made up for the tests."""

import os
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arachne.functions import html
from arachne.operators import scaling
from arachne.plans import jobs


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def as_folders(spark, data_dir, tmp_path_factory):
    """The tables of one folder, each rewritten as several part files."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("fetches", "bench_runs"):
        spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")).repartition(4).write.parquet(f"{root}/{name}.parquet")
    return root


def test_fetch_status_stream_reads_folders(spark, data_dir, as_folders):
    found = jobs.fetch_status_stream(spark, as_folders)
    fetches = spark.read.parquet(f"{as_folders}/fetches.parquet").dropDuplicates(["fetch_id"])
    assert found.agg(F.sum("fetches")).first()[0] == fetches.count()
    assert rows(found) == rows(jobs.fetch_status_stream(spark, os.path.join(data_dir, "sf0.001")))


def test_snapshot_stream_reads_folders(spark, as_folders):
    names = ["url", "fetch_id", "fetched_ts", "status_code", "error"]
    found = jobs.snapshot_stream(spark, as_folders)
    assert rows(found.select(*names)) == rows(jobs.snapshot_upsert(spark, as_folders).select(*names)) != []


def test_run_stream_reads_folders(spark, as_folders):
    names = ["workload", "mode", "cores", F.round("avg_time", 9)]
    runs = spark.read.parquet(f"{as_folders}/bench_runs.parquet")
    assert rows(jobs.run_stream_scaling(spark, as_folders).select(*names)) == rows(
        scaling.scaling_report(runs).select(*names)) != []


#: What counts as markup, stated as one pattern; searching with it takes time
#: that grows with the square of a page's length.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template)(?=[\s/>])[^>]*>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)|<[a-zA-Z/!?][^>]*>", re.S | re.I)


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(["<", ">", "<!--", "-->", "<!-", "->", "<script", "</script", "<a href=x", "<b", "/", " ", "t", "!"]),
                max_size=12).map("".join))
def test_text_is_what_markup_leaves(markup):
    assert html.visible_text(markup) == MARKUP.sub("", markup)


@pytest.mark.parametrize("piece", ["<script ", "<a", "<a href='x' ", "</script "])
def test_pages_cut_off_in_a_tag_take_linear_time(piece):
    page = "<script>" * (piece == "</script ") + piece * (1_000_000 // len(piece))
    start = time.process_time()
    html.text_and_hrefs(page)
    assert time.process_time() - start < 3
