from datetime import timedelta

from arachne.operators import snapshot
from arachne.plans import snapshot_table
from helpers import T0, fetch_row, fetches_df


def rows_for_snapshot():
    return [
        fetch_row(1, "http://a.test/x", minutes=0),
        fetch_row(2, "http://a.test/x", status=500, minutes=5),
        fetch_row(3, "http://a.test/x", status=404, minutes=5),     # tie: larger id wins
        fetch_row(3, "http://a.test/x", status=404, minutes=5),     # repeated delivery
        fetch_row(4, "http://a.test/y", status=None, error="SSLError", ctype=None),
        fetch_row(5, "http://a.test/z", status=None, minutes=9),     # malformed
        fetch_row(6, "http://a.test/z", status=200, minutes=1, late_minutes=180),
    ]


def test_latest_fetch_per_url(spark):
    got = {r.url: r.fetch_id for r in snapshot.latest_fetches(fetches_df(spark, rows_for_snapshot())).collect()}
    assert got == {"http://a.test/x": 3, "http://a.test/y": 4, "http://a.test/z": 5}


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    rows = rows_for_snapshot()
    table, quarantine = f"{scratch}/snap", f"{scratch}/q"
    snapshot_table.upsert_snapshot(spark, fetches_df(spark, rows[3:]), table, quarantine)
    snapshot_table.upsert_snapshot(spark, fetches_df(spark, rows[:3]), table, quarantine)
    snapshot_table.upsert_snapshot(spark, fetches_df(spark, rows[:3]), table, quarantine)
    got = {r.url: r.fetch_id for r in snapshot_table.read_snapshot(spark, table).collect()}
    assert got == {"http://a.test/x": 3, "http://a.test/y": 4, "http://a.test/z": 6}
    assert spark.read.parquet(quarantine).select("fetch_id").distinct().count() == 1


def test_quality_and_history(spark):
    df = fetches_df(spark, rows_for_snapshot())
    q = snapshot.fetch_quality_report(df).first()
    assert (q.rows, q.fetches, q.repeated_rows, q.late, q.malformed) == (7, 6, 1, 1, 1)
    late = snapshot.late_fetches(df).collect()
    assert [(r.fetch_id, r.lateness_s) for r in late] == [(6, 10800.0)]
    hist = {r.url: r for r in snapshot.url_fetch_history(df).collect()}
    x = hist["http://a.test/x"]
    assert (x.fetches, x.last_status, x.ok_fetches, x.changes) == (3, 404, 1, 2)
    t0 = T0.replace(tzinfo=None)
    assert x.first_ts == t0 and x.last_ts == t0 + timedelta(minutes=5)


def test_history_changes_across_hours(spark):
    rows = [fetch_row(i, "http://h.test/", status=s, minutes=m)
            for i, (s, m) in enumerate([(200, 0), (200, 61), (500, 62), (500, 200), (200, 400)])]
    h = snapshot.url_fetch_history(fetches_df(spark, rows)).first()
    assert h.changes == 2 and h.fetches == 5 and h.last_status == 200


def test_text_search_and_page_analysis_gates(spark, scratch):
    from arachne.plans import jobs
    from helpers import page

    # A malformed row (status and error both set) is not a parsed page.
    rows = [fetch_row(1, "http://m.test/a", status=200, error="ChunkedEncodingError",
                      html=page([], "Lumen here")),
            fetch_row(2, "http://m.test/b", status=200, html=page([], "LUMEN")),
            fetch_row(3, "http://m.test/c", status=404, html=page([], "lumen"))]
    fetches_df(spark, rows).write.parquet(f"{scratch}/fetches.parquet")
    match = {r.url: r.keyword_found for r in jobs.keyword_match(spark, scratch).collect()}
    assert match == {"http://m.test/a": False, "http://m.test/b": True, "http://m.test/c": False}
    analysis = {r.url: r.keyword_found for r in jobs.page_analysis(spark, scratch).collect()}
    assert analysis == {"http://m.test/a": False, "http://m.test/b": True, "http://m.test/c": False}
    errors = {r.url: r.is_error_page for r in jobs.http_error_gate(spark, scratch).collect()}
    assert errors == {"http://m.test/a": False, "http://m.test/b": False, "http://m.test/c": True}


def test_response_cases(spark, scratch):
    from arachne.plans import jobs
    from helpers import page

    body = page(["/next"], "the spark word")
    cases = [
        (1, "http://r.test/ok", 200, None, "text/html; charset=utf-8", body),
        (2, "http://r.test/xhtml", 200, None, "application/xhtml+xml", body),
        (3, "http://r.test/upper", 200, None, "TEXT/HTML", body),
        (4, "http://r.test/none", 200, None, None, body),
        (5, "http://r.test/busy", 429, None, "text/html", body),
        (6, "http://r.test/err", None, "ConnectTimeout", None, None),
    ]
    rows = [fetch_row(i, u, status=s, error=e, ctype=c, html=h) for i, u, s, e, c, h in cases]
    fetches_df(spark, rows).write.parquet(f"{scratch}/fetches.parquet")
    plain = {r.url: (r.keyword_found, len(r.links)) for r in
             jobs.page_analysis(spark, scratch, "SPARK").collect()}
    assert plain == {"http://r.test/ok": (True, 1), "http://r.test/xhtml": (False, 0),
                     "http://r.test/upper": (False, 0), "http://r.test/none": (False, 0),
                     "http://r.test/busy": (False, 0), "http://r.test/err": (False, 0)}
    errors = {r.url: (r.keyword_found, len(r.links)) for r in
              jobs.page_analysis(spark, scratch, "spark", parse_error_pages=True).collect()}
    assert errors["http://r.test/busy"] == (True, 1) and errors["http://r.test/err"] == (False, 0)
    gate = {r.url: r.is_html for r in jobs.html_gate(spark, scratch).collect()}
    assert [u for u, v in sorted(gate.items()) if v] == ["http://r.test/busy", "http://r.test/ok"]
    failed = {r.url: r.error for r in jobs.failure_capture(spark, scratch).collect()}
    assert failed == {"http://r.test/err": "ConnectTimeout"}
