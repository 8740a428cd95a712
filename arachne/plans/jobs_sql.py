"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each statement reads the crawler's tables as views named after them
(``fetches``, ``crawl_specs``, ``crawl_starts``, ``bench_runs``,
``run_pages``). The tests run every job against its statement.
"""

# The latest fetch of each exact URL string, repeated rows once.
_SNAPSHOT = """
snap AS (
  SELECT * FROM (SELECT DISTINCT * FROM fetches)
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_ts DESC, fetch_id DESC) = 1
)"""

# Runs that enter the scaling report.
_RUNS = """
runs AS (SELECT DISTINCT * FROM bench_runs WHERE elapsed_s IS NOT NULL)"""

_STATS = _RUNS + """,
stats AS (
  SELECT workload, mode, cores, count(*) AS runs,
         list(elapsed_s ORDER BY run, run_id) AS run_times,
         avg(elapsed_s) AS avg_time,
         coalesce(stddev_samp(elapsed_s), 0.0) AS std_time,
         arg_min_null(total_pages, (run, run_id)) AS total_pages,
         arg_min_null(total_hits, (run, run_id)) AS total_hits
  FROM runs GROUP BY ALL
),
sped AS (
  SELECT *, CASE WHEN avg_time = 0 THEN 'inf'::DOUBLE
                 ELSE first(avg_time) OVER (PARTITION BY workload, mode ORDER BY cores) / avg_time
            END AS speedup
  FROM stats
),
report AS (
  SELECT workload, mode, cores, run_times, avg_time, std_time, total_pages, total_hits, speedup,
         CASE WHEN cores = 1 THEN 0.0
              WHEN speedup = 0 THEN NULL
              WHEN isinf(speedup) THEN -1.0 / (cores - 1)
              ELSE (1.0 / speedup - 1.0 / cores) / (1.0 - 1.0 / cores) END AS karp_flatt,
         cores::DOUBLE AS ideal_speedup
  FROM sped
)"""

FETCH_DEDUPE_SQL = "SELECT DISTINCT * FROM fetches"

FETCH_SNAPSHOT_SQL = "WITH" + _SNAPSHOT + """
SELECT s.url,
       CASE WHEN snap.url IS NULL THEN 404 ELSE snap.status_code END AS status_code,
       snap.error, snap.content_type, snap.html
FROM (SELECT DISTINCT url FROM crawl_starts WHERE url IS NOT NULL) s
LEFT JOIN snap ON snap.url = s.url"""

HTML_GATE_SQL = "WITH" + _SNAPSHOT + """
SELECT url, content_type, coalesce(strpos(content_type, 'text/html') > 0, false) AS is_html
FROM snap"""

HTTP_ERROR_GATE_SQL = "WITH" + _SNAPSHOT + """
SELECT url, status_code,
       coalesce(status_code BETWEEN 400 AND 599, false) AS is_error_page,
       html IS NOT NULL AND error IS NULL
         AND NOT coalesce(status_code BETWEEN 400 AND 599, false) AS body_usable
FROM snap"""

FAILURE_CAPTURE_SQL = "WITH" + _SNAPSHOT + """
SELECT url, coalesce(error, 'MissingStatus') AS error, false AS keyword_found, 0 AS links_found
FROM snap WHERE error IS NOT NULL OR status_code IS NULL"""

FETCH_QUALITY_REPORT_SQL = """
WITH d AS (
  SELECT *, CAST(make_timestamp(epoch_us(fetched_ts)) AS DATE) AS day
  FROM fetches
), r AS (SELECT day, count(*) AS rows FROM d GROUP BY day),
f AS (
  SELECT day, count(*) AS fetches,
         count(*) FILTER (WHERE epoch_us(ingested_ts) - epoch_us(fetched_ts) > 3600000000) AS late,
         count(*) FILTER (WHERE (status_code IS NULL) = (error IS NULL)) AS malformed,
         count(*) FILTER (WHERE status_code = 200 AND html IS NULL) AS html_missing
  FROM (SELECT DISTINCT * FROM d) GROUP BY day
)
SELECT r.day, rows, fetches, rows - fetches AS repeated_rows, late, malformed, html_missing
FROM r JOIN f USING (day)"""

LATE_FETCHES_SQL = """
SELECT DISTINCT fetch_id, url, fetched_ts, ingested_ts,
       (epoch_us(ingested_ts) - epoch_us(fetched_ts)) / 1e6 AS lateness_s
FROM fetches WHERE epoch_us(ingested_ts) - epoch_us(fetched_ts) > 3600000000"""

HOST_FAILURE_RATES_SQL = """
SELECT lower(host) AS host, count(*) AS fetches,
       count(*) FILTER (WHERE status_code < 400) AS ok,
       count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE error IS NOT NULL) AS exceptions,
       (count(*) - count(*) FILTER (WHERE status_code < 400)) / count(*) AS failure_rate
FROM (SELECT DISTINCT fetch_id, host, status_code, error FROM fetches)
GROUP BY lower(host)"""

URL_FETCH_HISTORY_SQL = """
WITH f AS (
  SELECT DISTINCT fetch_id, url, fetched_ts, status_code, error FROM fetches
), o AS (
  SELECT *, CASE WHEN status_code IS NULL THEN error END AS err,
         lag(status_code) OVER w AS p_status,
         lag(CASE WHEN status_code IS NULL THEN error END) OVER w AS p_err,
         row_number() OVER w AS n
  FROM f WINDOW w AS (PARTITION BY url ORDER BY fetched_ts, fetch_id)
)
SELECT url, count(*) AS fetches, min(fetched_ts) AS first_ts, max(fetched_ts) AS last_ts,
       arg_max_null(status_code, (fetched_ts, fetch_id)) AS last_status,
       arg_max_null(error, (fetched_ts, fetch_id)) AS last_error,
       count(*) FILTER (WHERE status_code < 400) AS ok_fetches,
       count(*) FILTER (WHERE n > 1 AND (status_code IS DISTINCT FROM p_status
                                         OR err IS DISTINCT FROM p_err)) AS changes
FROM o GROUP BY url"""

CRAWL_SPEC_CHECK_SQL = """
SELECT crawl_id, CASE
    WHEN keyword IS NULL THEN 'null_keyword'
    WHEN max_urls < 0 THEN 'negative_max_urls'
    WHEN max_depth < 0 THEN 'negative_max_depth'
    WHEN crawl_id NOT IN (SELECT crawl_id FROM crawl_starts WHERE url IS NOT NULL) THEN 'no_start_url'
  END AS reason
FROM crawl_specs WHERE reason IS NOT NULL"""

SEED_FRONTIER_SQL = """
SELECT DISTINCT s.crawl_id, s.url, 0 AS depth
FROM crawl_starts s JOIN crawl_specs c USING (crawl_id)
WHERE s.url IS NOT NULL AND c.keyword IS NOT NULL
  AND (c.max_urls IS NULL OR c.max_urls >= 0) AND c.max_depth >= 0"""

STATUS_LABELS_SQL = """
SELECT run_id, seq, label,
       CASE WHEN label = 'ERR' THEN '  ERR  ---  ' || url || '  ' || coalesce(error, 'MissingStatus')
            ELSE '  ' || rpad(label, 4, ' ') || ' ' || status_code::VARCHAR || '  ' || url
                 || '  keyword=' || CASE WHEN keyword_found THEN 'YES' ELSE 'NO' END
                 || '  links=' || links_found::VARCHAR END AS line
FROM (SELECT *, CASE WHEN error IS NOT NULL OR status_code IS NULL THEN 'ERR' WHEN status_code < 400 THEN 'OK'
                     ELSE 'FAIL' END AS label FROM run_pages)"""

LOG_DEPTH_SECTIONS_SQL = """
SELECT run_id, depth, count(*) AS urls, min(seq) AS first_seq,
       count(*) FILTER (WHERE keyword_found) AS hits
FROM run_pages GROUP BY run_id, depth"""

RUN_LOGS_COMBINED_SQL = """
WITH r AS (SELECT DISTINCT * FROM bench_runs),
n AS (SELECT workload, mode, cores, count(DISTINCT run_id) AS total_runs FROM r GROUP BY ALL),
t AS (SELECT run_id, count(*) AS log_pages, count(*) FILTER (WHERE keyword_found) AS log_hits
      FROM run_pages GROUP BY run_id)
SELECT p.run_id, p.seq, r.workload, r.mode, r.cores, r.run, n.total_runs, p.depth, p.url,
       p.status_code, p.error, p.keyword_found, p.links_found, t.log_pages, t.log_hits
FROM run_pages p JOIN r USING (run_id) JOIN n USING (workload, mode, cores) JOIN t USING (run_id)"""

RUN_TOTAL_CHECK_SQL = """
WITH r AS (SELECT DISTINCT run_id, total_pages, total_hits FROM bench_runs),
t AS (SELECT run_id, count(*) AS log_pages, count(*) FILTER (WHERE keyword_found) AS log_hits
      FROM run_pages GROUP BY run_id)
SELECT run_id, log_pages, total_pages, log_hits, total_hits,
       coalesce(log_pages = total_pages AND log_hits = total_hits, false) AS consistent
FROM t JOIN r USING (run_id)"""

FAILURE_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT run_id, mode FROM bench_runs)
SELECT r.mode, p.status_code, p.error, count(*) AS entries, count(DISTINCT p.run_id) AS runs
FROM run_pages p LEFT JOIN r USING (run_id)
WHERE p.error IS NOT NULL OR p.status_code >= 400
GROUP BY ALL"""

RUN_TIME_STATS_SQL = "WITH" + _STATS + """
SELECT workload, mode, cores, runs, run_times, avg_time, std_time FROM stats"""

FIRST_RUN_COUNTS_SQL = "WITH" + _RUNS + """
SELECT workload, mode, cores, arg_min_null(run_id, (run, run_id)) AS first_run_id,
       min(run) AS first_run, arg_min_null(total_pages, (run, run_id)) AS total_pages,
       arg_min_null(total_hits, (run, run_id)) AS total_hits
FROM runs GROUP BY ALL"""

SPEEDUP_SQL = "WITH" + _STATS + """
SELECT workload, mode, cores, avg_time,
       first(cores) OVER (PARTITION BY workload, mode ORDER BY cores) AS baseline_cores, speedup
FROM sped"""

KARP_FLATT_SQL = "WITH" + _STATS + """
SELECT workload, mode, cores, speedup, karp_flatt, ideal_speedup FROM report"""

BENCHMARK_SCALING_SQL = "WITH" + _STATS + "\nSELECT * FROM report"

RUN_TIMES_WIDE_SQL = "WITH" + _STATS + """
SELECT workload, mode, cores, run_times[1] AS run_1, run_times[2] AS run_2, run_times[3] AS run_3,
       avg_time, std_time, speedup, ideal_speedup, karp_flatt, total_pages, total_hits
FROM report"""

WARM_SCALING_REPORT_SQL = BENCHMARK_SCALING_SQL.replace(
    "WHERE elapsed_s IS NOT NULL", "WHERE elapsed_s IS NOT NULL AND run > 1")

SPEEDUP_GAP_SQL = "WITH" + _STATS + """
SELECT workload, mode, cores, speedup, speedup - ideal_speedup AS gap,
       speedup / cores AS efficiency, coalesce(speedup > ideal_speedup, false) AS super_linear
FROM report"""

SCALING_TREND_SQL = "WITH" + _STATS + """
SELECT workload, mode, cores, lag(cores) OVER w AS prev_cores,
       avg_time - lag(avg_time) OVER w AS time_change,
       karp_flatt - lag(karp_flatt) OVER w AS kf_change,
       coalesce(avg_time - lag(avg_time) OVER w > 0, false) AS slowdown
FROM report WINDOW w AS (PARTITION BY workload, mode ORDER BY cores)"""

COMPARE_MODES_SQL = "WITH" + _STATS + """
SELECT s.workload, s.cores, s.avg_time AS sync_time, a.avg_time AS async_time,
       CASE WHEN a.avg_time = 0 THEN NULL ELSE s.avg_time / a.avg_time END AS ratio
FROM report s JOIN report a ON s.workload = a.workload AND s.cores = a.cores
WHERE s.mode = 'sync' AND a.mode = 'async'"""

CRAWL_THROUGHPUT_SQL = "WITH" + _STATS + """
SELECT workload, mode, cores, pages_per_s,
       row_number() OVER (PARTITION BY workload, mode
                          ORDER BY pages_per_s DESC NULLS LAST, cores) AS rank
FROM (SELECT *, CASE WHEN avg_time = 0 THEN NULL ELSE total_pages / avg_time END AS pages_per_s
      FROM report)"""

RUN_VALIDATION_SQL = """
WITH r AS (SELECT DISTINCT * FROM bench_runs),
rep AS (SELECT workload, mode, cores, run FROM r GROUP BY ALL HAVING count(*) > 1)
SELECT run_id, 'null_elapsed' AS reason FROM r WHERE elapsed_s IS NULL
UNION ALL SELECT run_id, 'negative_elapsed' FROM r WHERE elapsed_s < 0
UNION ALL SELECT run_id, 'bad_cores' FROM r WHERE cores < 1
UNION ALL SELECT run_id, 'bad_run' FROM r WHERE run < 1
UNION ALL SELECT run_id, 'repeated_run' FROM r JOIN rep USING (workload, mode, cores, run)
UNION ALL SELECT run_id, 'null_hits' FROM r WHERE total_hits IS NULL"""

AMDAHL_FIT_SQL = "WITH " + _STATS + """
SELECT workload, mode, count(*) AS configs,
       regr_intercept(avg_time, 1.0 / cores) AS serial_s,
       regr_slope(avg_time, 1.0 / cores) AS parallel_s,
       serial_s / nullif(serial_s + parallel_s, 0) AS serial_fraction,
       CASE WHEN min(avg_time) < max(avg_time) THEN corr(avg_time, 1.0 / cores) ^ 2 END AS r_squared
FROM stats WHERE cores >= 1 GROUP BY ALL HAVING count(*) >= 2"""

RUN_PAGE_OVERLAP_SQL = """
WITH logged AS (
  SELECT run_id, url, bool_or(keyword_found) AS hit FROM run_pages GROUP BY ALL
),
based AS (
  SELECT run_id, workload,
         first(run_id) OVER (PARTITION BY workload ORDER BY started_ts, run_id) AS base_run_id
  FROM (SELECT DISTINCT * FROM bench_runs) WHERE run_id IN (SELECT run_id FROM run_pages)
),
counts AS (SELECT run_id, count(*) AS n FROM logged GROUP BY ALL)
SELECT run_id, workload, base_run_id, count(*) AS pages, count(b.url) AS common,
       count(b.url) / (count(*) + any_value(n) - count(b.url)) AS overlap,
       count(*) FILTER (l.hit <> b.hit) AS changed_hits
FROM based JOIN logged l USING (run_id)
JOIN counts ON counts.run_id = base_run_id
LEFT JOIN logged b ON b.run_id = base_run_id AND b.url = l.url
GROUP BY based.run_id, workload, base_run_id"""

RATE_LIMIT_EPISODES_SQL = """
WITH f AS (SELECT DISTINCT fetch_id, lower(host) AS host, fetched_ts, status_code FROM fetches),
r AS (
  SELECT *, lead(fetched_ts) OVER w AS next_ts,
         row_number() OVER w - row_number() OVER (PARTITION BY host, status_code = 429 ORDER BY fetched_ts, fetch_id) AS island
  FROM f WHERE status_code IS NOT NULL WINDOW w AS (PARTITION BY host ORDER BY fetched_ts, fetch_id)
),
e AS (
  SELECT host, arg_min(fetch_id, (fetched_ts, fetch_id)) AS first_fetch_id, min(fetched_ts) AS first_ts,
         max(fetched_ts) AS last_ts, count(*) AS refused,
         arg_max_null(next_ts, (fetched_ts, fetch_id)) AS recovered_ts
  FROM r WHERE status_code = 429 GROUP BY host, island
)
SELECT *, (SELECT count(*) FROM f WHERE f.host = e.host AND f.fetched_ts < e.first_ts
           AND f.fetched_ts >= e.first_ts - INTERVAL 60 SECONDS) AS fetches_before
FROM e"""

ORACLE_SQL: dict[str, str] = {
    "fetch_dedupe": FETCH_DEDUPE_SQL,
    "fetch_snapshot": FETCH_SNAPSHOT_SQL,
    "html_gate": HTML_GATE_SQL,
    "http_error_gate": HTTP_ERROR_GATE_SQL,
    "failure_capture": FAILURE_CAPTURE_SQL,
    "fetch_quality_report": FETCH_QUALITY_REPORT_SQL,
    "late_fetches": LATE_FETCHES_SQL,
    "host_failure_rates": HOST_FAILURE_RATES_SQL,
    "url_fetch_history": URL_FETCH_HISTORY_SQL,
    "crawl_spec_check": CRAWL_SPEC_CHECK_SQL,
    "seed_frontier": SEED_FRONTIER_SQL,
    "status_labels": STATUS_LABELS_SQL,
    "log_depth_sections": LOG_DEPTH_SECTIONS_SQL,
    "run_logs_combined": RUN_LOGS_COMBINED_SQL,
    "run_total_check": RUN_TOTAL_CHECK_SQL,
    "failure_counts": FAILURE_COUNTS_SQL,
    "run_time_stats": RUN_TIME_STATS_SQL,
    "first_run_counts": FIRST_RUN_COUNTS_SQL,
    "speedup": SPEEDUP_SQL,
    "karp_flatt": KARP_FLATT_SQL,
    "benchmark_scaling": BENCHMARK_SCALING_SQL,
    "run_times_wide": RUN_TIMES_WIDE_SQL,
    "warm_scaling_report": WARM_SCALING_REPORT_SQL,
    "speedup_gap": SPEEDUP_GAP_SQL,
    "scaling_trend": SCALING_TREND_SQL,
    "compare_modes": COMPARE_MODES_SQL,
    "crawl_throughput": CRAWL_THROUGHPUT_SQL,
    "run_validation": RUN_VALIDATION_SQL,
    "amdahl_fit": AMDAHL_FIT_SQL,
    "run_page_overlap": RUN_PAGE_OVERLAP_SQL,
    "rate_limit_episodes": RATE_LIMIT_EPISODES_SQL,
}
