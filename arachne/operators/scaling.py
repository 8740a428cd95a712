"""Scaling analysis of timed runs: run-time statistics, speedup, the
Karp-Flatt serial fraction, and the reports built on them.

A configuration is ``(workload, mode, cores)`` and a series ``(workload,
mode)``, compared exactly. Runs are rows of a job history with repeated
deliveries (same ``run_id``) counted once and runs without a time ignored.
Mean and standard deviation are built-in partial aggregates; windows only
ever span the few configurations of one series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONFIG = ("workload", "mode", "cores")
SERIES = ("workload", "mode")


def _inf() -> Column:
    return F.lit(float("inf"))


def dedupe_runs(runs: DataFrame) -> DataFrame:
    """One row per ``run_id`` (repeated deliveries are identical)."""
    return runs.distinct()


def timed_runs(runs: DataFrame) -> DataFrame:
    """Runs that can enter the report: de-duplicated, with a time."""
    return dedupe_runs(runs).where(F.col("elapsed_s").isNotNull())


def _run_order() -> Column:
    return F.struct("run", "run_id")


def run_time_stats(runs: DataFrame) -> DataFrame:
    """Per configuration: number of runs, run times ordered by run then
    run_id, their mean and sample standard deviation (0.0 for one run)."""
    return timed_runs(runs).groupBy(*CONFIG).agg(
        F.count(F.lit(1)).alias("runs"),
        F.transform(
            F.sort_array(F.collect_list(F.struct("run", "run_id", "elapsed_s"))),
            lambda r: r["elapsed_s"],
        ).alias("run_times"),
        F.avg("elapsed_s").alias("avg_time"),
        F.coalesce(F.stddev_samp("elapsed_s"), F.lit(0.0)).alias("std_time"),
    )


def first_run_counts(runs: DataFrame) -> DataFrame:
    """Per configuration, the pages and hits of its first run (smallest
    run, then smallest run_id), nulls kept."""
    first = F.min_by(F.struct("run_id", "run", "total_pages", "total_hits"), _run_order())
    return timed_runs(runs).groupBy(*CONFIG).agg(first.alias("f")).select(
        *CONFIG,
        F.col("f.run_id").alias("first_run_id"),
        F.col("f.run").alias("first_run"),
        F.col("f.total_pages").alias("total_pages"),
        F.col("f.total_hits").alias("total_hits"),
    )


def speedup_ratio(baseline: Column, avg_time: Column) -> Column:
    """``baseline / avg_time``; +Infinity when ``avg_time`` is 0."""
    return F.when(avg_time == 0, _inf()).otherwise(baseline / avg_time)


def with_speedup(stats: DataFrame) -> DataFrame:
    """Add ``baseline_cores`` (smallest cores of the series) and
    ``speedup`` over that configuration's mean time."""
    series = Window.partitionBy(*SERIES).orderBy("cores")
    return stats.withColumn(
        "baseline_cores", F.first("cores").over(series)
    ).withColumn(
        "speedup", speedup_ratio(F.first("avg_time").over(series), F.col("avg_time"))
    )


def karp_flatt(speedup: Column, cores: Column) -> Column:
    """Experimentally determined serial fraction
    ``e = (1/S - 1/p) / (1 - 1/p)``: 0.0 at one core, null for S = 0,
    ``-1/(p-1)`` for infinite S. May be negative (super-linear)."""
    p = cores.cast("double")
    inv_p = F.try_divide(F.lit(1.0), p)
    general = F.try_divide(F.try_divide(F.lit(1.0), speedup) - inv_p, F.lit(1.0) - inv_p)
    return (
        F.when(cores == 1, F.lit(0.0))
        .when(speedup == 0, F.lit(None).cast("double"))
        .when(speedup == _inf(), F.try_divide(F.lit(-1.0), p - 1))
        .otherwise(general)
    )


def scaling_report(runs: DataFrame) -> DataFrame:
    """The scaling report per configuration: run times, mean, spread,
    first-run counts, speedup, Karp-Flatt fraction and ideal speedup."""
    stats = run_time_stats(runs).join(first_run_counts(runs), list(CONFIG))
    report = with_speedup(stats)
    return report.select(
        *CONFIG, "run_times", "avg_time", "std_time", "total_pages", "total_hits",
        "speedup",
        karp_flatt(F.col("speedup"), F.col("cores")).alias("karp_flatt"),
        F.col("cores").cast("double").alias("ideal_speedup"),
    )


def speedup_report(runs: DataFrame) -> DataFrame:
    """Per configuration: mean time, baseline cores and speedup."""
    stats = timed_runs(runs).groupBy(*CONFIG).agg(F.avg("elapsed_s").alias("avg_time"))
    return with_speedup(stats).select(*CONFIG, "avg_time", "baseline_cores", "speedup")


def karp_flatt_report(runs: DataFrame) -> DataFrame:
    """Per configuration: speedup, Karp-Flatt fraction and ideal speedup."""
    return speedup_report(runs).select(
        *CONFIG, "speedup",
        karp_flatt(F.col("speedup"), F.col("cores")).alias("karp_flatt"),
        F.col("cores").cast("double").alias("ideal_speedup"),
    )


def warm_scaling_report(runs: DataFrame, warmup: int = 1) -> DataFrame:
    """The scaling report without the first ``warmup`` runs of every
    configuration, so cold starts do not distort speedup."""
    return scaling_report(runs.where(F.col("run") > warmup))


def first_runs_wide(runs: DataFrame, num_runs: int = 3) -> DataFrame:
    """Per configuration, ``run_1`` .. ``run_<num_runs>``: its first run
    times in run order (null when absent).

    A row-number filter with a literal bound lets Spark keep only each
    task's first rows per configuration before the shuffle."""
    order = Window.partitionBy(*CONFIG).orderBy("run", "run_id")
    first = timed_runs(runs).withColumn("_n", F.row_number().over(order)).where(
        F.col("_n") <= num_runs
    )
    return first.groupBy(*CONFIG).agg(*[
        F.max(F.when(F.col("_n") == i, F.col("elapsed_s"))).alias(f"run_{i}")
        for i in range(1, num_runs + 1)
    ])


def run_times_wide(report: DataFrame, runs: DataFrame, num_runs: int = 3) -> DataFrame:
    """The scaling report in wide form, one column per run."""
    wide = report.join(first_runs_wide(runs, num_runs), list(CONFIG))
    return wide.select(
        *CONFIG, *[f"run_{i}" for i in range(1, num_runs + 1)],
        "avg_time", "std_time", "speedup", "ideal_speedup", "karp_flatt",
        "total_pages", "total_hits",
    )


def speedup_gap(report: DataFrame) -> DataFrame:
    """How far speedup falls short of, or exceeds, linear speedup."""
    return report.select(
        *CONFIG, "speedup",
        (F.col("speedup") - F.col("ideal_speedup")).alias("gap"),
        F.try_divide(F.col("speedup"), F.col("cores").cast("double")).alias("efficiency"),
        F.coalesce(F.col("speedup") > F.col("ideal_speedup"), F.lit(False)).alias("super_linear"),
    )


def scaling_trend(report: DataFrame) -> DataFrame:
    """Change in time and serial fraction from the next smaller core count
    of the series; flags where more cores made the workload slower."""
    w = Window.partitionBy(*SERIES).orderBy("cores")
    time_change = F.col("avg_time") - F.lag("avg_time").over(w)
    return report.select(
        *CONFIG,
        F.lag("cores").over(w).alias("prev_cores"),
        time_change.alias("time_change"),
        (F.col("karp_flatt") - F.lag("karp_flatt").over(w)).alias("kf_change"),
    ).withColumn("slowdown", F.coalesce(F.col("time_change") > 0, F.lit(False)))


def compare_modes(report: DataFrame) -> DataFrame:
    """Synchronous over asynchronous mean time at equal core counts."""
    sync = report.where(F.col("mode") == "sync").select(
        "workload", "cores", F.col("avg_time").alias("sync_time"))
    asyn = report.where(F.col("mode") == "async").select(
        "workload", "cores", F.col("avg_time").alias("async_time"))
    return sync.join(asyn, ["workload", "cores"]).withColumn(
        "ratio",
        F.when(F.col("async_time") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("sync_time") / F.col("async_time")),
    )


def crawl_throughput(report: DataFrame) -> DataFrame:
    """Pages per second of each configuration, ranked within its series."""
    pps = F.when(F.col("avg_time") == 0, F.lit(None).cast("double")).otherwise(
        F.col("total_pages") / F.col("avg_time"))
    w = Window.partitionBy(*SERIES).orderBy(F.col("pages_per_s").desc_nulls_last(), "cores")
    return report.select(*CONFIG, pps.alias("pages_per_s")).withColumn(
        "rank", F.row_number().over(w))


def run_time_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of run time per
    configuration, from mergeable quantile sketches; exact run counts."""
    return timed_runs(runs).groupBy(*CONFIG).agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("elapsed_s", [0.5, 0.9], accuracy).alias("q"),
    ).select(*CONFIG, "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def run_validation(runs: DataFrame) -> DataFrame:
    """Runs that cannot enter the report as they are, one row per reason:
    ``null_elapsed``, ``negative_elapsed``, ``bad_cores``, ``bad_run``,
    ``repeated_run`` (another run has the same configuration and run
    number) and ``null_hits``."""
    once = dedupe_runs(runs)
    repeats = (
        once.groupBy(*CONFIG, "run").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).drop("_n").withColumn("_repeated", F.lit(True))
    )
    checks = [
        ("null_elapsed", F.col("elapsed_s").isNull()),
        ("negative_elapsed", F.col("elapsed_s") < 0),
        ("bad_cores", F.col("cores") < 1),
        ("bad_run", F.col("run") < 1),
        ("repeated_run", F.col("_repeated").isNotNull()),
        ("null_hits", F.col("total_hits").isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda r: r.isNotNull(),
    )
    return (
        once.join(repeats, [*CONFIG, "run"], "left")
        .select("run_id", F.explode(reasons).alias("reason"))
    )


def amdahl_fit(report: DataFrame) -> DataFrame:
    """Amdahl's law fitted to each series with two or more core counts: the
    serial and parallel seconds ``a`` and ``b`` of the least-squares line
    ``avg_time = a + b / cores``, the serial share of the time on one core,
    and how much of the spread the line explains (null for equal times)."""
    inverse = F.lit(1.0) / F.col("cores")
    fit = report.where("cores >= 1").groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("configs"),
        F.regr_intercept("avg_time", inverse).alias("serial_s"),
        F.regr_slope("avg_time", inverse).alias("parallel_s"),
        F.when(F.min("avg_time") < F.max("avg_time"), F.regr_r2("avg_time", inverse)).alias("r_squared"),
    )
    return fit.where("configs >= 2").select(
        *SERIES, "configs", "serial_s", "parallel_s",
        F.try_divide("serial_s", F.col("serial_s") + F.col("parallel_s")).alias("serial_fraction"),
        "r_squared",
    )
