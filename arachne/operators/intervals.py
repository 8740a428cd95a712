"""How far speedups can be trusted: bootstrap intervals over repeated runs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from arachne.functions import columns as C
from arachne.operators.scaling import CONFIG, SERIES, timed_runs, with_speedup
from arachne.plans import storage

#: Resamples per configuration. The share of ratios below a 2.5 % quantile of
#: so many is off by 0.16 percentage points (standard deviation).
RESAMPLES = 10_000

#: Runs that are resampled together, and weights that a task holds at once.
_BLOCK, _WEIGHTS = 1_000, 1_000_000


def _draws_of_block(sizes: np.ndarray, block: int, seed: int) -> np.ndarray:
    """For every resample, how many of its draws fall on ``block``, when as
    many runs are drawn as all blocks hold.

    The draws are split between the lower and the upper half of the blocks,
    then within the half that holds ``block``, and so on. The seed of a split
    depends on its place alone, so tasks that work on different blocks agree
    on it without exchanging anything."""
    low, high = 0, len(sizes)
    draws = np.full(RESAMPLES, sizes.sum())
    while high - low > 1:
        middle = (low + high) // 2
        share = sizes[low:middle].sum() / sizes[low:high].sum()
        lower = np.random.default_rng([seed, low, high]).binomial(draws, share)
        if block < middle:
            draws, high = lower, middle
        else:
            draws, low = draws - lower, middle
    return draws


def _block_sums(seed: int, block: int, sizes: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For every resample, the sum of the times drawn from ``block``."""
    draws = _draws_of_block(sizes, block, seed)
    generator = np.random.default_rng([seed, block])
    equal, step = np.full(len(times), 1 / len(times)), max(1, _WEIGHTS // len(times))
    return np.concatenate([generator.multinomial(draws[at:at + step], equal) @ times for at in range(0, RESAMPLES, step)])


def _resampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per block of runs and resample, the sum of the times drawn."""
    for batch in batches:
        for config, seed, block, sizes, times in zip(*(batch[c] for c in ("config", "seed", "block", "sizes", "times"))):
            yield pd.DataFrame({"config": config, "resample": np.arange(RESAMPLES),
                                "total": _block_sums(seed, block, np.asarray(sizes), np.asarray(times))})


def _histories(runs: DataFrame) -> DataFrame:
    """(config, seed, runs, times, totals): what gives a configuration's
    resampled means.

    Where its runs fit one block these are its ``times``, which are drawn from
    when they are needed. A longer history is cut into blocks, which many tasks
    resample, and comes as the ``totals`` of its resamples."""
    config = F.xxhash64(*CONFIG)
    counts = runs.groupBy(config.alias("config")).agg(F.count(F.lit(1)).alias("runs"))
    placed = runs.select(config.alias("config"), "run_id", "elapsed_s").join(counts, "config").withColumn(
        "part", F.pmod(F.xxhash64("run_id"), F.ceil(F.col("runs") / _BLOCK)))
    seed = F.col("config").bitwiseAND(F.lit((1 << 63) - 1)).alias("seed")
    blocks = storage.reliable_checkpoint(placed.groupBy("config", "runs", "part").agg(
        F.sort_array(F.collect_list("elapsed_s")).alias("times")))
    short = blocks.where(F.col("runs") <= _BLOCK).select(
        "config", seed, "runs", "times", F.lit(None).cast("array<double>").alias("totals"))
    long = blocks.where(F.col("runs") > _BLOCK)
    layout = long.groupBy("config").agg(F.array_sort(F.collect_list(F.struct("part", F.size("times").alias("n")))).alias("layout"))
    seeded = long.join(layout, "config").select(
        "config", seed, (F.array_position("layout.part", F.col("part")) - 1).alias("block"), F.col("layout.n").alias("sizes"), "times")
    spread = seeded.repartition(runs.sparkSession.sparkContext.defaultParallelism, "config", "block")
    sums = spread.mapInPandas(_resampled, "config long, resample int, total double").groupBy("config", "resample").agg(
        F.sum("total").alias("total"))
    totals = sums.groupBy("config").agg(F.array_sort(F.collect_list(F.struct("resample", "total")))["total"].alias("totals"))
    return storage.reliable_checkpoint(short.unionByName(totals.join(counts, "config").select(
        "config", seed, "runs", F.lit(None).cast("array<double>").alias("times"), "totals")))


def _means(history: dict) -> np.ndarray:
    totals = history["totals"]
    if totals is None:
        totals = _block_sums(history["seed"], 0, np.array([history["runs"]]), np.array(history["times"]))
    return np.asarray(totals) / history["runs"]


def _bounds(first: dict, own: dict) -> dict:
    """Between which the middle 95 % of the resampled speedups lie."""
    baseline, mean = _means(first), _means(own)
    ratios = np.sort(np.divide(baseline, mean, out=np.full(RESAMPLES, np.inf), where=mean != 0))
    low, high = (ratios[math.ceil(RESAMPLES * per_mille / 1000) - 1] for per_mille in (25, 975))
    return {"low": low, "high": high}


_interval = C.by_row(_bounds, StructType([StructField("low", DoubleType()), StructField("high", DoubleType())]))


def speedup_intervals(runs: DataFrame) -> DataFrame:
    """Per configuration its speedup, and ``low`` and ``high``, which enclose
    the middle 95 % of the speedups that other runs might have given.

    As many runs as there are of the configuration, and independently of its
    baseline, are drawn with replacement RESAMPLES times; each time the mean
    times give a speedup, +Infinity for a mean of zero. A baseline's own
    interval is its speedup. The draws depend on the runs alone, so a repeated
    call gives the same intervals."""
    timed = storage.reliable_checkpoint(timed_runs(runs))
    report = with_speedup(timed.groupBy(*CONFIG).agg(F.avg("elapsed_s").alias("avg_time"))).select(
        *CONFIG, "baseline_cores", "speedup")
    others = report.where("cores <> baseline_cores").select(
        F.xxhash64(*CONFIG).alias("config"), F.xxhash64(*SERIES, "baseline_cores").alias("baseline"))
    histories = _histories(timed).select("config", F.struct("seed", "runs", "times", "totals").alias("own"))
    pairs = histories.join(others, "config").join(
        histories.select(F.col("config").alias("baseline"), F.col("own").alias("first")), "baseline")
    spread = pairs.repartition(runs.sparkSession.sparkContext.defaultParallelism, "config")
    bounds = spread.select("config", _interval("first", "own").alias("bounds")).select("config", "bounds.low", "bounds.high")
    return report.withColumn("config", F.xxhash64(*CONFIG)).join(bounds, "config", "left").select(
        *CONFIG, "speedup", F.coalesce("low", "speedup").alias("low"), F.coalesce("high", "speedup").alias("high"))
