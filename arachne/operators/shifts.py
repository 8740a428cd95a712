"""Lasting changes in the run times of a configuration."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arachne.operators.frontier import rank_in_order
from arachne.operators.scaling import CONFIG, timed_runs
from arachne.plans import storage


class Stretches:
    """Cuts a series of values between 0 and 1 into stretches at least cost:
    12 times the squared distances from each stretch's mean, plus ``penalty``
    for each cut.

    Values are taken one at a time. Kept is the least cost so far as a function
    of the last stretch's mean: pieces (low, high, a, b, c, starts) on which it
    is ``a*m*m + b*m + c``, each with the starts of the stretches that lead
    there. A start whose piece is beaten everywhere can never win again and
    is forgotten, so memory follows the number of changes, not of values."""

    def __init__(self, penalty: float):
        self._penalty = penalty
        self._pieces: list[tuple] = []

    @staticmethod
    def _least(piece: tuple) -> float:
        low, high, a, b, c, _ = piece
        m = min(max(-b / (2 * a), low), high)
        return (a * m + b) * m + c

    def _best(self) -> tuple[float, tuple]:
        cost, at = min((self._least(p), i) for i, p in enumerate(self._pieces))
        return cost, self._pieces[at][5]

    def add(self, start, value: float) -> None:
        """Take the next value; ``start`` names it, should a stretch begin here."""
        if self._pieces:
            cost, starts = self._best()
            self._restart(cost + self._penalty, (start, starts))
        else:
            self._pieces = [(0.0, 1.0, 0.0, 0.0, 0.0, (start, None))]
        a, b, c = 12.0, -24.0 * value, 12.0 * value * value
        self._pieces = [(p[0], p[1], p[2] + a, p[3] + b, p[4] + c, p[5]) for p in self._pieces]

    def _restart(self, level: float, starts: tuple) -> None:
        """Put a new stretch, of cost ``level``, wherever the others cost more."""
        found: list[tuple] = []

        def put(low: float, high: float, piece: tuple | None) -> None:
            if high <= low:
                return
            if piece is not None:
                found.append((low, high, *piece[2:]))
            elif found and found[-1][5] is starts:
                found[-1] = (found[-1][0], high, *found[-1][2:])
            else:
                found.append((low, high, 0.0, 0.0, level, starts))

        for piece in self._pieces:
            low, high, a, b, c, _ = piece
            inside = b * b - 4 * a * (c - level)
            if inside <= 0:
                put(low, high, None)
                continue
            reach = math.sqrt(inside) / (2 * a)
            left, right = (min(max(-b / (2 * a) + side, low), high) for side in (-reach, reach))
            put(low, left, None)
            put(left, right, piece)
            put(right, high, None)
        self._pieces = found

    def starts(self) -> Iterator:
        """The names of the values that begin a stretch, last first."""
        chain = self._best()[1] if self._pieces else None
        while chain:
            start, chain = chain
            yield start


def _starts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first run of every stretch, from runs sorted by configuration and
    time. Runs stream through; only the state of one configuration is held."""
    now, stretches = None, None
    for batch in batches:
        ended = []
        for config, run_id, value, runs in zip(*(batch[c].tolist() for c in ("config", "run_id", "value", "runs"))):
            if config != now:
                ended += stretches.starts() if stretches else []
                now, stretches = config, Stretches(3 * math.log(runs))
            stretches.add(run_id, value)
        yield pd.DataFrame({"run_id": pd.Series(ended, dtype="int64")})
    if stretches:
        yield pd.DataFrame({"run_id": pd.Series(list(stretches.starts()), dtype="int64")})


def run_time_shifts(runs: DataFrame, partitions: int) -> DataFrame:
    """The stretches of time in which a configuration's run times stayed
    alike: ``workload, mode, cores, first_run_id, start_ts, runs, median_s``.

    Run times count by their rank among the configuration's runs, so single
    outliers and the unit of time don't matter. Runs are ranked without
    gathering a configuration in one task. The search for changes follows the
    order of time, so it passes a configuration's runs, as narrow rows, through
    one task, which keeps only what later runs can still need."""
    timed = timed_runs(runs).select(*CONFIG, "run_id", "started_ts", "elapsed_s", F.xxhash64(*CONFIG).alias("config"),
                                    F.struct("elapsed_s", "run_id").alias("_order"))
    ranked = rank_in_order(timed, "config", "_order", partitions, "_rank").drop("_order")
    values = ranked.groupBy("config", "elapsed_s").agg(F.avg("_rank").alias("_mean_rank"))
    counts = ranked.groupBy("config").agg(F.count(F.lit(1)).alias("runs"))
    valued = storage.reliable_checkpoint(ranked.join(values, ["config", "elapsed_s"]).join(counts, "config").withColumn(
        "value", F.col("_mean_rank") / F.col("runs")))
    in_time = valued.select("config", "started_ts", "run_id", "value", "runs").repartition(partitions, "config") \
        .sortWithinPartitions("config", "started_ts", "run_id")
    starts = storage.reliable_checkpoint(in_time.mapInPandas(_starts, "run_id long"))
    so_far = Window.partitionBy("config").orderBy("started_ts", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    first = F.when(F.col("_starts"), F.struct("run_id", "started_ts"))
    return valued.join(starts.withColumn("_starts", F.lit(True)), "run_id", "left").withColumn(
        "_first", F.last(first, ignorenulls=True).over(so_far)).groupBy(*CONFIG, "_first").agg(
        F.count(F.lit(1)).alias("runs"), F.median("elapsed_s").alias("median_s")).select(
        *CONFIG, F.col("_first.run_id").alias("first_run_id"), F.col("_first.started_ts").alias("start_ts"), "runs", "median_s")
