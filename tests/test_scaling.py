import math

import pytest

from arachne.operators import scaling
from helpers import runs_df

GOLDEN = {
    1: [33.98806691169739, 10.520528554916382, 11.476989030838013],
    2: [14.600870370864868, 6.488085031509399, 6.347467422485352],
    4: [8.955417394638062, 4.779831886291504, 4.6332643032073975],
    8: [8.380279541015625, 3.042651653289795, 3.0561606884002686],
}
EXPECTED = {
    1: (18.661861499150593, 13.281495902991653, 1.0, 0.0),
    2: (9.145474274953207, 4.725034735370531, 2.0405569944316615, -0.019875452899543955),
    4: (6.122837861378987, 2.454180234473708, 3.0479104496403506, 0.10412483854001182),
    8: (4.8263639609018965, 3.077788587027824, 3.866650267225863, 0.15271061317813167),
}


def golden_runs(spark, extra=()):
    rows = []
    rid = 100
    for cores, times in GOLDEN.items():
        for i, t in enumerate(times, start=1):
            rows.append((rid, "w", "sync", cores, i, t, 51, 25 + cores))
            rid += 1
    rows += list(extra)
    return runs_df(spark, rows)


def test_golden_report(spark):
    # A repeated delivery and a run without time change nothing.
    extra = [(100, "w", "sync", 1, 1, GOLDEN[1][0], 51, 26), (999, "w", "sync", 1, 9, None, 1, 1)]
    got = {r.cores: r for r in scaling.scaling_report(golden_runs(spark, extra)).collect()}
    for cores, (avg, std, sp, kf) in EXPECTED.items():
        r = got[cores]
        assert r.run_times == GOLDEN[cores]
        assert r.avg_time == pytest.approx(avg, abs=1e-9)
        assert r.std_time == pytest.approx(std, abs=1e-9)
        assert r.speedup == pytest.approx(sp, abs=1e-9)
        assert r.karp_flatt == pytest.approx(kf, abs=1e-9)
        assert r.ideal_speedup == float(cores)
        assert r.total_pages == 51 and r.total_hits == 25 + cores


def test_edge_cases(spark):
    runs = runs_df(spark, [
        (1, "single", "sync", 2, 1, 5.0, 10, None),      # one run, no one-core row
        (2, "zero", "sync", 1, 1, 4.0, 10, 1),
        (3, "zero", "sync", 4, 1, 0.0, 10, 1),           # zero time: infinite speedup
        (4, "zbase", "sync", 1, 1, 0.0, 10, 1),          # zero baseline: speedup 0
        (5, "zbase", "sync", 2, 1, 3.0, 10, 1),
        (6, "Single", "sync", 2, 1, 7.0, 10, 1),         # differs only in case
    ])
    got = {(r.workload, r.cores): r for r in scaling.scaling_report(runs).collect()}
    one = got[("single", 2)]
    assert one.std_time == 0.0 and one.speedup == 1.0 and one.total_hits is None
    assert one.karp_flatt == pytest.approx((1 / 1.0 - 1 / 2) / (1 - 1 / 2))
    assert math.isinf(got[("zero", 4)].speedup)
    assert got[("zero", 4)].karp_flatt == pytest.approx(-1 / 3)
    assert got[("zbase", 2)].speedup == 0.0 and got[("zbase", 2)].karp_flatt is None
    assert got[("Single", 2)].avg_time == 7.0


def test_wide_warm_and_trend(spark):
    runs = golden_runs(spark)
    report = scaling.scaling_report(runs)
    wide = {r.cores: r for r in scaling.run_times_wide(report, runs).collect()}
    assert [wide[2].run_1, wide[2].run_2, wide[2].run_3] == GOLDEN[2]
    warm = {r.cores: r for r in scaling.warm_scaling_report(runs).collect()}
    assert warm[1].run_times == GOLDEN[1][1:]
    trend = {r.cores: r for r in scaling.scaling_trend(report).collect()}
    assert trend[1].prev_cores is None and trend[2].prev_cores == 1
    assert trend[2].time_change == pytest.approx(EXPECTED[2][0] - EXPECTED[1][0])
    assert not trend[8].slowdown


def test_validation(spark):
    runs = runs_df(spark, [
        (1, "w", "sync", 1, 1, None, 1, 1), (2, "w", "sync", 0, 1, -1.0, 1, None),
        (3, "w", "sync", 2, 1, 1.0, 1, 1), (4, "w", "sync", 2, 1, 0.0, 1, 1),
        (5, "w", "sync", 2, 0, 1.0, 1, 1),
    ])
    got = sorted((r.run_id, r.reason) for r in scaling.run_validation(runs).collect())
    assert got == [(1, "null_elapsed"), (2, "bad_cores"), (2, "negative_elapsed"),
                   (2, "null_hits"), (3, "repeated_run"), (4, "repeated_run"), (5, "bad_run")]


def test_quantiles_are_ranks(spark):
    rows = [(i, "w", "sync", 1, i, float(i), 1, 1) for i in range(1, 201)]
    q = scaling.run_time_quantiles(runs_df(spark, rows)).first()
    assert q.runs == 200
    assert abs(q.p50 - 100) <= 2 and abs(q.p90 - 180) <= 2
