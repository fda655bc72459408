"""The bucketed space-time search against brute force and edge cases."""

import contextlib
import datetime as dt
import io
import re

import pytest

from cometlens import jobs
from cometlens.operators.search import search_targets
from cometlens.sources import schemas
from tests.brute_search import brute_pairs, sample_current
from tests.frames import frame

EDGE = 1e-7


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_matches_brute_force(spark, data_dir, sample):
    root = f"{data_dir}/{sample}"
    got = {(r.objid, r.pid): r.separation for r in jobs.search_targets(spark, root).collect()}
    p, e = sample_current(root)
    pairs = brute_pairs(p, e)
    want = {k for k, (s, r) in pairs.items() if s <= r}
    unsure = {k for k, (s, r) in pairs.items() if abs(s - r) <= EDGE}
    assert set(got) - unsure == want - unsure
    for k, s in got.items():
        assert abs(s - pairs[k][0]) < 1e-9


def test_plan_has_no_cartesian_or_nested_loop(spark, data_dir):
    plan = jobs.search_targets(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def largest_method(df) -> int:
    """Bytes of the largest method that Spark generates for a query."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("codegen")
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", text.getvalue()))


# Java interprets methods of over 8000 bytes instead of compiling them.
@pytest.mark.parametrize("query", ["night_completeness", "search_targets"])
def test_search_is_compiled(spark, data_dir, query):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the whole plan is then known before it runs
    try:
        assert largest_method(getattr(jobs, query)(spark, f"{data_dir}/sf0.001")) <= 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def tables(spark, ephem, points):
    targets = frame(spark, schemas.TARGETS, [{"objid": o, "desg": f"T{o}"} for o in {e[0] for e in ephem}])
    eph = frame(spark, schemas.EPHEMERIDES, [
        {"objid": o, "jd": jd, "ra": ra, "dec": dec, "vmag": 15.0 + i, "ra3sig": 1.0, "dec3sig": 2.0,
         "computed_at": dt.datetime(2020, 1, 1)}
        for i, (o, jd, ra, dec) in enumerate(ephem)
    ])
    pts = frame(spark, schemas.POINTINGS, [
        {"pid": pid, "nightid": 1, "obsjd": t, "ra": ra, "dec": dec, "radius": r, "band": "g", "field": 1,
         "ingested_at": dt.datetime(2020, 1, 2)}
        for pid, t, ra, dec, r in points
    ])
    return pts, eph, targets


def found(spark, ephem, points):
    p, e, t = tables(spark, ephem, points)
    return sorted((r.objid, r.pid) for r in search_targets(p, e, t).collect())


def test_ra_wrap(spark):
    ephem = [(1, 2458800.5, 359.5, 0.0), (1, 2458801.5, 0.5, 0.0)]
    points = [(1, 2458801.0, 0.0, 0.0, 1.0), (2, 2458801.0, 180.0, 0.0, 1.0)]
    assert found(spark, ephem, points) == [(1, 1)]


def test_pole(spark):
    ephem = [(1, 2458800.5, 0.0, 89.9), (1, 2458801.5, 0.0, 89.9)]
    points = [(1, 2458801.0, 180.0, 89.9, 0.5)]
    assert found(spark, ephem, points) == [(1, 1)]


def test_segment_edge_matches_once(spark):
    ephem = [(1, 2458800.5, 10.0, 0.0), (1, 2458801.5, 11.0, 0.0), (1, 2458802.5, 12.0, 0.0)]
    points = [(1, 2458801.5, 11.0, 0.0, 0.1)]
    assert found(spark, ephem, points) == [(1, 1)]


def test_no_extrapolation_but_last_row_matches_its_own_time(spark):
    ephem = [(1, 2458800.5, 10.0, 0.0), (1, 2458801.5, 11.0, 0.0)]
    points = [(1, 2458800.4, 10.0, 0.0, 1.0), (2, 2458801.5, 11.0, 0.0, 0.1), (3, 2458801.6, 11.0, 0.0, 1.0)]
    assert found(spark, ephem, points) == [(1, 2)]


def test_footprints_of_very_different_sizes(spark):
    ephem = [(1, 2458800.5, 10.0, 0.0), (1, 2458801.5, 11.0, 0.0)]
    t = 2458801.0  # the target is at RA 10.5
    points = [
        (1, t, 10.5, 0.0, 1e-9), (2, t, 10.5, 0.001, 0.002), (3, t, 10.5, 0.003, 0.002), (4, t, 14.4, 0.0, 4.0),
        (5, t, 14.6, 0.0, 4.0), (6, t, 190.0, 0.0, 180.0), (7, t, 190.0, 0.0, 300.0), (8, t, 190.0, 0.0, 170.0), (9, t, 10.5, 0.0, None),
    ]
    assert found(spark, ephem, points) == [(1, 1), (1, 2), (1, 4), (1, 6), (1, 7)]


def test_pairs_are_judged_inside_the_join(spark):
    # a filter on top of the join would carry every pair of a cell through the arc's formula
    p, e, t = tables(spark, [(1, 2458800.5, 10.0, 0.0), (1, 2458801.5, 11.0, 0.0)], [(1, 2458801.0, 10.5, 0.0, 1.0)])
    plan = search_targets(p, e, t)._jdf.queryExecution().optimizedPlan().toString()
    condition = next(line for line in plan.splitlines() if "Join Inner" in line and "reach" in line)
    assert "bend" in condition and condition.count("SIN(") <= 6


def test_fast_arc_is_followed_at_the_edge(spark):
    # half way along a 90-degree arc the straight line lies far inside the sphere
    ephem = [(1, 2458800.5, 0.0, 0.0), (1, 2458801.5, 90.0, 0.0)]
    t = 2458800.5 + 0.25  # RA 22.5
    points = [(1, t, 22.5, 0.99, 1.0), (2, t, 22.5, 1.01, 1.0), (3, t, 24.0, 0.0, 1.4), (4, t, 24.0, 0.0, 1.6)]
    assert found(spark, ephem, points) == [(1, 1), (1, 4)]


def test_smoke_single_observation(spark):
    # one target's daily track in a month; three exposures on one night, one on the track
    ephem = [(1, 2458788.5 + i, 40.0 + 0.2 * i, 10.0) for i in range(30)]
    points = [(1, 2458793.0, 40.0 + 0.2 * 4.5, 10.0, 0.5), (2, 2458793.0, 60.0, 10.0, 0.5), (3, 2458793.0, 41.0, -20.0, 0.5)]
    p, e, t = tables(spark, ephem, points)
    rows = search_targets(p, e, t).collect()
    assert [(r.objid, r.pid) for r in rows] == [(1, 1)]
    assert abs(rows[0].vmag - (15.0 + 4.5)) < 1e-9


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_dir, sample):
    from cometlens.operators.search import SEARCH_TARGETS_SQL
    from tests.compare import assert_same_rows, duck

    root = f"{data_dir}/{sample}"
    assert_same_rows(jobs.search_targets(spark, root), duck(root), SEARCH_TARGETS_SQL)


def test_search_of_chosen_pairs_finds_their_rows_only(spark):
    ephem = [(o, 2458800.5 + d, 10.0 + d, 0.0) for o in (1, 2) for d in range(4)]
    points = [(pid, 2458801.0 + pid // 2, 10.5 + pid // 2, 0.0, 1.0) for pid in range(4)]
    p, e, t = tables(spark, ephem, points)
    p = p.withColumn("nightid", p.pid)  # two nights share each day
    assert search_targets(p, e, t).count() == 8
    # a pair given twice counts once, and one without a night finds nothing
    pairs = spark.createDataFrame([(1, 0), (1, 0), (1, 3), (2, 1), (2, None)], "objid bigint, nightid bigint")
    got = search_targets(p, e, t, pairs=pairs)
    assert got.columns == search_targets(p, e, t).columns
    assert sorted((r.objid, r.pid) for r in got.collect()) == [(1, 0), (1, 3), (2, 1)]
