"""Periods, coma profiles, forced photometry and merged targets against plain computations."""

import datetime as dt

import numpy as np
import pytest

from cometlens.operators import activity, images
from cometlens.operators.periods import best_frequency, fit_sinusoid, light_curve_periods
from cometlens.plans.merging import merged_observations, merged_tables, same_bodies, target_merge_run
from cometlens.sources import schemas
from cometlens.sources.store import Store
from cometlens.sources.tables import Tables
from tests.frames import frame
from tests.test_activity import T0, measured

SIDE = 33


def share_explained(t, y, f):
    """Brute force: one least-squares fit."""
    x = np.column_stack([np.ones(len(t)), np.cos(2 * np.pi * f * t), np.sin(2 * np.pi * f * t)])
    a = np.linalg.lstsq(x, y, rcond=1e-9)[0]
    return 1 - ((y - x @ a) ** 2).sum() / ((y - y.mean()) ** 2).sum(), 2 * np.hypot(a[1], a[2])


@pytest.mark.parametrize("f, noise", [(0.5, 0.1), (3.7, 0.5), (11.9, 0.5), (2.0, 3.0)])
def test_best_frequency_equals_brute_force(spark, f, noise):
    draw = np.random.default_rng(int(f * 10))
    t = np.sort(draw.integers(0, 40, 60) + draw.uniform(0.6, 0.95, 60))
    y = np.sin(2 * np.pi * f * t + 1) + noise * draw.standard_normal(60)
    y -= y.mean()
    got = best_frequency(t, np.ones(60), y, 0.5, 12.0)
    best = max(share_explained(t, y, trial)[0] for trial in np.arange(0.5, 12, 0.002))
    power, amplitude = share_explained(t, y, got)
    assert 0.5 <= got <= 12 and power >= 0.98 * best
    points = spark.createDataFrame([(7, got, a, b) for a, b in zip(t.tolist(), y.tolist())], "objid long, f double, t double, y double")
    row = fit_sinusoid(points, ["objid"]).first()
    assert (row.n, row.power, row.amplitude) == (60, pytest.approx(power, abs=1e-6), pytest.approx(amplitude, rel=1e-5))


def test_periods_ignore_offsets_between_filters(spark):
    draw = np.random.default_rng(1)
    days = draw.integers(0, 20, 40).tolist()
    found_at = [d + float(x) for d, x in zip(days, draw.uniform(0.1, 0.4, 40))]
    track = frame(spark, schemas.EPHEMERIDES, [{"objid": 7, "jd": 2458484.5 + d, "ra": 1.0, "dec": 0.0, "delta": 1.0, "rh": 1.0, "computed_at": T0} for d in range(23)])
    target = frame(spark, schemas.TARGETS, [{"objid": 7, "desg": "Ceres"}])
    for offset in (0.0, 5.0):
        mags = [17 + np.sin(2 * np.pi * 4 * t).item() + offset * (i % 2) for i, t in enumerate(found_at)]
        phot, found = measured(spark, [(d, "gr"[i % 2], m, None) for i, (d, m) in enumerate(zip(days, mags))])
        times = spark.createDataFrame(list(enumerate(2458484.75 + t for t in found_at)), "foundid long, obsjd double")
        found = found.drop("obsjd").join(times, "foundid")
        row = light_curve_periods(phot, found, track, target).first()
        assert row.n == 40 and row.power > 0.9 and row.period_h == pytest.approx(6.0, rel=0.01)
    assert light_curve_periods(phot, found.limit(29), track, target).isEmpty()


def star(width, background):
    y, x = np.indices((SIDE, SIDE)) - SIDE // 2
    ripple = (np.arange(SIDE * SIDE) % 3).reshape(SIDE, SIDE) * 0.01
    return 1000 * np.exp(-(x**2 + y**2) / (2 * width**2)) + background + ripple


def test_a_comet_is_wider_than_points(spark):
    def profile(background):
        rows = [(o, n, "r", 1, SIDE, SIDE, 25.0, star(w, background).ravel().tolist()) for o, n, w in ((1, 1, 3.0), (2, 1, 1.0), (3, 1, 1.2), (4, 1, 1.1), (1, 2, 3.0))]
        stacks = spark.createDataFrame(rows, "objid long, nightid long, band string, n_images long, width int, height int, zp double, pixels array<double>")
        targets = frame(spark, schemas.TARGETS, [{"objid": 1, "desg": "29P"}, {"objid": 2, "desg": "Vesta"}])
        rings = images.radial_profiles(images.stack_photometry(stacks, extra=("pixels",)).checkpoint(), SIDE)
        return {(r.nightid, r.ring): r for r in activity.coma_profiles(rings, targets).collect()}

    got, lifted = profile(10.0), profile(110.0)
    y, x = np.indices((SIDE, SIDE)) - SIDE // 2
    d = np.hypot(x, y)
    background = np.median(star(3.0, 10.0)[(d > 10) & (d <= 15)])
    levels = lambda w: [np.median(star(w, 10.0)[(d >= 2 * k) & (d < 2 * k + 2)]) for k in range(5)]
    assert len(got) == 10
    for k, level in enumerate(levels(3.0)):
        assert got[1, k].level == pytest.approx(level - background) == lifted[1, k].level
        assert got[1, k].n_px == ((d >= 2 * k) & (d < 2 * k + 2)).sum() and got[1, k].n_ref == 3
        assert (got[2, k].n_ref, got[2, k].ref_share, got[2, k].excess) == (0, None, None)
    assert got[1, 1].excess > 0.2


def test_forced_photometry_gives_magnitudes_or_limits(spark):
    tile = lambda objid, pixels, **more: {"tileid": objid, "objid": objid, "pid": 1, "ra": 10.0, "dec": 0.0, "deg_per_px": 1 / 3600, "zp": 25.0, "width": SIDE, "height": SIDE, "pixels": pixels.ravel().tolist(), "downloaded_at": T0} | more
    empty = star(1.0, 10.0) - 1000 * np.exp(-((np.indices((SIDE, SIDE)) - SIDE // 2) ** 2).sum(axis=0) / 2)
    old = tile(1, empty, tileid=9, downloaded_at=T0 - dt.timedelta(days=1))
    tiles = frame(spark, schemas.NIGHT_TILES, [tile(1, star(1.0, 10.0)), old, tile(2, empty), tile(3, empty), tile(5, np.full((SIDE, SIDE), 7.0))])
    places = [(o, 1, 1, 2458484.75, "r", 10.0 + (o == 3), 0.0) for o in range(1, 6)]
    predicted = spark.createDataFrame(places, "objid long, pid long, nightid long, obsjd double, band string, ra double, dec double")
    got = {r.objid: r for r in images.forced_photometry(predicted, tiles).collect()}
    assert {o: r.status for o, r in got.items()} == {1: "detected", 2: "limit", 3: "unmeasured", 4: "unmeasured", 5: "limit"}
    d = np.hypot(*(np.indices((SIDE, SIDE)) - SIDE // 2))
    noise = star(1.0, 10.0)[(d > 10) & (d <= 15)].std(ddof=1) * np.sqrt((d <= 5).sum())
    assert got[1].noise == pytest.approx(noise) and got[1].mag == pytest.approx(25 - 2.5 * np.log10(got[1].flux))
    assert got[2].mag == pytest.approx(25 - 2.5 * np.log10(3 * noise)) and got[2].mag_err is None
    assert (got[5].noise, got[5].mag, got[4].flux) == (0.0, None, None)
    tiled = predicted.where("objid != 4")  # all that have a tile
    assert {r.objid: r for r in images.forced_photometry(predicted, tiles, places=tiled).collect()} == got


def test_entries_of_one_body_are_merged(spark):
    names = {4: "C/2019 Y4", 2: " c/2019  y4", 3: "29P", 5: " ", 6: ""}
    targets = frame(spark, schemas.TARGETS, [{"objid": k, "desg": v} for k, v in names.items()])
    bodies = same_bodies(targets)
    assert {r.objid: r.body for r in bodies.collect()} == {4: 2, 2: 2, 3: 3, 5: 5, 6: 6}
    rows = [{"foundid": f, "objid": o, "pid": p, "nightid": f, "band": "r"} for f, o, p in ((10, 4, 1), (11, 2, 1), (12, 2, 2), (13, 99, 1))]
    found = frame(spark, schemas.DETECTIONS, rows + rows[:1])
    phot = frame(spark, schemas.PHOTOMETRY, [{"foundid": f, "measured_at": T0 + dt.timedelta(days=d), "mag": m} for f, d, m in ((10, 0, 15.0), (11, 1, None), (12, 0, 16.0), (12, 1, 17.0))])
    got = {(r.objid, r.pid): r for r in merged_observations(found, phot, bodies).collect()}
    assert {k: (r.foundid, r.merged, r.nightid, r.mag) for k, r in got.items()} == {(2, 1): (10, [10, 11], 10, None), (2, 2): (12, [12], 12, 17.0), (99, 1): (13, [13], 13, None)}
    assert got[2, 1].measured_at == T0 + dt.timedelta(days=1) and got[99, 1].measured_at is None


def test_a_second_merge_finds_nothing(spark, data_dir, scratch):
    t, store = Tables(spark, f"{data_dir}/odd"), Store(spark, scratch)
    assert merged_tables(store) is None
    rows = target_merge_run(t, store).cache()
    new = merged_tables(store)
    every = sorted(f for r in rows.collect() for f in r.merged)
    assert every == sorted(r.foundid for r in t.detections.select("foundid").distinct().collect())
    catalogue = new.read_published("targets", schemas.TARGETS)
    assert same_bodies(catalogue).where("objid <> body").isEmpty()
    ephemerides = new.read_published("ephemerides", schemas.EPHEMERIDES)
    assert ephemerides.count() == ephemerides.select("objid", "jd").distinct().count() == t.ephemerides.join(same_bodies(t.targets), "objid", "left").selectExpr("coalesce(body, objid)", "jd").distinct().count()
    ids = new.read_published("merged_ids", spark.createDataFrame([], "kind string, old_id long, kept_id long").schema)
    assert ids.where("kind = 'found'").count() == len(every) and ids.count() == ids.select("kind", "old_id").distinct().count()
