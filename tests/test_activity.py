"""Outburst episodes, dust production and stack photometry on rows with known answers."""

import datetime as dt

import pytest

from cometlens.operators import activity, images
from cometlens.operators.selection import night_by_date
from cometlens.plans.runs import STACK
from cometlens.sources import schemas
from tests.frames import frame

START = dt.date(2019, 1, 1)
T0 = dt.datetime(2020, 1, 1)


def measured(spark, points):
    """Measurements of target 7 from (day, filter, magnitude, outburst statistic)."""
    found = [{"foundid": i, "objid": 7, "pid": i, "nightid": day, "obsjd": 2458484.75 + day, "band": band, "found_at": T0} for i, (day, band, _, _) in enumerate(points)]
    phot = [{"foundid": i, "measured_at": T0, "radius": 5.0, "mag": mag, "mag_err": 0.0, "ostat": ostat, "flag": 0} for i, (_, _, mag, ostat) in enumerate(points)]
    return frame(spark, schemas.PHOTOMETRY, phot), frame(spark, schemas.DETECTIONS, found)


def calendar(spark, days=60):
    return frame(spark, schemas.NIGHTS, [{"nightid": d, "date": START + dt.timedelta(days=d), "exposures": 1} for d in range(days)])


def test_episodes_end_after_the_gap(spark):
    phot, found = measured(spark, [(1, "r", 15.0, 4.0), (1, "g", 15.0, 3.5), (8, "r", 15.0, 6.0), (22, "r", 15.0, 6.0), (30, "r", 15.0, 2.9), (37, "r", 15.0, 3.0), (99, "r", 15.0, 9.0)])
    rows = activity.outburst_episodes(phot, found, calendar(spark), frame(spark, schemas.TARGETS, []), gap=14).orderBy("start_date").collect()
    day = lambda d: START + dt.timedelta(days=d)
    assert [tuple(r)[1:] for r in rows] == [(None, day(1), day(22), 3, 6.0, day(8)), (None, day(37), day(37), 1, 3.0, day(37))]


def test_dust_activity_at_unit_distance(spark):
    phot, found = measured(spark, [(0, "r", 18.0, None), (1, "r", 17.0, None), (1, "z", 17.0, None)])
    track = [{"objid": 7, "jd": 2458484.5 + d, "ra": 10.0, "dec": 0.0, "delta": 1.0, "rh": 1.0, "vmag": 18.0, "computed_at": T0} for d in range(4)]
    comet = frame(spark, schemas.TARGETS, [{"objid": 7, "desg": "29P"}])
    rows = {r.nightid: r for r in activity.dust_activity(phot, found, frame(spark, schemas.EPHEMERIDES, track), comet).collect()}
    assert rows[0].afrho == pytest.approx(2.60, abs=0.005) and rows[0].n == 1
    assert rows[1].afrho == pytest.approx(rows[0].afrho * 10**0.4)


def stack(spark, background, zp=25.0, side=33):
    pixels = [background] * side**2
    pixels[side * side // 2] += 100.0
    return spark.createDataFrame([(7, 1, "r", 2, side, side, pixels)], STACK).selectExpr("*", f"CAST({zp} AS DOUBLE) AS zp")


def test_stack_photometry_ignores_the_background(spark):
    for background in (10.0, 110.0):
        r = images.stack_photometry(stack(spark, background)).first()
        assert (r.bg, r.n_ap, r.n_images, r.zp) == (background, 81, 2, 25.0)
        assert r.flux == pytest.approx(100.0) and r.mag == pytest.approx(20.0)
    empty = stack(spark, 10.0).withColumn("pixels", images.F.transform("pixels", lambda v: images.F.lit(None).cast("double")))
    r = images.stack_photometry(empty).first()
    assert (r.n_ap, r.bg, r.flux, r.mag) == (0, None, None, None)


def test_a_body_has_its_own_latest_tile(spark):
    common = {"pid": 1, "ra": 10.0, "dec": 0.0, "deg_per_px": 1 / 3600, "zp": 25.0, "band": "r", "width": 3, "height": 3}
    tile = lambda value, **more: common | {"pixels": [value] * 9, "downloaded_at": T0} | more
    shared = frame(spark, schemas.IMAGES, [tile(1.0)])
    later = T0 + dt.timedelta(days=1)
    own = frame(spark, schemas.NIGHT_TILES, [tile(2.0, tileid=9, objid=7), tile(3.0, tileid=4, objid=7, downloaded_at=later), tile(4.0, tileid=5, objid=7, downloaded_at=later)])
    found = frame(spark, schemas.DETECTIONS, [{"foundid": o, "objid": o, "pid": 1, "nightid": 1, "ra": 10.0, "dec": 0.0, "band": "r", "sun_angle": 0.0} for o in (7, 8)])
    cut = images.extract_cutouts(shared, found, 1, own)
    assert {r.objid: r.pixels for r in cut.collect()} == {7: [4.0], 8: [1.0]}


def test_previews_stretch_between_extremes(spark):
    pixels = [None, 10.0, 20.0, 110.0]
    preview = images.stack_previews(spark.createDataFrame([(7, 1, "r", 1, 2, 2, pixels), (8, 2, "r", 1, 2, 2, pixels)], STACK), objid=7)
    assert [r.preview for r in preview.collect()] == [[0, 0, 26, 255]]
