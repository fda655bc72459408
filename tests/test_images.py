"""Image operators on analytic tiles."""

import datetime as dt
import math

from cometlens.operators import images
from cometlens.sources import schemas
from tests.frames import frame

DEG_PER_PX = 1.0 / 3600


def tile(spark, pixels, width, height, zp=25.0, pid=1):
    return frame(spark, schemas.IMAGES, [{
        "pid": pid, "path": f"/tiles/{pid}", "ra": 10.0, "dec": 0.0, "deg_per_px": DEG_PER_PX, "zp": zp, "band": "g",
        "width": width, "height": height, "pixels": pixels, "downloaded_at": dt.datetime(2020, 1, 1),
    }])


def found_at(spark, dx_px, dy_px, sun_angle=0.0, pid=1, foundid=1):
    return frame(spark, schemas.DETECTIONS, [{
        "foundid": foundid, "objid": 7, "pid": pid, "nightid": 3, "obsjd": 2458800.5,
        "ra": 10.0 + dx_px * DEG_PER_PX, "dec": dy_px * DEG_PER_PX, "sun_angle": sun_angle, "band": "g",
    }])


def test_cutout_on_corner_has_five_nulls(spark):
    w = h = 9
    img = tile(spark, [float(i) for i in range(w * h)], w, h)
    # target on pixel (0, 0): the tile centre is (4, 4)
    c = images.extract_cutouts(img, found_at(spark, -4, -4), size=3).first()
    assert sum(v is None for v in c.pixels) == 5
    assert c.pixels[4] == 0.0 and c.pixels[5] == 1.0 and c.pixels[7] == 9.0
    assert abs(c.cx - 1.0) < 1e-6 and abs(c.cy - 1.0) < 1e-6


def test_off_tile_detection_gives_no_cutout(spark):
    img = tile(spark, [0.0] * 25, 5, 5)
    assert images.extract_cutouts(img, found_at(spark, 10, 0), size=3).count() == 0


def test_rotation_moves_plus_y_to_plus_x(spark):
    s = 7
    pixels = [0.0] * (s * s)
    pixels[(3 + 2) * s + 3] = 100.0
    cut = frame(spark, _cutout_schema(), [{
        "foundid": 1, "objid": 7, "nightid": 3, "band": "g", "sun_angle": 90.0, "zp": 25.0,
        "cx": 3.0, "cy": 3.0, "width": s, "height": s, "pixels": pixels,
    }])
    out = images.reproject_cutouts(cut).first().pixels
    assert out[3 * s + 3 + 2] == 100.0
    assert sum(v for v in out if v is not None) == 100.0


def _cutout_schema():
    from cometlens.plans.runs import CUTOUT

    return CUTOUT


def test_median_stack(spark):
    from cometlens.plans.runs import PROJECTED

    rows = [{"foundid": i, "objid": 7, "nightid": 3, "band": "g", "zp": 25.0, "width": 2, "height": 2,
             "pixels": [v, v, v, None if i == 2 else v]} for i, v in enumerate((1.0, 2.0, 100.0))]
    st = images.nightly_stacks(frame(spark, PROJECTED, rows)).first()
    assert st.n_images == 3 and st.pixels[:3] == [2.0, 2.0, 2.0]
    assert st.pixels[3] == 1.5


def test_sigma_clipped_stack(spark):
    from cometlens.plans.runs import PROJECTED

    values = [10.0] * 9 + [1000.0]
    rows = [{"foundid": i, "objid": 7, "nightid": 3, "band": "g", "zp": 25.0, "width": 1, "height": 1,
             "pixels": [v]} for i, v in enumerate(values)]
    st = images.sigma_clipped_stacks(frame(spark, PROJECTED, rows), k=2.0).first()
    assert st.pixels == [10.0] and st.kept_min == 9


def test_clipper_matches_definition():
    clip = images.stack_clipper(3.0, 10)
    kept, pixels = clip([[1.0, None], [2.0, None], [3.0, None]], 2)
    assert pixels == [2.0, None] and kept == 0


def test_aperture_photometry(spark):
    w = h = 41
    pixels = [10.0] * (w * h)
    pixels[20 * w + 20] += 100.0
    row = images.aperture_photometry(tile(spark, pixels, w, h), found_at(spark, 0, 0)).first()
    assert abs(row.flux - 100.0) < 1e-9 and abs(row.mag - 20.0) < 1e-9
    assert row.bg == 10.0 and row.n_ap == 81 and row.mag_err == 0.0
    assert row.n_ann == sum(1 for y in range(h) for x in range(w) if 10 < math.hypot(x - 20, y - 20) <= 15)


def test_image_quality(spark):
    img = tile(spark, [1.0, None, 65535.0, 4.0, 5.0, None], 3, 2, zp=None)
    q = images.image_quality(img).first()
    assert (q.n_values, q.shape_ok, q.masked, q.saturated, q.median, q.zp_missing) == (6, True, 2, 1, 4.5, True)


def test_subpixel_position_is_kept(spark):
    img = tile(spark, [1.0] * (15 * 15), 15, 15)
    c = images.extract_cutouts(img, found_at(spark, 0.3, -0.2), size=5).first()
    assert abs(c.cx - 2.3) < 1e-6 and abs(c.cy - 1.8) < 1e-6
