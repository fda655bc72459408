"""Image operators against the NumPy statements of their rules, on a sample."""

import duckdb
import pytest

from cometlens import jobs
from tests import numpy_images as ref


def close(a, b, tol=1e-7):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))


@pytest.fixture(scope="module")
def sample(data_dir):
    root = f"{data_dir}/odd"
    con = duckdb.connect()
    imgs = {r[0]: dict(zip(["pid", "ra", "dec", "deg_per_px", "zp", "width", "height", "pixels"], r)) for r in con.sql(
        f"select pid, ra, dec, deg_per_px, zp, width, height, pixels from read_parquet('{root}/images.parquet')").fetchall()}
    dets = [dict(zip(["foundid", "objid", "nightid", "pid", "ra", "dec", "sun_angle", "band"], r)) for r in con.sql(
        f"select distinct foundid, objid, nightid, pid, ra, dec, sun_angle, band from read_parquet('{root}/detections.parquet')"
    ).fetchall() if r[3] in imgs]
    return root, imgs, dets


def test_cutouts_and_reprojection(spark, sample):
    root, imgs, dets = sample
    cuts = {r.foundid: r for r in jobs.extract_cutouts(spark, root).collect()}
    proj = {r.foundid: r for r in jobs.reproject_cutouts(spark, root).collect()}
    want = {d["foundid"]: (d, ref.cutout(d, imgs[d["pid"]])) for d in dets}
    assert set(cuts) == {k for k, (_, c) in want.items() if c is not None}
    for fid, (d, c) in want.items():
        if c is None:
            continue
        got = cuts[fid]
        assert close(got.cx, c["cx"]) and close(got.cy, c["cy"])
        assert got.pixels == c["pixels"]
        if d["sun_angle"] is None:
            assert fid not in proj
            continue
        expected = ref.reproject(c, d["sun_angle"])
        assert all(close(a, b, 1e-6) for a, b in zip(proj[fid].pixels, expected))


def test_stacks_are_pixel_medians(spark, sample):
    root, imgs, dets = sample
    proj = jobs.reproject_cutouts(spark, root).collect()
    groups = {}
    for r in proj:
        groups.setdefault((r.objid, r.nightid, r.band), []).append(r.pixels)
    stacks = {(r.objid, r.nightid, r.band): r for r in jobs.nightly_stacks(spark, root).collect()}
    assert set(stacks) == set(groups)
    for key, arrays in groups.items():
        want = [ref.median([a[i] for a in arrays if a[i] is not None]) for i in range(len(arrays[0]))]
        assert stacks[key].n_images == len(arrays)
        assert all(close(a, b) for a, b in zip(stacks[key].pixels, want))


def test_aperture_photometry(spark, sample):
    root, imgs, dets = sample
    got = {r.foundid: r for r in jobs.aperture_photometry(spark, root).collect()}
    want = {d["foundid"]: ref.aperture(d, imgs[d["pid"]]) for d in dets}
    want = {k: v for k, v in want.items() if v is not None}
    assert set(got) == set(want)
    for fid, w in want.items():
        g = got[fid]
        assert (g.n_ap, g.n_ann) == (w["n_ap"], w["n_ann"])
        for c in ("x", "y", "bg", "flux", "mag", "mag_err"):
            assert close(getattr(g, c), w[c], 1e-6), (fid, c, getattr(g, c), w[c])


def test_image_quality(spark, sample):
    root, imgs, _ = sample
    got = {r.pid: r for r in jobs.image_quality(spark, root).collect()}
    assert set(got) == set(imgs)
    for pid, img in imgs.items():
        p = img["pixels"]
        g = got[pid]
        assert g.n_values == len(p) and g.shape_ok == (len(p) == img["width"] * img["height"])
        assert g.masked == sum(v is None for v in p) and g.saturated == sum(v is not None and v >= 65535 for v in p)
        assert close(g.median, ref.median([v for v in p if v is not None]))
        assert g.zp_missing == (img["zp"] is None)
