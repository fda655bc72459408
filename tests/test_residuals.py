"""Search subsets, undetected predictions, residuals and magnitude-law fits."""

import math

import duckdb
import numpy as np
import pytest

from cometlens import jobs
from tests.brute_search import sample_current


def keyset(df, cols=("objid", "pid")):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_single_target_and_date_are_subsets_of_the_full_search(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    full = jobs.search_targets(spark, root).cache()
    assert keyset(jobs.search_single_target(spark, root, objid=1)) == keyset(full.filter("objid = 1"))
    busiest = full.groupBy("nightid").count().orderBy("count", ascending=False).first().nightid
    date = spark.read.parquet(f"{root}/nights.parquet").filter(f"nightid = {busiest}").first().date.isoformat()
    assert keyset(jobs.search_date(spark, root, date=date)) == keyset(full.filter(f"nightid = {busiest}"))
    assert jobs.search_date(spark, root, date="1999-01-01").count() == 0
    assert jobs.search_single_target(spark, root, objid=987654321).count() == 0


def test_undetected_is_search_minus_detections(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = keyset(jobs.search_targets(spark, root))
    seen = keyset(spark.read.parquet(f"{root}/detections.parquet"))
    assert keyset(jobs.undetected_predictions(spark, root)) == found - seen


def _interp(e, objid, t):
    """Predicted (ra, dec, ra3sig, dec3sig, delta, rh) of a target at time t, or None."""
    g = e[e.objid == objid].sort_values("jd")
    jd = g.jd.values
    if not len(jd) or t < jd[0] or t > jd[-1]:
        return None
    i = int(np.searchsorted(jd, t, side="right") - 1)
    if i == len(jd) - 1:
        if t != jd[-1]:
            return None
        row = g.iloc[i]
        return row.ra, row.dec, row.ra3sig, row.dec3sig, row.delta, row.rh
    a, b = g.iloc[i], g.iloc[i + 1]
    f = (t - a.jd) / (b.jd - a.jd)

    def uv(ra, dec):
        r, d = math.radians(ra), math.radians(dec)
        return np.array([math.cos(d) * math.cos(r), math.cos(d) * math.sin(r), math.sin(d)])

    p0, p1 = uv(a.ra, a.dec), uv(b.ra, b.dec)
    th = math.atan2(np.linalg.norm(np.cross(p0, p1)), p0 @ p1)
    q = (1 - f) * p0 + f * p1 if th < 1e-12 else (math.sin((1 - f) * th) * p0 + math.sin(f * th) * p1) / math.sin(th)
    q /= np.linalg.norm(q)
    ra = math.degrees(math.atan2(q[1], q[0])) % 360.0
    dec = math.degrees(math.atan2(q[2], math.hypot(q[0], q[1])))

    def lin(c):
        return a[c] + f * (b[c] - a[c])

    return ra, dec, lin("ra3sig"), lin("dec3sig"), lin("delta"), lin("rh")


def test_ephemeris_residuals(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    _, e = sample_current(root)
    det = duckdb.sql(f"select distinct foundid, objid, obsjd, ra, dec from read_parquet('{root}/detections.parquet')").df()
    got = {r.foundid: r for r in jobs.ephemeris_residuals(spark, root).collect()}
    want = {}
    for d in det.itertuples():
        p = _interp(e, d.objid, d.obsjd)
        if p is not None:
            want[d.foundid] = (d, p)
    assert set(got) == set(want)
    for fid, (d, p) in want.items():
        dra = (((d.ra - p[0] + 180) % 360) - 180) * math.cos(math.radians(p[1])) * 3600
        assert abs(got[fid].dra - dra) < 1e-6 and abs(got[fid].ddec - (d.dec - p[1]) * 3600) < 1e-6
        if math.isnan(p[2]) or math.isnan(p[3]):
            assert got[fid].within_3sig is None


def test_secular_fit_matches_least_squares(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fits = {r.objid: r for r in jobs.secular_magnitude_fit(spark, root).collect()}
    assert fits
    _, e = sample_current(root)
    pts = duckdb.sql(f"""
        with p as (select * from read_parquet('{root}/photometry.parquet')
                   qualify row_number() over (partition by foundid order by measured_at desc) = 1)
        select distinct d.foundid, d.objid, d.obsjd, p.mag from read_parquet('{root}/detections.parquet') d
        join p using (foundid) where p.mag is not null and p.flag = 0""").df()
    for objid, fit in fits.items():
        xs, ys = [], []
        for r in pts[pts.objid == objid].itertuples():
            p = _interp(e, objid, r.obsjd)
            if p is not None:
                xs.append(math.log10(p[5]))
                ys.append(r.mag - 5 * math.log10(p[4]))
        k1, m1 = np.polyfit(xs, ys, 1)
        rms = math.sqrt(np.mean((np.array(ys) - (m1 + k1 * np.array(xs))) ** 2))
        assert fit.n == len(xs)
        assert fit.k1 == pytest.approx(k1, rel=1e-6, abs=1e-6) and fit.m1 == pytest.approx(m1, rel=1e-6, abs=1e-6)
        assert fit.rms == pytest.approx(rms, rel=1e-5, abs=1e-7)


def test_night_completeness_counts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pairs = jobs.search_targets(spark, root).collect()
    seen = {(r.objid, r.pid) for r in spark.read.parquet(f"{root}/detections.parquet").collect()}
    bins = [(1, 22, 23), (2, 20, 22), (3, 18, 20), (4, -99, 18)]
    want = {}
    for r in pairs:
        for o, lo, hi in bins:
            if r.vmag is not None and lo < r.vmag <= hi:
                p, f = want.get((r.nightid, o), (0, 0))
                want[(r.nightid, o)] = (p + 1, f + ((r.objid, r.pid) in seen))
    got = {(r.nightid, r.bin_order): r for r in jobs.night_completeness(spark, root).collect()}
    assert len(got) == 4 * spark.read.parquet(f"{root}/nights.parquet").count()
    for key, r in got.items():
        p, f = want.get(key, (0, 0))
        assert (r.predicted, r.found) == (p, f)
        assert (r.completeness is None) if p == 0 else abs(r.completeness - f / p) < 1e-12


def test_rate_of_motion_directions(spark):
    import datetime as dt

    from cometlens.operators.residuals import rate_of_motion
    from cometlens.sources import schemas
    from tests.frames import frame

    nights = frame(spark, schemas.NIGHTS, [{"nightid": 7, "date": dt.date(2019, 11, 5), "exposures": 1}])
    jd0 = 2458792.5
    eph = frame(spark, schemas.EPHEMERIDES, [
        {"objid": 1, "jd": jd0, "ra": 10.0, "dec": 0.0, "computed_at": dt.datetime(2019, 1, 1)},
        {"objid": 1, "jd": jd0 + 1, "ra": 11.0, "dec": 0.0, "computed_at": dt.datetime(2019, 1, 1)},
        {"objid": 2, "jd": jd0, "ra": 50.0, "dec": 20.0, "computed_at": dt.datetime(2019, 1, 1)},
        {"objid": 2, "jd": jd0 + 1, "ra": 50.0, "dec": 20.5, "computed_at": dt.datetime(2019, 1, 1)},
    ])
    targets = frame(spark, schemas.TARGETS, [{"objid": 1, "desg": "1P"}, {"objid": 2, "desg": "2P"}])
    got = {r.objid: r for r in rate_of_motion(eph, targets, nights).collect()}
    assert abs(got[1].rate_arcsec_per_hour - 150.0) < 1e-6 and abs(got[1].pa_deg - 90.0) < 1e-6
    assert abs(got[2].rate_arcsec_per_hour - 75.0) < 1e-6 and min(got[2].pa_deg, 360 - got[2].pa_deg) < 1e-6


def test_missed_pairs_are_not_shuffled_to_meet_detections(spark, data_dir):
    for job in (jobs.undetected_predictions, jobs.night_completeness):
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        assert "array_contains(found" in plan
        assert not [line for line in plan.splitlines() if "Join" in line and "objid" in line and "pid" in line.replace("objid", "")]
