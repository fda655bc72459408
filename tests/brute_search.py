"""Brute-force search: every current pointing against every ephemeris segment."""

import duckdb
import numpy as np


def _uv(ra, dec):
    r, d = np.radians(ra), np.radians(dec)
    return np.stack([np.cos(d) * np.cos(r), np.cos(d) * np.sin(r), np.sin(d)], -1)


def brute_pairs(pointings, ephemerides):
    """(objid, pid) -> separation for pandas frames of current rows."""
    P = _uv(pointings.ra.values, pointings.dec.values)
    T, R = pointings.obsjd.values, pointings.radius.values
    out = {}
    for objid, g in ephemerides.sort_values("jd").groupby("objid"):
        jd, V = g.jd.values, _uv(g.ra.values, g.dec.values)
        for i in range(len(jd)):
            last = i == len(jd) - 1
            idx = np.nonzero((T == jd[i]) if last else ((T >= jd[i]) & (T < jd[i + 1])))[0]
            if not len(idx):
                continue
            if last:
                q = np.repeat(V[i][None], len(idx), 0)
            else:
                f = (T[idx] - jd[i]) / (jd[i + 1] - jd[i])
                th = np.arctan2(np.linalg.norm(np.cross(V[i], V[i + 1])), V[i] @ V[i + 1])
                if th < 1e-12:
                    q = (1 - f)[:, None] * V[i] + f[:, None] * V[i + 1]
                else:
                    q = (np.sin((1 - f) * th) / np.sin(th))[:, None] * V[i] + (np.sin(f * th) / np.sin(th))[:, None] * V[i + 1]
                q /= np.linalg.norm(q, axis=1)[:, None]
            sep = np.degrees(2 * np.arcsin(np.minimum(np.linalg.norm(q - P[idx], axis=1) / 2, 1)))
            for k, s in zip(idx, sep):
                out[(int(objid), int(pointings.pid.values[k]))] = (float(s), float(R[k]))
    return out


def sample_current(root):
    con = duckdb.connect()
    p = con.sql(
        f"select * from read_parquet('{root}/pointings.parquet') "
        "qualify row_number() over (partition by pid order by ingested_at desc) = 1"
    ).df()
    e = con.sql(
        f"select * from read_parquet('{root}/ephemerides.parquet') "
        f"where objid in (select objid from read_parquet('{root}/targets.parquet')) "
        "qualify row_number() over (partition by objid, jd order by computed_at desc) = 1"
    ).df()
    return p, e
