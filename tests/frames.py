"""Small typed frames built inside tests."""

from __future__ import annotations

import datetime as dt

from cometlens.sources import schemas


def frame(spark, schema, rows):
    """A DataFrame of ``schema`` from dicts; missing fields are NULL."""
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def golden_tables(spark):
    """The report's boundary case: eight targets, three nights (ids out of date
    order), twelve detections and seven measurements."""
    desg = {1: "29P", 2: "C/2019 Y4", 3: "2060", 4: "73P-B", 5: "Ceres", 6: "2019 AB", 7: "c/2020 F3", 8: "P/2019 LD2"}
    targets = frame(spark, schemas.TARGETS, [{"objid": k, "desg": v} for k, v in desg.items()])
    nights = frame(spark, schemas.NIGHTS, [
        {"nightid": 30, "date": dt.date(2019, 11, 3), "exposures": 0},
        {"nightid": 10, "date": dt.date(2019, 11, 4), "exposures": 100},
        {"nightid": 20, "date": dt.date(2019, 11, 5), "exposures": 250},
    ])
    rows = [
        (1, 1, 10, 2458791.75, 16, 6, 8), (2, 1, 20, 2458792.75, 18, 3, 3), (3, 1, 20, 2458792.875, 18.5, 1.5, 1),
        (4, 2, 10, 2458791.75, 22, 6, 8), (5, 2, 20, 2458792.75, 22, 3, 4), (6, 3, 20, 2458792.75, None, 1, 1),
        (7, 5, 20, 2458792.75, 9, 90, 120), (8, 8, 20, 2458792.75, 23.5, 2, 2), (9, 8, 20, 2458792.75, 23.5, 1, 1),
        (10, 6, 10, 2458791.75, 19, 4, 5), (11, 6, 20, 2458792.75, 19, 1, 1), (12, 4, 20, 2458792.75, 17, None, None),
    ]
    detections = frame(spark, schemas.DETECTIONS, [
        {"foundid": f, "objid": o, "pid": f, "nightid": n, "obsjd": t,
         "vmag": None if v is None else float(v), "ra3sig": None if a is None else float(a),
         "dec3sig": None if b is None else float(b), "ra": 10.0, "dec": 10.0, "band": "r"}
        for f, o, n, t, v, a, b in rows
    ])
    photometry = frame(spark, schemas.PHOTOMETRY, [
        {"foundid": f, "ostat": o, "measured_at": dt.datetime(2019, 11, 6), "radius": 5.0, "flag": 0}
        for f, o in ((1, 9.0), (2, 3.0), (3, 2.5), (5, None), (7, 2.99), (11, 4.5), (99, 7.0))
    ])
    return targets, nights, detections, photometry
