"""Exposures that move night, flat baselines, purges and Sun angles, on rows built for the test."""

import datetime as dt

from cometlens import jobs
from cometlens.operators.search import search_targets
from cometlens.operators.selection import night_detections
from cometlens.sources import schemas
from cometlens.sources.store import Store
from cometlens.sources.tables import current_pointings_of

DAY = 2458060.5  # 0h UT on 2017-11-03
T0 = dt.datetime(2017, 11, 4)


def exposure(pid, night, hours, ra=10.0):
    return (pid, night, DAY + night - 1 + 0.25, ra, 0.0, 3.0, "g", 1, 2.0, 20.0, T0 + dt.timedelta(hours=hours))


def rows(spark, data, schema):
    return spark.createDataFrame(data, schema)


def deliveries(spark):
    columns = "pid long, nightid long, obsjd double, ra double, dec double, radius double, band string, field int, seeing double, maglimit double, ingested_at timestamp_ntz"
    moved = [exposure(1, 1, 0), exposure(1, 2, 5)]
    spoilt = [exposure(2, 1, 0), exposure(2, 1, 5, ra=400.0)]
    return rows(spark, moved + spoilt + [exposure(3, 1, 0)], columns)


def nights(spark):
    return rows(spark, [(1, dt.date(2017, 11, 3), 3), (2, dt.date(2017, 11, 4), 1)], "nightid long, date date, exposures long")


def test_latest_delivery_is_chosen_before_the_night(spark):
    first, second = nights(spark).filter("nightid = 1"), nights(spark).filter("nightid = 2")
    assert {(r.pid, r.ra) for r in current_pointings_of(deliveries(spark), first).collect()} == {(2, 400.0), (3, 10.0)}
    assert {r.pid for r in current_pointings_of(deliveries(spark), second).collect()} == {1}


def found(spark, mags, mag_err):
    detections = [(i, 7, i, i + 1, DAY + i, 10.0, 0.0, 15.0, 1.0, 1.0, 0.0, "g", T0) for i in range(len(mags))]
    measured = [(i, T0, 5.0, 100.0, m, mag_err, None, 0) for i, m in enumerate(mags)]
    log = [(i + 1, dt.date(2017, 11, 3) + dt.timedelta(days=i), 1) for i in range(len(mags))]
    return rows(spark, measured, schemas.PHOTOMETRY), rows(spark, detections, schemas.DETECTIONS), rows(spark, log, schemas.NIGHTS)


def test_sun_angle_turns_the_short_way(spark):
    ephemeris = [(7, DAY + i, 10.0, 0.0, 1.0, 1.0, 15.0, 1.0, 1.0, angle, T0) for i, angle in enumerate((350.0, 10.0))]
    one = rows(spark, [(3, 1, DAY + 0.5, 10.0, 0.0, 3.0, "g", 1, 2.0, 20.0, T0)], deliveries(spark).schema)
    target = rows(spark, [(7, "7P", T0)], schemas.TARGETS)
    (row,) = search_targets(one, rows(spark, ephemeris, schemas.EPHEMERIDES), target, extra=("sun_angle",)).collect()
    assert min(row.sun_angle, 360 - row.sun_angle) < 1e-9


def test_purge_empties_nights_and_repeats_safely(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    everything = jobs.purge_targets(spark, root, store_folder=scratch)
    night = everything.groupBy("nightid").count().orderBy("count", "nightid").first().nightid
    gone = [r.objid for r in everything.filter(everything.nightid == night).select("objid").distinct().collect()]
    want = {r.foundid for r in everything.collect() if r.objid not in gone}
    for _ in range(2):
        assert {r.foundid for r in jobs.purge_targets(spark, root, objids=gone, store_folder=scratch).collect()} == want
    stored = Store(spark, scratch).read_published("ephemerides", schemas.EPHEMERIDES)
    assert stored.filter(stored.objid.isin(gone)).isEmpty()


def test_one_night_is_filtered_before_copies_are_removed(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    plan = night_detections(read("detections"), read("nights"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join LeftSemi")


def test_messages_and_quarantine_are_written(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    messages = jobs.report_payloads(spark, root, folder=f"{scratch}/messages")
    assert {r.value for r in spark.read.text(f"{scratch}/messages").collect()} == {r.payload for r in messages.collect()}
    failing = jobs.validate_detections(spark, root, store_folder=scratch)
    stored = Store(spark, scratch).read_published("quarantine_detections", failing.schema)
    assert sorted(map(tuple, failing.collect())) == sorted(map(tuple, stored.collect()))
