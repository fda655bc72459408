"""Runs that share one store: one id, one measurement and one score per observation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cometlens import jobs
from cometlens.sources.store import Store
from cometlens.sources.tables import Tables
from tests.test_activity import START, measured


def test_a_stopped_run_goes_on_where_it_ended(spark, scratch):
    store, done = Store(spark, scratch), []

    def run(fail=False):
        stage = store.resume("run")
        stage("first", lambda: done.append("first"))
        stage("second", lambda: 1 / 0 if fail else done.append("second"))
        stage("end")

    with pytest.raises(ZeroDivisionError):
        run(fail=True)
    run()
    assert done == ["first", "second"]
    run()
    assert done == ["first", "second"] * 2


def test_published_observations_follow_from_their_rows(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    first = {(r.objid, r.pid): r for r in jobs.measure_score_publish_run(spark, root, store_folder=scratch).collect()}
    assert set(first) == {(r.objid, r.pid) for r in t.detections.select("objid", "pid").distinct().collect()}
    again = {(r.objid, r.pid): r for r in jobs.measure_score_publish_run(spark, root, store_folder=scratch).collect()}
    new = [k for k in first if first[k].status == "measured"]
    assert new and all(again[k].status == "stored" for k in new)
    days = {k: (r.date - START).days for k, r in first.items() if r.date and r.mag is not None}
    for k, r in first.items():
        assert (r.mag, r.mag_err, r.n_base) == (again[k].mag, again[k].mag_err, again[k].n_base)
        base = [p for p in days if k in days and first[p].objid == r.objid and first[p].band == r.band and 1 <= days[k] - days[p] <= 14]
        assert r.n_base == (len(base) if k in days else None)
