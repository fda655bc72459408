"""Outburst score and light-curve export."""

import datetime as dt


def test_light_curve_written_in_time_order(spark, data_dir, scratch):
    from cometlens import jobs

    root = f"{data_dir}/sf0.01"
    folder = f"{scratch}/curve"
    curve = jobs.light_curve_export(spark, root, folder=folder)
    back = spark.read.option("header", True).csv(folder).collect()
    assert len(back) == curve.count() > 0
    order = [(float(r.obsjd), int(r.foundid)) for r in back]
    assert order == sorted(order)
    assert len({r.desg for r in back}) == 1


def test_daily_report_dry_run_writes_payload(spark, data_dir, scratch):
    import json

    from cometlens import jobs

    root = f"{data_dir}/sf0.001"
    rows = jobs.daily_report(spark, root, dry_run_folder=f"{scratch}/report").collect()
    written = spark.read.text(f"{scratch}/report").collect()
    assert len(rows) == len(written) == 1
    assert json.loads(written[0].value) == json.loads(rows[0].payload)


def test_outburst_followup(spark, data_dir):
    import datetime as dt

    from cometlens import jobs

    root = f"{data_dir}/sf0.01"
    cands = {(r.nightid, r.objid): r.max_ostat for r in jobs.outburst_candidates(spark, root).collect()}
    nights = {r.nightid: r for r in spark.read.parquet(f"{root}/nights.parquet").collect()}
    by_date = {r.date: r.nightid for r in nights.values()}
    covered = {(r.objid, r.nightid) for r in jobs.search_targets(spark, root).collect()}
    want = set()
    for (night, objid), _ in cands.items():
        nxt = by_date.get(nights[night].date + dt.timedelta(days=1))
        if nxt is None or (objid, nxt) not in covered:
            want.add((night, objid, nxt))
    got = {(r.nightid, r.objid, r.next_nightid) for r in jobs.outburst_followup(spark, root).collect()}
    assert got == want and want
