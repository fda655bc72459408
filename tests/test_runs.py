"""The target and nightly runs against the plain search."""

import datetime as dt

from pyspark.sql import functions as F

from cometlens import jobs


def keys(df):
    return sorted((r.objid, r.pid) for r in df.collect())


def test_daily_run_returns_search_rows_of_touched_nights(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    since = dt.datetime(2017, 10, 20)
    touched = {
        r.nightid for r in spark.read.parquet(f"{root}/pointings.parquet").filter(F.col("ingested_at") > F.lit(since)).collect()
    }
    got = jobs.daily_search_run(spark, root, since=since, store_folder=scratch)
    want = jobs.search_targets(spark, root).filter(F.col("nightid").isin(list(touched)))
    assert keys(got) == keys(want)
    ids = {(r.objid, r.pid): r.foundid for r in got.collect()}
    again = {(r.objid, r.pid): r.foundid for r in jobs.daily_search_run(spark, root, since=since, store_folder=scratch).collect()}
    assert ids == again
