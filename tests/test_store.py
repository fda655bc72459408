"""Stored tables: night rewrites, merges and versioned publishing."""

import pytest
from pyspark.sql import functions as F
from cometlens.sources.schemas import EPHEMERIDES
from cometlens.sources.store import Store, published_paths

SCHEMA = "nightid bigint, objid bigint, v double"


def rows(df):
    return sorted(tuple(r) for r in df.select("nightid", "objid", "v").collect())


def test_replace_nights_keeps_other_nights_and_empties_listed_ones(spark, scratch):
    store = Store(spark, scratch)
    schema = spark.createDataFrame([], SCHEMA).schema
    store.replace_nights("t", spark.createDataFrame([(1, 1, 1.0), (2, 1, 2.0), (3, 2, 3.0)], SCHEMA))
    store.replace_nights("t", spark.createDataFrame([(2, 5, 9.0)], SCHEMA))
    assert rows(store.read("t", schema)) == [(1, 1, 1.0), (2, 5, 9.0), (3, 2, 3.0)]
    nights = spark.createDataFrame([(3,)], "nightid bigint")
    store.replace_nights("t", spark.createDataFrame([], SCHEMA), nights)
    assert rows(store.read("t", schema)) == [(1, 1, 1.0), (2, 5, 9.0)]


def test_merge_replaces_one_key_and_empties_its_only_night(spark, scratch):
    store = Store(spark, scratch)
    schema = spark.createDataFrame([], SCHEMA).schema
    store.replace_nights("t", spark.createDataFrame([(1, 1, 1.0), (1, 2, 2.0), (2, 1, 3.0), (4, 2, 4.0)], SCHEMA))
    drop = spark.createDataFrame([(1,)], "objid bigint")
    store.merge_nights("t", schema, spark.createDataFrame([(3, 1, 7.0)], SCHEMA), drop, ["objid"])
    assert rows(store.read("t", schema)) == [(1, 2, 2.0), (3, 1, 7.0), (4, 2, 4.0)]
    # the same merge again changes nothing
    store.merge_nights("t", schema, spark.createDataFrame([(3, 1, 7.0)], SCHEMA), drop, ["objid"])
    assert rows(store.read("t", schema)) == [(1, 2, 2.0), (3, 1, 7.0), (4, 2, 4.0)]


def test_failed_publish_leaves_previous_version_readable(spark, scratch):
    store = Store(spark, scratch)
    schema = spark.createDataFrame([], SCHEMA).schema
    assert store.read_published("s", schema).count() == 0
    store.publish("s", spark.createDataFrame([(1, 1, 1.0)], SCHEMA))
    bad = spark.createDataFrame([(2, 2, 2.0)], SCHEMA).withColumn("v", F.raise_error(F.lit("stage failed")).cast("double"))
    with pytest.raises(Exception):
        store.publish("s", bad)
    assert rows(store.read_published("s", schema)) == [(1, 1, 1.0)]
    store.publish("s", spark.createDataFrame([(3, 3, 3.0)], SCHEMA))
    assert rows(store.read_published("s", schema)) == [(3, 3, 3.0)]


def test_partitioned_version_has_one_file_per_small_partition(spark, scratch):
    store = Store(spark, scratch)
    df = spark.range(0, 400, 1, 8).select((F.col("id") % 5).alias("nightid"), F.col("id").alias("objid"), F.lit(1.0).alias("v"))
    store.publish("t", df, partition_by="nightid")
    back = store.read_published("t", df.schema)
    assert rows(back) == rows(df)
    assert len(back.inputFiles()) == 5


def test_parts_are_replaced_alone(spark, scratch):
    store = Store(spark, scratch)
    schema = spark.createDataFrame([], SCHEMA).schema
    store.publish_parts("p", spark.createDataFrame([(1, 1, 1.0), (2, 2, 2.0), (3, 3, 3.0)], SCHEMA), F.col("objid"), [1, 2, 3])
    before = published_paths(spark, store.table_path("p"))
    store.publish_parts("p", spark.createDataFrame([(9, 1, 9.0)], SCHEMA), F.col("objid"), [1, 2])
    assert rows(store.read_published("p", schema)) == [(3, 3, 3.0), (9, 1, 9.0)]
    assert rows(store.read_published("p", schema, [1, 2])) == [(9, 1, 9.0)]
    assert published_paths(spark, store.table_path("p"))[3] == before[3]
    bad = spark.createDataFrame([(2, 3, 2.0)], SCHEMA).withColumn("v", F.raise_error(F.lit("stage failed")).cast("double"))
    with pytest.raises(Exception):
        store.publish_parts("p", bad, F.col("objid"), [3])
    assert rows(store.read_published("p", schema, [3])) == [(3, 3, 3.0)]
