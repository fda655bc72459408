"""Merging catalogue entries that name the same body.

Designations that differ only in case and spacing name one body, whose id is the
smallest of their target ids.  Its observations in one exposure are one observation,
whose id is the smallest of their found ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cometlens.functions.designations import normal_designation
from cometlens.sources.ingest import merge_ephemerides
from cometlens.sources.store import Store, cut_lineage
from cometlens.sources.tables import Tables, current_photometry, distinct_detections, latest_per_key


def same_bodies(targets: DataFrame) -> DataFrame:
    """The ``body`` that each catalogued ``objid`` belongs to; an empty designation merges nothing."""
    names = targets.select("objid", normal_designation(F.col("desg")).alias("name"))
    bodies = names.where("name <> ''").groupBy("name").agg(F.min("objid").alias("body"))
    return names.join(bodies, "name", "left").groupBy("objid").agg(F.coalesce(F.min("body"), "objid").alias("body"))


def with_body(rows: DataFrame, bodies: DataFrame) -> DataFrame:
    """Rows under their body's id; the id they had is kept as ``old_objid``."""
    rows = rows.withColumnRenamed("objid", "old_objid").join(bodies.withColumnRenamed("objid", "old_objid"), "old_objid", "left")
    return rows.withColumn("objid", F.coalesce("body", "old_objid")).drop("body")


def merged_observations(detections: DataFrame, photometry: DataFrame, bodies: DataFrame) -> DataFrame:
    """One row per body and exposure, with the latest measurement of any row merged into it.

    ``merged`` lists the found ids of one body in one exposure, so it is short.
    """
    found = with_body(distinct_detections(detections), bodies)
    measured = current_photometry(photometry).select("foundid", F.struct("measured_at", "mag", "mag_err").alias("m"))
    place = ["nightid", "obsjd", "ra", "dec", "band"]
    latest = F.when(F.col("m").isNotNull(), F.struct("m.measured_at", -F.col("foundid")))
    rows = found.join(measured, "foundid", "left").groupBy("objid", "pid").agg(
        F.min(F.struct("foundid", *place)).alias("first"),
        F.array_sort(F.collect_set("foundid")).alias("merged"),
        F.max_by("m", latest).alias("m"),
    )
    return rows.select("objid", "pid", "first.foundid", "merged", *(f"first.{c}" for c in place), "m.*")


def target_merge_run(tables: Tables, store: Store) -> DataFrame:
    """Merge the catalogue, its ephemerides and observations, and return the observations.

    The new tables go to a folder of their own: ``targets``, ``ephemerides``,
    ``observations`` and ``merged_ids``, which maps every old target id and found id to
    the kept one.  Readers are sent there (``merged_tables``) once all are complete.
    """
    bodies = cut_lineage(same_bodies(tables.targets))
    folder = store.new_folder("merges")
    new = Store(store.spark, folder)
    kept = bodies.where("objid = body").select("objid")
    new.publish("targets", tables.targets.join(kept, "objid", "left_semi"))
    ephemerides = with_body(tables.ephemerides, bodies).withColumn("newest", F.struct("computed_at", -F.col("old_objid")))
    merge_ephemerides(new, cut_lineage(latest_per_key(ephemerides, ["objid", "jd"], "newest").select(*tables.ephemerides.columns)))
    rows = merged_observations(tables.detections, tables.photometry, bodies)
    new.publish("observations", rows)
    rows = new.read_published("observations", rows.schema)
    ids = lambda df, kind, old, kept: df.select(F.lit(kind).alias("kind"), F.col(old).alias("old_id"), F.col(kept).alias("kept_id"))
    found = rows.select("foundid", F.explode("merged").alias("old"))
    uncatalogued = tables.detections.select("objid").distinct().join(bodies, "objid", "left_anti")
    targets = bodies.unionByName(uncatalogued.withColumn("body", F.col("objid")))
    new.publish("merged_ids", ids(targets, "target", "objid", "body").unionByName(ids(found, "found", "old", "foundid")))
    store.publish("merge", store.spark.createDataFrame([(folder,)], "folder string"))
    return rows


def merged_tables(store: Store) -> Store | None:
    """The tables of the latest complete merge, if there was one."""
    row = store.read_published("merge", store.spark.createDataFrame([], "folder string").schema).first()
    return None if row is None else Store(store.spark, row.folder)
