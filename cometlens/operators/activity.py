"""Comet activity over time: outburst episodes and dust production."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cometlens.operators.aggregates import outburst_candidates
from cometlens.operators.residuals import comet_points
from cometlens.operators.selection import comet_catalogue

AU_CM = 1.495978707e13
ARCSEC_PER_PIXEL = 1.0116

# Apparent magnitude of the Sun in each filter.
SUN_MAG = {"g": -26.54, "r": -26.93, "i": -27.05}


def outburst_episodes(
    photometry: DataFrame, detections: DataFrame, nights: DataFrame, targets: DataFrame, gap: int = 14, threshold: float = 3.0
) -> DataFrame:
    """Join each target's outburst nights into episodes that lie more than ``gap`` days apart.

    The window runs over one row per target and night, so its length is bounded
    by the calendar, not by how often a target was measured.
    """
    c = outburst_candidates(photometry, detections, threshold=threshold).join(nights.select("nightid", "date"), "nightid")
    in_order = Window.partitionBy("objid").orderBy("date")
    opens = F.coalesce(F.date_diff("date", F.lag("date").over(in_order)) > gap, F.lit(True))
    c = c.withColumn("opens", opens.cast("int")).withColumn("episode", F.sum("opens").over(in_order))
    episodes = c.groupBy("objid", "episode").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count_distinct("date").alias("n_nights"),
        F.max("max_ostat").alias("peak_ostat"),
        F.max_by("date", F.struct("max_ostat", -F.unix_date("date"))).alias("peak_date"),
    )
    return episodes.join(targets.select("objid", "desg"), "objid", "left").select(
        "objid", "desg", "start_date", "end_date", "n_nights", "peak_ostat", "peak_date"
    )


def dust_activity(photometry: DataFrame, detections: DataFrame, ephemerides: DataFrame, targets: DataFrame) -> DataFrame:
    """Per comet, night and filter: the mean Af-rho in cm, a measure of dust that does not depend on distance.

    The phase angle is not corrected for.
    """
    sun = F.create_map(*(F.lit(v) for pair in SUN_MAG.items() for v in pair))
    p = comet_points(photometry, detections, ephemerides, targets)
    p = p.filter(F.col("band").isin(*SUN_MAG) & (F.col("radius") > 0))
    theta = F.radians(F.col("radius") * ARCSEC_PER_PIXEL / 3600.0)
    light = F.pow(F.lit(10.0), 0.4 * (F.element_at(sun, F.col("band")) - F.col("mag")))
    afrho = 4.0 * F.col("rh_pred") * F.col("rh_pred") * F.col("delta_pred") * AU_CM / theta * light
    return p.groupBy("objid", "nightid", "band").agg(
        F.count("*").alias("n"), F.avg("rh_pred").alias("rh"), F.avg("delta_pred").alias("delta"), F.avg(afrho).alias("afrho")
    )


def coma_profiles(profiles: DataFrame, targets: DataFrame) -> DataFrame:
    """Each comet's radial profile beside the median one of point-like targets of its night and filter.

    A positive ``excess`` in the outer rings shows a coma.  The window holds one row
    per target seen in a night.
    """
    comets = comet_catalogue(targets).select("objid", F.lit(True).alias("comet"))
    p = profiles.join(comets, "objid", "left")
    point = F.when(F.col("comet").isNull(), F.col("share"))
    alike = Window.partitionBy("nightid", "band", "ring")
    p = p.withColumn("n_ref", F.count(point).over(alike)).withColumn("ref_share", F.median(point).over(alike))
    return p.where("comet").drop("comet").withColumn("excess", F.col("share") - F.col("ref_share"))
