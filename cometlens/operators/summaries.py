"""Per-target and per-night summaries behind the browser and the archive views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cometlens.functions.designations import is_comet
from cometlens.operators.aggregates import gated_comets, measured_detections
from cometlens.sources.tables import distinct_detections


def target_summary(detections: DataFrame, targets: DataFrame) -> DataFrame:
    """One line per observed target over its whole history."""
    agg = distinct_detections(detections).groupBy("objid").agg(
        F.count("*").alias("n_detections"),
        F.count_distinct("nightid").alias("n_nights"),
        F.min("obsjd").alias("first_obsjd"),
        F.max("obsjd").alias("last_obsjd"),
        F.array_sort(F.collect_set("band")).alias("bands"),
        F.min("vmag").alias("brightest_vmag"),
    )
    return agg.join(targets.select("objid", "desg"), "objid", "left").select(
        "objid", "desg", is_comet(F.col("desg")).alias("is_comet"),
        "n_detections", "n_nights", "first_obsjd", "last_obsjd", "bands", "brightest_vmag",
    )


def night_activity(
    nights: DataFrame, pointings: DataFrame, detections: DataFrame, targets: DataFrame, photometry: DataFrame
) -> DataFrame:
    """Per night: landed exposures, found rows, targets, comets and measured rows."""
    landed = pointings.groupBy("nightid").agg(F.count_distinct("pid").alias("pointings"))
    measured_ids = photometry.select("foundid").distinct().withColumn("_measured", F.lit(1))
    d = (
        distinct_detections(detections)
        .select("foundid", "objid", "nightid")
        .join(targets.select("objid", is_comet(F.col("desg")).alias("_comet")), "objid", "left")
        .join(measured_ids, "foundid", "left")
    )
    found = d.groupBy("nightid").agg(
        F.count("*").alias("detections"),
        F.count_distinct("objid").alias("targets"),
        F.count_distinct(F.when(F.col("_comet"), F.col("objid"))).alias("comets"),
        F.count("_measured").alias("measured"),
    )
    n = nights.join(landed, "nightid", "left").join(found, "nightid", "left")
    zero = F.lit(0)
    return n.select(
        "nightid", "date",
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("pointings", "detections", "targets", "comets", "measured")],
    )


def first_detections(detections: DataFrame, nights: DataFrame) -> DataFrame:
    """Each target's first found observation by (obsjd, foundid)."""
    first = distinct_detections(detections).groupBy("objid").agg(
        F.min(F.struct("obsjd", "foundid", "nightid", "vmag")).alias("f")
    )
    return first.select("objid", "f.foundid", "f.nightid", "f.obsjd", "f.vmag").join(
        nights.select("nightid", "date"), "nightid", "left"
    ).select("objid", "foundid", "nightid", "date", "obsjd", "vmag")


def detection_cadence(detections: DataFrame, nights: DataFrame) -> DataFrame:
    """Observed nights per target and the longest gap between them, in days.

    The window runs over one row per observed day of a target, bounded by the
    survey's length.
    """
    days = (
        distinct_detections(detections).select("objid", "nightid").distinct()
        .join(nights.select("nightid", "date"), "nightid")
        .select("objid", "date").distinct()
    )
    w = Window.partitionBy("objid").orderBy("date")
    gaps = days.withColumn("gap", F.datediff("date", F.lag("date").over(w)))
    return gaps.groupBy("objid").agg(
        F.count("*").alias("n_nights"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.datediff(F.max("date"), F.min("date")).alias("span_days"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_days"),
    )


def band_colors(photometry: DataFrame, detections: DataFrame) -> DataFrame:
    """g minus r per target and night from clean photometry in both filters."""
    m = measured_detections(photometry, detections).filter(F.col("mag").isNotNull() & (F.col("flag") == 0))
    g, r = F.col("band") == "g", F.col("band") == "r"
    agg = m.groupBy("objid", "nightid").agg(
        F.count(F.when(g, 1)).alias("n_g"),
        F.count(F.when(r, 1)).alias("n_r"),
        F.avg(F.when(g, F.col("mag"))).alias("mean_g"),
        F.avg(F.when(r, F.col("mag"))).alias("mean_r"),
    )
    return agg.filter((F.col("n_g") > 0) & (F.col("n_r") > 0)).withColumn("g_r", F.col("mean_g") - F.col("mean_r"))


def nightly_light_curve(photometry: DataFrame, detections: DataFrame) -> DataFrame:
    """Per target, night and filter: summary of measured magnitudes."""
    m = measured_detections(photometry, detections).filter(F.col("mag").isNotNull())
    return m.groupBy("objid", "nightid", "band").agg(
        F.count("*").alias("n"),
        F.avg("mag").alias("mean_mag"),
        F.min("mag").alias("min_mag"),
        F.max("mag").alias("max_mag"),
        F.min("obsjd").alias("first_obsjd"),
        F.avg("mag_err").alias("mean_err"),
    )


def brightness_residuals(photometry: DataFrame, detections: DataFrame) -> DataFrame:
    """Mean measured minus predicted magnitude per target and night."""
    m = measured_detections(photometry, detections).filter(F.col("mag").isNotNull() & F.col("vmag").isNotNull())
    return m.groupBy("objid", "nightid").agg(
        F.count("*").alias("n"), F.avg(F.col("mag") - F.col("vmag")).alias("mean_dmag")
    )


def approx_comet_total(detections: DataFrame, targets: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct gated comets per night and for the whole archive.

    Per-night HyperLogLog sketches are built map-side and merged; the archive
    row is the union of the night sketches, so detections are read once.  In
    the sketch's exact modes (a few hundred values at ``lg_k`` 12) the count
    is exact.
    """
    per_night = gated_comets(detections, targets).groupBy("nightid").agg(
        F.hll_sketch_agg("objid", lg_k).alias("sketch")
    )
    total = per_night.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit(None).cast("bigint").alias("nightid"), "sketch"
    )
    return per_night.unionByName(total).select("nightid", F.hll_sketch_estimate("sketch").alias("n"))


def vmag_quantiles(detections: DataFrame, targets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of predicted V per night."""
    g = gated_comets(detections, targets).filter(F.col("vmag").isNotNull())
    q = g.groupBy("nightid").agg(
        F.count("*").alias("n"), F.percentile_approx("vmag", [0.1, 0.5, 0.9], accuracy).alias("q")
    )
    return q.select("nightid", "n", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90"))


# DuckDB statements computing the same results (tables registered as views).

_COMET_IDS = """(SELECT objid FROM targets WHERE desg GLOB '[ACP]*' OR desg GLOB '*[0-9]P'
   OR desg IN ('2060', '4015', '7968', '60558', '118401', '300163', '323137', '457175'))"""

_MEASURED = """(SELECT d.*, p.measured_at, p.flux, p.mag, p.mag_err, p.ostat, p.flag
  FROM (SELECT DISTINCT * FROM detections) d
  JOIN (SELECT * FROM photometry QUALIFY row_number() OVER (PARTITION BY foundid ORDER BY measured_at DESC) = 1) p
  USING (foundid))"""

TARGET_SUMMARY_SQL = """
SELECT d.objid, t.desg, coalesce(d.objid IN """ + _COMET_IDS + """, false) AND t.desg IS NOT NULL AS is_comet,
       count(*) AS n_detections, count(DISTINCT nightid) AS n_nights, min(obsjd) AS first_obsjd, max(obsjd) AS last_obsjd,
       list_sort(list(DISTINCT band)) AS bands, min(vmag) AS brightest_vmag
FROM (SELECT DISTINCT * FROM detections) d LEFT JOIN targets t USING (objid)
GROUP BY d.objid, t.desg
"""

NIGHT_ACTIVITY_SQL = """
SELECT n.nightid, n.date,
  (SELECT count(DISTINCT pid) FROM pointings p WHERE p.nightid = n.nightid) AS pointings,
  (SELECT count(DISTINCT foundid) FROM detections d WHERE d.nightid = n.nightid) AS detections,
  (SELECT count(DISTINCT objid) FROM detections d WHERE d.nightid = n.nightid) AS targets,
  (SELECT count(DISTINCT objid) FROM detections d WHERE d.nightid = n.nightid AND objid IN """ + _COMET_IDS + """) AS comets,
  (SELECT count(DISTINCT foundid) FROM detections d WHERE d.nightid = n.nightid
     AND foundid IN (SELECT foundid FROM photometry)) AS measured
FROM nights n
"""

FIRST_DETECTIONS_SQL = """
SELECT d.objid, d.foundid, d.nightid, n.date, d.obsjd, d.vmag
FROM (SELECT DISTINCT * FROM detections
      QUALIFY row_number() OVER (PARTITION BY objid ORDER BY obsjd, foundid) = 1) d
LEFT JOIN nights n USING (nightid)
"""

DETECTION_CADENCE_SQL = """
WITH days AS (SELECT DISTINCT d.objid, n.date FROM detections d JOIN nights n USING (nightid)),
gaps AS (SELECT objid, date, date - lag(date) OVER (PARTITION BY objid ORDER BY date) AS gap FROM days)
SELECT objid, count(*) AS n_nights, min(date) AS first_date, max(date) AS last_date,
       max(date) - min(date) AS span_days, coalesce(max(gap), 0) AS longest_gap_days
FROM gaps GROUP BY objid
"""

BAND_COLORS_SQL = """
SELECT objid, nightid, n_g, n_r, mean_g, mean_r, mean_g - mean_r AS g_r FROM (
  SELECT objid, nightid, count(*) FILTER (band = 'g') AS n_g, count(*) FILTER (band = 'r') AS n_r,
         avg(mag) FILTER (band = 'g') AS mean_g, avg(mag) FILTER (band = 'r') AS mean_r
  FROM """ + _MEASURED + """ WHERE mag IS NOT NULL AND flag = 0 GROUP BY objid, nightid)
WHERE n_g > 0 AND n_r > 0
"""

NIGHTLY_LIGHT_CURVE_SQL = """
SELECT objid, nightid, band, count(*) AS n, avg(mag) AS mean_mag, min(mag) AS min_mag, max(mag) AS max_mag,
       min(obsjd) AS first_obsjd, avg(mag_err) AS mean_err
FROM """ + _MEASURED + """ WHERE mag IS NOT NULL GROUP BY objid, nightid, band
"""

BRIGHTNESS_RESIDUALS_SQL = """
SELECT objid, nightid, count(*) AS n, avg(mag - vmag) AS mean_dmag
FROM """ + _MEASURED + """ WHERE mag IS NOT NULL AND vmag IS NOT NULL GROUP BY objid, nightid
"""
