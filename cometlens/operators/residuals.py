"""Comparisons of found observations with their targets' ephemerides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cometlens.functions.sky import separation_deg, wrap180
from cometlens.operators.search import ephemeris_segments, interpolate_at, search_targets
from cometlens.operators.selection import only_comets
from cometlens.sources.tables import current_ephemerides, current_photometry, current_pointings, distinct_detections


def _with_found(pointings: DataFrame, detections: DataFrame) -> DataFrame:
    """Current exposures with the targets ``found`` in each.

    A search that carries this list tells found from missed pairs by itself, so its
    pairs, many more than the detections, are not shuffled to meet them.
    """
    found = detections.groupBy("pid").agg(F.collect_set("objid").alias("found"))
    return current_pointings(pointings).join(found, "pid", "left").withColumn(
        "found", F.coalesce("found", F.array().cast("array<bigint>"))
    )


def undetected_predictions(
    pointings: DataFrame, ephemerides: DataFrame, targets: DataFrame, detections: DataFrame
) -> DataFrame:
    """Exposures that should have held a target but have no observation of it."""
    pairs = search_targets(_with_found(pointings, detections), ephemerides, targets, carry=("maglimit", "found"), current=True)
    return pairs.filter(~F.array_contains("found", F.col("objid"))).select(
        "objid", "pid", "nightid", "band", "vmag", "maglimit", "separation"
    )


def ephemeris_residuals(detections: DataFrame, ephemerides: DataFrame, targets: DataFrame) -> DataFrame:
    """Offsets of each found observation from its predicted position, arcsec."""
    seg = ephemeris_segments(current_ephemerides(ephemerides, targets))
    d = distinct_detections(detections).select("foundid", "objid", "nightid", "obsjd", "ra", "dec")
    m = interpolate_at(d, seg, columns=("ra3sig", "dec3sig"))
    dra = wrap180(F.col("ra") - F.col("ra_pred")) * F.cos(F.radians("dec_pred")) * 3600.0
    ddec = (F.col("dec") - F.col("dec_pred")) * 3600.0
    m = m.select(
        "foundid", "objid", "nightid", dra.alias("dra"), ddec.alias("ddec"),
        (separation_deg(F.col("ra"), F.col("dec"), F.col("ra_pred"), F.col("dec_pred")) * 3600.0).alias("sep"),
        "ra3sig_pred", "dec3sig_pred",
    )
    # NULL when either uncertainty is NULL (SQL's false AND NULL would be false)
    within = F.when(
        F.col("ra3sig_pred").isNotNull() & F.col("dec3sig_pred").isNotNull(),
        (F.abs("dra") <= F.col("ra3sig_pred")) & (F.abs("ddec") <= F.col("dec3sig_pred")),
    )
    return m.select("foundid", "objid", "nightid", "dra", "ddec", "sep", within.alias("within_3sig"))


def targets_missing_ephemerides(targets: DataFrame, detections: DataFrame, ephemerides: DataFrame) -> DataFrame:
    """Catalogued targets with observations outside their ephemeris span."""
    span = ephemerides.groupBy("objid").agg(F.min("jd").alias("lo"), F.max("jd").alias("hi"))
    d = distinct_detections(detections).select("foundid", "objid", "obsjd").join(targets.select("objid"), "objid", "left_semi")
    d = d.join(span, "objid", "left")
    out = F.col("lo").isNull() | (F.col("obsjd") < F.col("lo")) | (F.col("obsjd") > F.col("hi"))
    agg = d.groupBy("objid").agg(
        F.count("*").alias("detections"),
        F.count(F.when(out, 1)).alias("uncovered"),
        F.min(F.when(out, F.col("obsjd"))).alias("first_uncovered"),
        F.max(F.when(out, F.col("obsjd"))).alias("last_uncovered"),
    )
    return agg.filter(F.col("uncovered") > 0).join(targets.select("objid", "desg"), "objid").select(
        "objid", "desg", "detections", "uncovered", "first_uncovered", "last_uncovered"
    )


def comet_points(photometry: DataFrame, detections: DataFrame, ephemerides: DataFrame, targets: DataFrame) -> DataFrame:
    """Clean current measurements of comets with the distances predicted for their time."""
    return measured_points(photometry, only_comets(detections, targets), ephemerides, targets)


def measured_points(photometry: DataFrame, detections: DataFrame, ephemerides: DataFrame, targets: DataFrame) -> DataFrame:
    """Clean current measurements of the detections with the distances predicted for their time."""
    clean = current_photometry(photometry).filter(F.col("mag").isNotNull() & (F.col("flag") == 0)).select("foundid", "radius", "mag")
    d = distinct_detections(detections).select("foundid", "objid", "nightid", "band", "obsjd")
    seg = ephemeris_segments(current_ephemerides(ephemerides, targets))
    return interpolate_at(d.join(clean, "foundid"), seg, columns=("delta", "rh"))


def secular_magnitude_fit(
    photometry: DataFrame, detections: DataFrame, ephemerides: DataFrame, targets: DataFrame
) -> DataFrame:
    """Per comet, least-squares fit of mag = m1 + 5 log10(delta) + k1 log10(rh).

    Uses Spark's ``regr_*`` aggregates, which combine partial moments, so a
    busy comet is reduced map-side before its rows meet.
    """
    m = comet_points(photometry, detections, ephemerides, targets).select(
        "objid",
        (F.col("mag") - 5.0 * F.log10("delta_pred")).alias("y"),
        F.log10("rh_pred").alias("x"),
    )
    fit = m.groupBy("objid").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_intercept("y", "x").alias("m1"),
        F.regr_slope("y", "x").alias("k1"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    sse = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    return fit.filter((F.col("n") >= 3) & (F.col("sxx") > 0)).select(
        "objid", "n", "m1", "k1", F.sqrt(sse / F.col("n")).alias("rms")
    )


def night_completeness(
    pointings: DataFrame, ephemerides: DataFrame, targets: DataFrame, detections: DataFrame, nights: DataFrame
) -> DataFrame:
    """Per night and magnitude bin: predicted (target, exposure) pairs, the
    share of them that were found, by predicted V.

    Predictions are the search's pairs; a pair is found when a detection of
    that target in that exposure exists.  Predictions without a magnitude or
    outside every bin are not counted.
    """
    from cometlens.operators.aggregates import MAGNITUDE_BINS

    pairs = search_targets(_with_found(pointings, detections), ephemerides, targets, carry=("found",), current=True)
    order = None
    for o, _, lo, hi in MAGNITUDE_BINS:
        cond = (F.col("vmag") > F.lit(lo)) & (F.col("vmag") <= F.lit(hi))
        order = F.when(cond, F.lit(o)) if order is None else order.when(cond, F.lit(o))
    counts = (
        pairs.withColumn("bin_order", order)
        .filter(F.col("bin_order").isNotNull())
        .groupBy("nightid", "bin_order")
        .agg(F.count("*").alias("predicted"), F.count_if(F.array_contains("found", F.col("objid"))).alias("found"))
    )
    labels = F.array(*[F.struct(F.lit(o).alias("bin_order"), F.lit(label).alias("bin")) for o, label, _, _ in MAGNITUDE_BINS])
    grid = nights.select("nightid", F.explode(labels).alias("b")).select("nightid", "b.bin_order", "b.bin")
    m = grid.join(counts, ["nightid", "bin_order"], "left")
    predicted = F.coalesce("predicted", F.lit(0)).cast("bigint")
    found_n = F.coalesce("found", F.lit(0)).cast("bigint")
    return m.select(
        "nightid", F.col("bin_order").cast("int"), "bin",
        predicted.alias("predicted"), found_n.alias("found"),
        F.try_divide(found_n.cast("double"), predicted.cast("double")).alias("completeness"),
    )


def rate_of_motion(ephemerides: DataFrame, targets: DataFrame, nights: DataFrame) -> DataFrame:
    """Per target and night: the predicted sky-plane rate (arcsec per hour) and
    position angle of motion (degrees east of north) over the ephemeris
    segment starting at that night's date, for flagging trailed detections."""
    from cometlens.functions.sky import date_to_jd

    seg = ephemeris_segments(current_ephemerides(ephemerides, targets)).filter(F.col("jd1").isNotNull())
    n = nights.select("nightid", "date", date_to_jd(F.col("date")).alias("jd0"))
    m = seg.join(n, "jd0")
    hours = (F.col("jd1") - F.col("jd0")) * 24.0
    rate = F.degrees(F.col("theta")) * 3600.0 / hours
    # position angle: direction of p1 seen from p0, measured from north through east
    east_x, east_y = -F.col("y0"), F.col("x0")
    north_x = -F.col("z0") * F.col("x0")
    north_y = -F.col("z0") * F.col("y0")
    north_z = F.col("x0") * F.col("x0") + F.col("y0") * F.col("y0")
    dx, dy, dz = F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"), F.col("z1") - F.col("z0")
    e = dx * east_x + dy * east_y
    nn = dx * north_x + dy * north_y + dz * north_z
    pa = F.pmod(F.degrees(F.atan2(e, nn)), F.lit(360.0))
    return m.select("objid", "nightid", "date", rate.alias("rate_arcsec_per_hour"), F.when(F.col("theta") > 0, pa).alias("pa_deg"))
