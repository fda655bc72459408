"""Row selections used by the report: comets, nights, the uncertainty gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cometlens.functions.designations import is_comet
from cometlens.sources.tables import current_photometry, distinct_detections

DETECTION_COLUMNS = [
    "foundid", "objid", "pid", "nightid", "obsjd", "ra", "dec", "vmag",
    "ra3sig", "dec3sig", "sun_angle", "band", "found_at",
]


def as_date(value: str | dt.date) -> dt.date:
    """A calendar date from ``YYYY-MM-DD`` text or a date."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def comet_catalogue(targets: DataFrame) -> DataFrame:
    """Catalogue rows whose designation passes the comet rule."""
    return targets.filter(is_comet(F.col("desg"))).select("objid", "desg")


def night_by_date(nights: DataFrame, date: str | dt.date) -> DataFrame:
    """The night-log row of one calendar date; none for an unknown date."""
    return nights.filter(F.col("date") == F.lit(as_date(date))).select("nightid", "date", "exposures")


def latest_night(nights: DataFrame) -> DataFrame:
    """The night-log row with the greatest date, whatever its exposures."""
    return nights.orderBy(F.col("date").desc()).limit(1).select("nightid", "date", "exposures")


def chosen_night(nights: DataFrame, date: str | dt.date | None = None) -> DataFrame:
    """The night of a date, or the latest night when no date is given."""
    return latest_night(nights) if date is None else night_by_date(nights, date)


def gate(radius: float = 150.0):
    """Combined 3-sigma uncertainty strictly under ``radius`` arcsec; NULL fails."""
    return F.coalesce(
        F.col("ra3sig") * F.col("ra3sig") + F.col("dec3sig") * F.col("dec3sig") < F.lit(radius * radius),
        F.lit(False),
    )


def uncertainty_gate(detections: DataFrame, radius: float = 150.0) -> DataFrame:
    """Distinct detections whose combined uncertainty passes the gate."""
    return distinct_detections(detections.filter(gate(radius))).select(*DETECTION_COLUMNS)


def only_comets(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows whose objid is a comet.  Catalyst broadcasts the comet list when its
    measured size allows and falls back to a shuffled semi join otherwise."""
    return df.join(comet_catalogue(targets).select("objid"), "objid", "left_semi")


def in_nights(df: DataFrame, nights: DataFrame | None) -> DataFrame:
    """Rows of the given nights; all rows when ``nights`` is None."""
    if nights is None:
        return df
    return df.join(nights.select("nightid"), "nightid", "left_semi")


def comet_detections(detections: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct detections of comets, all columns."""
    return distinct_detections(only_comets(detections, targets)).select(*DETECTION_COLUMNS)


def night_detections(
    detections: DataFrame, nights: DataFrame, date: str | dt.date | None = None
) -> DataFrame:
    """Distinct detections of one night (a date, or the latest night)."""
    night = chosen_night(nights, date)
    return distinct_detections(in_nights(detections, night)).select(
        "foundid", "objid", "nightid", "obsjd", "vmag", "ra3sig", "dec3sig"
    )


def detections_with_designation(detections: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct detections with the target's designation; NULL when uncatalogued."""
    return (
        distinct_detections(detections)
        .join(targets.select("objid", "desg"), "objid", "left")
        .select("foundid", "objid", "nightid", "obsjd", "vmag", "desg")
    )


def photometry_detections(photometry: DataFrame, detections: DataFrame) -> DataFrame:
    """Every distinct measurement joined to its detection, flagged when current."""
    measured = photometry.dropDuplicates(["foundid", "measured_at"])
    latest = current_photometry(photometry).select("foundid", F.col("measured_at").alias("_latest"))
    return (
        measured.join(
            distinct_detections(detections).select("foundid", "objid", "nightid", "obsjd", "band"),
            "foundid",
        )
        .join(latest, "foundid", "left")
        .select(
            "foundid",
            "measured_at",
            (F.col("measured_at") == F.col("_latest")).alias("current"),
            "objid",
            "nightid",
            "obsjd",
            "band",
            "mag",
            "mag_err",
            "ostat",
        )
    )


# DuckDB statements computing the same results, over tables registered as views
# under their own names.  Used to check the operators.

COMET_CATALOGUE_SQL = """
SELECT objid, desg FROM targets
WHERE desg GLOB '[ACP]*' OR desg GLOB '*[0-9]P'
   OR desg IN ('2060', '4015', '7968', '60558', '118401', '300163', '323137', '457175')
"""

LATEST_NIGHT_SQL = "SELECT nightid, date, exposures FROM nights ORDER BY date DESC LIMIT 1"

UNCERTAINTY_GATE_SQL = """
SELECT DISTINCT * FROM detections WHERE ra3sig * ra3sig + dec3sig * dec3sig < 22500
"""

COMET_DETECTIONS_SQL = """
SELECT DISTINCT * FROM detections
WHERE objid IN (SELECT objid FROM (""" + COMET_CATALOGUE_SQL + """))
"""

NIGHT_DETECTIONS_SQL = """
SELECT DISTINCT foundid, objid, nightid, obsjd, vmag, ra3sig, dec3sig FROM detections
WHERE nightid = (SELECT nightid FROM nights ORDER BY date DESC LIMIT 1)
"""

DETECTIONS_WITH_DESIGNATION_SQL = """
SELECT d.foundid, d.objid, d.nightid, d.obsjd, d.vmag, t.desg
FROM (SELECT DISTINCT * FROM detections) d LEFT JOIN targets t USING (objid)
"""

PHOTOMETRY_DETECTIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM photometry),
     d AS (SELECT DISTINCT * FROM detections)
SELECT p.foundid, p.measured_at,
       p.measured_at = max(p.measured_at) OVER (PARTITION BY p.foundid) AS current,
       d.objid, d.nightid, d.obsjd, d.band, p.mag, p.mag_err, p.ostat
FROM p JOIN d USING (foundid)
"""
