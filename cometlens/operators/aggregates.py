"""Per-night report aggregates over found observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cometlens.operators.selection import gate, in_nights, only_comets
from cometlens.sources.tables import current_photometry, distinct_detections

# The report's V-magnitude bins, faint to bright: (order, label, lower, upper],
# each half-open below.
MAGNITUDE_BINS = (
    (1, "22<V<=23", 22.0, 23.0),
    (2, "20<V<=22", 20.0, 22.0),
    (3, "18<V<=20", 18.0, 20.0),
    (4, "<=18", -99.0, 18.0),
)


def gated_comets(
    detections: DataFrame, targets: DataFrame, nights: DataFrame | None = None, radius: float = 150.0
) -> DataFrame:
    """Distinct comet detections passing the uncertainty gate."""
    return distinct_detections(only_comets(in_nights(detections, nights).filter(gate(radius)), targets))


def night_target_facts(
    detections: DataFrame, targets: DataFrame, nights: DataFrame | None = None, radius: float = 150.0
) -> DataFrame:
    """Per (nightid, comet): everything the comet sections need, in one pass.

    From distinct detections: ``c`` (all rows), ``gated`` (1 when a row passes
    the uncertainty gate), ``b1``..``b4`` (1 when a gated row falls in that
    magnitude bin), and the mean and count of gated magnitudes.  The comet test
    depends only on objid, so it is applied to this small table, after the
    aggregation has combined rows map-side.
    """
    d = distinct_detections(in_nights(detections, nights))
    g = gate(radius)
    with_mag = g & F.col("vmag").isNotNull()
    flags = [
        F.max(F.when(g & (F.col("vmag") > F.lit(lo)) & (F.col("vmag") <= F.lit(hi)), 1).otherwise(0)).alias(f"b{order}")
        for order, _, lo, hi in MAGNITUDE_BINS
    ]
    facts = d.groupBy("nightid", "objid").agg(
        F.count("*").alias("c"),
        F.max(F.when(g, 1).otherwise(0)).alias("gated"),
        *flags,
        F.avg(F.when(with_mag, F.col("vmag"))).alias("meanv"),
        F.count(F.when(with_mag, 1)).alias("n"),
    )
    return only_comets(facts, targets)


def coverage_from_facts(facts: DataFrame, nights: DataFrame) -> DataFrame:
    """Distinct comets per night and magnitude bin; every night gets all bins."""
    per_night = facts.groupBy("nightid").agg(*[F.sum(f"b{o}").alias(f"b{o}") for o, _, _, _ in MAGNITUDE_BINS])
    bins = F.array(*[
        F.struct(F.lit(o).alias("bin_order"), F.lit(label).alias("bin"), F.col(f"b{o}").alias("comets"))
        for o, label, _, _ in MAGNITUDE_BINS
    ])
    counts = per_night.select("nightid", F.explode(bins).alias("b")).select("nightid", "b.bin_order", "b.comets")
    grid = nights.select("nightid", F.explode(F.array(*[
        F.struct(F.lit(o).alias("bin_order"), F.lit(label).alias("bin")) for o, label, _, _ in MAGNITUDE_BINS
    ])).alias("b")).select("nightid", "b.bin_order", "b.bin")
    return grid.join(counts, ["nightid", "bin_order"], "left").select(
        "nightid",
        F.col("bin_order").cast("int"),
        "bin",
        F.coalesce("comets", F.lit(0)).cast("bigint").alias("comets"),
    )


def total_from_facts(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("gated") == 1).groupBy("nightid").agg(F.count("*").alias("n"))


def mean_from_facts(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("n") > 0).select("nightid", "objid", "meanv", "n")


def counts_from_facts(facts: DataFrame) -> DataFrame:
    return facts.select("nightid", "objid", "c")


def magnitude_coverage(
    detections: DataFrame, targets: DataFrame, nights: DataFrame, radius: float = 150.0
) -> DataFrame:
    """Distinct gated comets per night in each magnitude bin; 0 for empty bins.

    A comet counts in every bin one of its gated detections falls in; NULL and
    out-of-range magnitudes count in none.
    """
    return coverage_from_facts(night_target_facts(detections, targets, nights, radius), nights)


def comet_total(
    detections: DataFrame, targets: DataFrame, nights: DataFrame | None = None, radius: float = 150.0
) -> DataFrame:
    """Distinct gated comets per night at any magnitude, NULL included."""
    return total_from_facts(night_target_facts(detections, targets, nights, radius))


def mean_magnitude(
    detections: DataFrame, targets: DataFrame, nights: DataFrame | None = None, radius: float = 150.0
) -> DataFrame:
    """Mean predicted V per night and gated comet, over rows with a magnitude."""
    return mean_from_facts(night_target_facts(detections, targets, nights, radius))


def detection_counts(detections: DataFrame, targets: DataFrame, nights: DataFrame | None = None) -> DataFrame:
    """Distinct detections per night and comet, with no gate or magnitude test."""
    return counts_from_facts(night_target_facts(detections, targets, nights))


def measured_detections(photometry: DataFrame, detections: DataFrame) -> DataFrame:
    """Distinct detections with their current photometry; orphans dropped."""
    return distinct_detections(detections).join(
        current_photometry(photometry).drop("radius"), "foundid"
    )


def outburst_candidates(
    photometry: DataFrame, detections: DataFrame, nights: DataFrame | None = None, threshold: float = 3.0
) -> DataFrame:
    """Per night, every target whose current outburst statistic reached the threshold."""
    phot = current_photometry(photometry).filter(F.col("ostat") >= F.lit(threshold)).select("foundid", "ostat")
    d = distinct_detections(in_nights(detections, nights)).select("foundid", "objid", "nightid")
    return d.join(phot, "foundid").groupBy("nightid", "objid").agg(F.max("ostat").alias("max_ostat"))


# DuckDB statements computing the same results (tables registered as views).

GATED_COMETS_SQL = """
SELECT DISTINCT * FROM detections
WHERE ra3sig * ra3sig + dec3sig * dec3sig < 22500
  AND objid IN (SELECT objid FROM targets
                WHERE desg GLOB '[ACP]*' OR desg GLOB '*[0-9]P'
                   OR desg IN ('2060', '4015', '7968', '60558', '118401', '300163', '323137', '457175'))
"""

MAGNITUDE_COVERAGE_SQL = """
WITH g AS (""" + GATED_COMETS_SQL + """),
bins(bin_order, bin, lo, hi) AS (VALUES (1, '22<V<=23', 22, 23), (2, '20<V<=22', 20, 22),
                                        (3, '18<V<=20', 18, 20), (4, '<=18', -99, 18))
SELECT n.nightid, b.bin_order, b.bin,
       (SELECT count(DISTINCT objid) FROM g WHERE g.nightid = n.nightid AND g.vmag > b.lo AND g.vmag <= b.hi) AS comets
FROM nights n, bins b
"""

COMET_TOTAL_SQL = """
SELECT nightid, count(DISTINCT objid) AS n FROM (""" + GATED_COMETS_SQL + """) GROUP BY nightid
"""

MEAN_MAGNITUDE_SQL = """
SELECT nightid, objid, avg(vmag) AS meanv, count(*) AS n
FROM (""" + GATED_COMETS_SQL + """) WHERE vmag IS NOT NULL GROUP BY nightid, objid
"""

DETECTION_COUNTS_SQL = """
SELECT nightid, objid, count(*) AS c FROM (SELECT DISTINCT * FROM detections)
WHERE objid IN (SELECT objid FROM targets
                WHERE desg GLOB '[ACP]*' OR desg GLOB '*[0-9]P'
                   OR desg IN ('2060', '4015', '7968', '60558', '118401', '300163', '323137', '457175'))
GROUP BY nightid, objid
"""

CURRENT_PHOTOMETRY_SQL = """
SELECT * FROM photometry
QUALIFY row_number() OVER (PARTITION BY foundid ORDER BY measured_at DESC) = 1
"""

OUTBURST_CANDIDATES_SQL = """
SELECT d.nightid, d.objid, max(p.ostat) AS max_ostat
FROM (""" + CURRENT_PHOTOMETRY_SQL + """) p JOIN (SELECT DISTINCT * FROM detections) d USING (foundid)
WHERE p.ostat IS NOT NULL AND p.ostat >= 3
GROUP BY d.nightid, d.objid
"""
