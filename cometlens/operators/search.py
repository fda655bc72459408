"""Space-time search: which exposures contain each target's predicted position.

A target's current ephemeris is cut into half-open segments [jd, next jd)
between consecutive rows; the position moves along the great circle between the
two rows at constant angular speed, and nothing is extrapolated (a time exactly
equal to the last row's jd takes that row).

The join is an equi-join on (UT day, sky cell).  Sky cells are a 3-D grid over
unit vectors, so RA 0/360 and the poles need no special case.  Each pointing
gets exactly one day and one cell (those of its centre).  Footprints are graded
by radius in powers of two, and each grade has a grid of its own, so one large
footprint does not coarsen the search of the others.  Each segment is expanded
to every day it spans, every grade that occurs on that day, and every cell
within reach of its arc, padded by the grade's radius and by the arc's bulge
past its chord.  A (target, exposure) pair therefore meets exactly once.  The
expanded side is the ephemeris, the smaller input; a hot cell (a high-cadence
field) is split by AQE's skew-join handling.

Targets and exposures both grow with a survey, so the pairs of a cell grow with
their product.  Each pair is therefore judged inside the join, by the straight line
between the two ephemeris rows: the arc is never further from it than an eighth of
its squared length.  Only pairs that close to a footprint's edge need the arc itself.

The join and all that follows it is one generated method, which Java runs many times
slower once it exceeds 8000 bytes of code.  So what depends on a segment alone is
worked out before the join, and columns that always hold a value are declared so,
which saves a null check at every use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cometlens.functions.sky import unit_vector, vector_to_radec
from cometlens.operators.selection import in_nights
from cometlens.sources.tables import current_ephemerides, current_pointings, current_pointings_of

SEARCH_COLUMNS = [
    "objid", "pid", "nightid", "obsjd", "band", "ra", "dec", "separation", "vmag", "ra3sig", "dec3sig",
]

# Values interpolated linearly in time along a segment.
LINEAR = ("vmag", "ra3sig", "dec3sig", "delta", "rh", "sun_angle")


def day_of(jd: Column) -> Column:
    """UT day number of a Julian date (days start at 0h UT, jd = n + 0.5)."""
    return F.floor(jd - F.lit(0.5))


def ephemeris_segments(ephemerides: DataFrame) -> DataFrame:
    """Segments between consecutive rows of a (current) ephemeris.

    A target has one row per day over its window, so the window per objid is
    bounded by the survey's length in days, not by the data volume.  The last
    row becomes a segment with a NULL end that matches its own time only.
    """
    w = Window.partitionBy("objid").orderBy("jd")
    x, y, z = unit_vector(F.col("ra"), F.col("dec"))
    seg = ephemerides.select(
        "objid", "jd", x.alias("x0"), y.alias("y0"), z.alias("z0"), *[F.col(c).alias(f"{c}0") for c in LINEAR]
    )
    seg = seg.select(
        "*",
        F.lead("jd").over(w).alias("jd1"),
        F.lead("x0").over(w).alias("x1"),
        F.lead("y0").over(w).alias("y1"),
        F.lead("z0").over(w).alias("z1"),
        *[F.lead(f"{c}0").over(w).alias(f"{c}1") for c in LINEAR],
    ).withColumnRenamed("jd", "jd0")
    # a last row: the segment is the point itself
    for c in ("x", "y", "z"):
        seg = seg.withColumn(f"{c}1", F.coalesce(F.col(f"{c}1"), F.col(f"{c}0")))
    dot = F.col("x0") * F.col("x1") + F.col("y0") * F.col("y1") + F.col("z0") * F.col("z1")
    cx = F.col("y0") * F.col("z1") - F.col("z0") * F.col("y1")
    cy = F.col("z0") * F.col("x1") - F.col("x0") * F.col("z1")
    cz = F.col("x0") * F.col("y1") - F.col("y0") * F.col("x1")
    seg = seg.withColumn("theta", F.atan2(F.sqrt(cx * cx + cy * cy + cz * cz), dot))
    # direction of motion at the first row: a unit vector, or zero for a body at rest
    cos, sin = F.cos("theta"), F.sin("theta")
    return seg.select("*", *(
        F.when(sin > 0, (F.col(f"{axis}1") - cos * F.col(f"{axis}0")) / sin).otherwise(0.0).alias(f"t{axis}") for axis in "xyz"
    ))


def _covers(time: Column) -> Column:
    """The segment's time rule: jd0 <= t < jd1, or t == jd0 for a last row."""
    return F.when(F.col("jd1").isNull(), time == F.col("jd0")).otherwise(
        (time >= F.col("jd0")) & (time < F.col("jd1"))
    )


def _fraction(time: Column) -> Column:
    return F.when(F.col("jd1").isNull(), F.lit(0.0)).otherwise(
        (time - F.col("jd0")) / (F.col("jd1") - F.col("jd0"))
    )


def _position(f: Column) -> tuple[Column, Column, Column]:
    """Unit vector at fraction ``f`` along the arc."""
    cos, sin = F.cos(f * F.col("theta")), F.sin(f * F.col("theta"))
    return tuple(cos * F.col(f"{axis}0") + sin * F.col(f"t{axis}") for axis in "xyz")


def _distance(x: Column, y: Column, z: Column) -> Column:
    """Straight distance of a position from the footprint's centre, in unit-vector length."""
    dx, dy, dz = x - F.col("px"), y - F.col("py"), z - F.col("pz")
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def _in_footprint(f: Column) -> Column:
    """Whether the position at fraction ``f`` of the segment lies in the exposure's footprint."""
    line = _distance(*(F.col(f"{axis}0") + f * F.col(f"d{axis}") for axis in "xyz"))
    return (line <= F.col("reach") + F.col("bend")) & (
        (line <= F.col("reach") - F.col("bend")) | (_distance(*_position(f)) <= F.col("reach"))
    )


def _always(c: str | Column) -> Column:
    """A number that is never null here, declared so."""
    return F.coalesce(c, F.lit(0.0))


def _search_segments(segments: DataFrame, values: tuple[str, ...]) -> DataFrame:
    """Segments with all that a search needs of them, and how much each of ``values`` changes along them.

    A last row ends at its own time and changes nothing.
    """
    last = F.col("jd1").isNull()
    change = lambda c: F.col(f"{c}1") - F.col(f"{c}0")
    turn = lambda c: F.pmod(change(c) + 180.0, F.lit(360.0)) - 180.0  # the short way round the circle
    return segments.filter(F.col("x0").isNotNull()).select(
        "objid", _always("jd0").alias("jd0"), F.coalesce("jd1", "jd0", F.lit(0.0)).alias("jd1"),
        _always(1.0 / (F.col("jd1") - F.col("jd0"))).alias("per_day"),
        *(_always(f"{axis}0").alias(f"{axis}0") for axis in "xyz"),
        *(_always(change(axis)).alias(f"d{axis}") for axis in "xyz"),
        *(_always(f"t{axis}").alias(f"t{axis}") for axis in "xyz"),
        _always("theta").alias("theta"), _always(F.col("theta") * F.col("theta") / 8.0 + 1e-9).alias("bend"),
        *(f"{c}0" for c in values),
        *(F.when(last, 0.0).otherwise(turn(c) if c == "sun_angle" else change(c)).alias(f"d{c}") for c in values),
    )


def _linear(c: str, f: Column) -> Column:
    lo, hi = F.col(f"{c}0"), F.col(f"{c}1")
    if c == "sun_angle":  # the short way round the circle
        turn = F.pmod(hi - lo + 180.0, F.lit(360.0)) - 180.0
        return F.when(F.col("jd1").isNull(), lo).otherwise(F.pmod(lo + f * turn, F.lit(360.0)))
    return F.when(F.col("jd1").isNull(), lo).otherwise(lo + f * (hi - lo))


def _segment_days(seg: DataFrame) -> DataFrame:
    first = day_of(F.col("jd0"))
    last = F.ceil(F.col("jd1") - 0.5) - 1  # the end itself is not covered
    return seg.withColumn("day", F.explode(F.sequence(first, F.greatest(first, last))))


def radius_grade(radius: Column) -> Column:
    """The power of two, in degrees, that a footprint radius does not exceed; tiny and null radii share the lowest."""
    return F.ceil(F.log2(F.greatest(radius, F.lit(2.0**-5)))).cast("int")


def _chord(radius: Column) -> Column:
    """A radius in degrees as a straight distance in unit-vector length; 180 degrees reach the whole sky."""
    return 2.0 * F.sin(F.radians(F.when(radius > 180.0, 180.0).otherwise(radius)) / 2.0)


def _padding(grade: Column) -> Column:
    """Chord of the largest radius of a grade."""
    return _chord(F.pow(F.lit(2.0), grade)) + 1e-9


def _cell(v: Column, grade: Column) -> Column:
    return F.floor(v / (2.0 * _padding(grade)))


def find_in_pointings(
    pointings: DataFrame,
    segments: DataFrame,
    carry: tuple[str, ...] = (),
    extra: tuple[str, ...] = (),
    landed: DataFrame | None = None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Search (current) pointings for the positions along ``segments``.

    ``carry`` names further pointing columns to keep and ``extra`` further
    interpolated values (from ``LINEAR``).  ``landed`` may give the rows that the
    current pointings were chosen from, which are cheaper to list days from.
    ``pairs`` limits the search to its (objid, nightid) pairs.
    """
    grade = F.col("grade")
    px, py, pz = unit_vector(F.col("ra"), F.col("dec"))
    known = pointings.filter(" AND ".join(f"{c} IS NOT NULL" for c in ("obsjd", "ra", "dec", "radius")))
    p = known.select(
        "pid", "nightid", _always("obsjd").alias("obsjd"), "band", *carry,
        _always(px).alias("px"), _always(py).alias("py"), _always(pz).alias("pz"),
        _always(_chord(F.col("radius")) + 1e-12).alias("reach"),
        day_of(F.col("obsjd")).alias("day"), radius_grade(F.col("radius")).alias("grade"),
    ).select("*", *(_cell(F.col(f"p{axis}"), grade).alias(f"i{axis}") for axis in "xyz"))

    # only the days and grades that have pointings need their cells expanded; their
    # list comes from the landed rows (a superset), aggregated map-side
    listed = landed if landed is not None else pointings
    days = listed.select(day_of(F.col("obsjd")).alias("day"), radius_grade(F.col("radius")).alias("grade")).distinct()
    values = ("vmag", "ra3sig", "dec3sig", *extra)
    s = _segment_days(_search_segments(segments, values)).join(days, "day")
    keys = ["day", "grade", "ix", "iy", "iz"]
    if pairs is not None:
        # a night's exposures tell which days of a target's ephemeris it needs
        night_days = listed.select("nightid", day_of(F.col("obsjd")).alias("day")).distinct()
        s = s.join(pairs.select("objid", "nightid").distinct().join(night_days, "nightid"), ["objid", "day"])
        keys.append("nightid")
    margin = _padding(grade) + (F.lit(1.0) - F.cos(F.col("theta") / 2.0))
    for axis in ("x", "y", "z"):
        start, end = F.col(f"{axis}0"), F.col(f"{axis}0") + F.col(f"d{axis}")
        lo, hi = F.least(start, end) - margin, F.greatest(start, end) + margin
        s = s.withColumn(f"i{axis}", F.explode(F.sequence(_cell(lo, grade), _cell(hi, grade))))

    time = F.col("obsjd")
    f = (time - F.col("jd0")) * F.col("per_day")
    covers = (time >= F.col("jd0")) & ((time < F.col("jd1")) | (time == F.col("jd0")))
    m = s.join(p, keys).filter(covers & _in_footprint(f)).withColumn("f", f)
    qx, qy, qz = _position(F.col("f"))
    m = m.select("*", qx.alias("qx"), qy.alias("qy"), qz.alias("qz"))
    chord = _distance(F.col("qx"), F.col("qy"), F.col("qz"))
    ra, dec = vector_to_radec(F.col("qx"), F.col("qy"), F.col("qz"))
    value = lambda c: F.col(f"{c}0") + F.col("f") * F.col(f"d{c}")
    return m.select(
        "objid", "pid", "nightid", "obsjd", "band",
        ra.alias("ra"), dec.alias("dec"), F.degrees(2.0 * F.asin(F.least(chord / 2.0, F.lit(1.0)))).alias("separation"),
        *((F.pmod(value(c), F.lit(360.0)) if c == "sun_angle" else value(c)).alias(c) for c in values),
        *carry,
    )


def search_targets(
    pointings: DataFrame,
    ephemerides: DataFrame,
    targets: DataFrame,
    nights: DataFrame | None = None,
    objids: list[int] | None = None,
    carry: tuple[str, ...] = (),
    extra: tuple[str, ...] = (),
    current: bool = False,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Every (target, exposure) pair whose predicted position lies in the footprint.

    ``nights`` restricts the exposures searched and ``objids`` the targets;
    ``pairs`` restricts both, to its (objid, nightid) pairs.
    ``current`` says the pointings are already one row per exposure.
    """
    landed = in_nights(pointings, nights)
    if current:
        p = in_nights(pointings, nights)
    else:
        p = current_pointings(pointings) if nights is None else current_pointings_of(pointings, nights)
    e = ephemerides if objids is None else ephemerides.filter(F.col("objid").isin(list(objids)))
    seg = ephemeris_segments(current_ephemerides(e, targets))
    return find_in_pointings(p, seg, carry, extra, landed, pairs)


def with_foundid(found: DataFrame) -> DataFrame:
    """Add a found-row id derived only from (objid, pid), stable across reruns."""
    return found.select(F.xxhash64("objid", "pid").alias("foundid"), *found.columns)


def interpolate_at(df: DataFrame, segments: DataFrame, time: str = "obsjd", columns=LINEAR) -> DataFrame:
    """Predicted position and linear values of ``df``'s (objid, time) rows.

    Rows whose time no current segment covers get no row.  The join is on
    (objid, UT day), one segment row per day, so a target's history is spread
    over many keys.
    """
    s = _segment_days(segments)
    d = df.withColumn("day", day_of(F.col(time)))
    m = d.join(s, ["objid", "day"]).filter(_covers(F.col(time)))
    f = _fraction(F.col(time))
    qx, qy, qz = _position(f)
    ra, dec = vector_to_radec(qx, qy, qz)
    return m.select(
        *[d[c] for c in df.columns],
        ra.alias("ra_pred"), dec.alias("dec_pred"),
        *[_linear(c, f).alias(f"{c}_pred") for c in columns],
    )


# DuckDB statement computing the same result (tables registered as views): a
# range join of every current pointing with the segment covering its time.

SEARCH_TARGETS_SQL = """
WITH p AS (
  SELECT * FROM pointings QUALIFY row_number() OVER (PARTITION BY pid ORDER BY ingested_at DESC) = 1),
e AS (
  SELECT * FROM ephemerides WHERE objid IN (SELECT objid FROM targets)
  QUALIFY row_number() OVER (PARTITION BY objid, jd ORDER BY computed_at DESC) = 1),
u AS (
  SELECT objid, jd, vmag, ra3sig, dec3sig,
         cos(radians(dec)) * cos(radians(ra)) AS x, cos(radians(dec)) * sin(radians(ra)) AS y, sin(radians(dec)) AS z
  FROM e),
s AS (
  SELECT objid, jd AS jd0, lead(jd) OVER w AS jd1, x AS x0, y AS y0, z AS z0,
         coalesce(lead(x) OVER w, x) AS x1, coalesce(lead(y) OVER w, y) AS y1, coalesce(lead(z) OVER w, z) AS z1,
         vmag AS v0, lead(vmag) OVER w AS v1, ra3sig AS a0, lead(ra3sig) OVER w AS a1,
         dec3sig AS d0, lead(dec3sig) OVER w AS d1
  FROM u WINDOW w AS (PARTITION BY objid ORDER BY jd)),
t AS (
  SELECT s.*, atan2(sqrt(pow(y0 * z1 - z0 * y1, 2) + pow(z0 * x1 - x0 * z1, 2) + pow(x0 * y1 - y0 * x1, 2)),
                    x0 * x1 + y0 * y1 + z0 * z1) AS theta
  FROM s),
m AS (
  SELECT t.*, p.pid, p.nightid, p.obsjd, p.band, p.radius,
         cos(radians(p.dec)) * cos(radians(p.ra)) AS px, cos(radians(p.dec)) * sin(radians(p.ra)) AS py,
         sin(radians(p.dec)) AS pz,
         CASE WHEN t.jd1 IS NULL THEN 0.0 ELSE (p.obsjd - t.jd0) / (t.jd1 - t.jd0) END AS f
  FROM t JOIN p ON (t.jd1 IS NOT NULL AND p.obsjd >= t.jd0 AND p.obsjd < t.jd1)
                OR (t.jd1 IS NULL AND p.obsjd = t.jd0)),
w AS (
  SELECT *,
         CASE WHEN theta < 1e-12 THEN 1 - f ELSE sin((1 - f) * theta) / sin(theta) END AS wa,
         CASE WHEN theta < 1e-12 THEN f ELSE sin(f * theta) / sin(theta) END AS wb
  FROM m),
q AS (
  SELECT *, wa * x0 + wb * x1 AS qx0, wa * y0 + wb * y1 AS qy0, wa * z0 + wb * z1 AS qz0 FROM w),
n AS (
  SELECT *, qx0 / sqrt(qx0 * qx0 + qy0 * qy0 + qz0 * qz0) AS qx, qy0 / sqrt(qx0 * qx0 + qy0 * qy0 + qz0 * qz0) AS qy,
         qz0 / sqrt(qx0 * qx0 + qy0 * qy0 + qz0 * qz0) AS qz
  FROM q)
SELECT objid, pid, nightid, obsjd, band,
       (degrees(atan2(qy, qx)) + 360) % 360 AS ra, degrees(atan2(qz, sqrt(qx * qx + qy * qy))) AS dec,
       degrees(2 * asin(least(sqrt(pow(qx - px, 2) + pow(qy - py, 2) + pow(qz - pz, 2)) / 2, 1))) AS separation,
       CASE WHEN jd1 IS NULL THEN v0 ELSE v0 + f * (v1 - v0) END AS vmag,
       CASE WHEN jd1 IS NULL THEN a0 ELSE a0 + f * (a1 - a0) END AS ra3sig,
       CASE WHEN jd1 IS NULL THEN d0 ELSE d0 + f * (d1 - d0) END AS dec3sig
FROM n
WHERE degrees(2 * asin(least(sqrt(pow(qx - px, 2) + pow(qy - py, 2) + pow(qz - pz, 2)) / 2, 1))) <= radius
"""
