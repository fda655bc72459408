"""Image-table operators: cutouts, reprojection, stacks and aperture photometry.

Images are rows with a row-major ``pixels`` array (index ``y * width + x``,
NULL = masked).  Pixel work stays inside one row with Spark's higher-order
array functions, so no shuffle carries one row per pixel.  Stacks group the
cutouts of one target, night and filter; such a group is bounded by the
exposures a telescope can take in one night.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from cometlens.functions.sky import wrap180
from cometlens.sources.tables import distinct_detections

# Snap sampling positions this close to a pixel centre onto it, so that
# rounding noise in sin/cos does not give a neighbour a tiny positive weight.
SNAP = 1e-9


def _median(sorted_values: Column) -> Column:
    """Median of an ascending array without NULLs; NULL when empty.

    The argument is referenced several times; pass a column or a lambda
    variable, not an expression, since array functions are interpreted
    without common-subexpression elimination.
    """
    n = F.size(sorted_values)
    mid = F.floor(n / 2).cast("int")
    return F.when(n == 0, F.lit(None).cast("double")).when(
        n % 2 == 1, F.get(sorted_values, mid)
    ).otherwise((F.get(sorted_values, mid - 1) + F.get(sorted_values, mid)) / 2.0)


TILE = ["ra", "dec", "deg_per_px", "zp", "width", "height", "pixels"]


def _latest_tiles(night_tiles: DataFrame) -> DataFrame:
    """The id of the latest tile cut for each body in each exposure."""
    return night_tiles.groupBy("objid", "pid").agg(F.max(F.struct("downloaded_at", "tileid"))["tileid"].alias("tileid"))


def _with_tiles(detections: DataFrame, images: DataFrame, night_tiles: DataFrame | None) -> DataFrame:
    """Join detections with the latest tile cut for their own body, else with their exposure's tile.

    The latest tile is chosen by its id, so older ones' pixels are never moved.
    """
    if night_tiles is None:
        return detections.join(images.select("pid", *TILE), "pid")
    d = detections.join(_latest_tiles(night_tiles), ["objid", "pid"], "left")
    own = d.join(night_tiles.select("tileid", *TILE), "tileid")
    return own.unionByName(d.filter(F.col("tileid").isNull()).join(images.select("pid", *TILE), "pid")).drop("tileid")


def tile_position(detections: DataFrame, images: DataFrame, night_tiles: DataFrame | None = None) -> DataFrame:
    """Distinct detections on their tile with pixel position (x, y).

    Detections whose nearest pixel (px, py) falls outside the tile give no row.
    """
    d = distinct_detections(detections).select(
        "foundid", "objid", "nightid", "pid", "band", "sun_angle",
        F.col("ra").alias("t_ra"), F.col("dec").alias("t_dec"),
    )
    return _placed(_with_tiles(d, images, night_tiles))


def _placed(m: DataFrame) -> DataFrame:
    """Rows of a tile and a sky position (t_ra, t_dec) with its pixel; positions off the tile give no row."""
    x = (F.col("width") - 1) / 2.0 + wrap180(F.col("t_ra") - F.col("ra")) * F.cos(F.radians("dec")) / F.col("deg_per_px")
    y = (F.col("height") - 1) / 2.0 + (F.col("t_dec") - F.col("dec")) / F.col("deg_per_px")
    m = m.withColumn("x", x).withColumn("y", y)
    # nearest pixel; Spark names are case-insensitive, so not "X" beside "x"
    m = m.withColumn("px", F.floor(F.col("x") + 0.5).cast("int")).withColumn("py", F.floor(F.col("y") + 0.5).cast("int"))
    return m.filter(
        (F.col("px") >= 0) & (F.col("px") < F.col("width")) & (F.col("py") >= 0) & (F.col("py") < F.col("height"))
    )


def _tile_pixel(tx: Column, ty: Column) -> Column:
    inside = (tx >= 0) & (tx < F.col("width")) & (ty >= 0) & (ty < F.col("height"))
    return F.when(inside, F.get(F.col("pixels"), ty * F.col("width") + tx))


def extract_cutouts(images: DataFrame, detections: DataFrame, size: int = 21, night_tiles: DataFrame | None = None) -> DataFrame:
    """A ``size`` x ``size`` cutout around each found target on its tile."""
    if size % 2 != 1:
        raise ValueError("cutout size must be odd")
    h = (size - 1) // 2
    m = tile_position(detections, images, night_tiles)
    cut = F.transform(
        F.sequence(F.lit(0), F.lit(size * size - 1)),
        lambda k: _tile_pixel(F.col("px") - h + k % size, F.col("py") - h + F.floor(k / size).cast("int")),
    )
    # the cutout is built in its own step: in one select, a new ``width``
    # alias would shadow the tile's width inside the pixel expression
    m = m.withColumn("_cut", cut)
    return m.select(
        "foundid", "objid", "nightid", "band", "sun_angle", "zp",
        (F.col("x") - F.col("px") + h).alias("cx"),
        (F.col("y") - F.col("py") + h).alias("cy"),
        F.lit(size).alias("width"), F.lit(size).alias("height"),
        F.col("_cut").alias("pixels"),
    )


def _snap(v: Column) -> Column:
    r = F.round(v)
    return F.when(F.abs(v - r) < SNAP, r).otherwise(v)


def _sample(c: Column) -> Column:
    """Bilinear sample of the row's cutout at a staged position ``c`` with
    fields x0, y0 (cell corner) and fx, fy (fractions); NULL on a NULL or
    outside neighbour of positive weight."""
    total = F.lit(0.0)
    bad = F.lit(False)
    for dx, dy in ((0, 0), (1, 0), (0, 1), (1, 1)):
        wx = c["fx"] if dx else 1 - c["fx"]
        wy = c["fy"] if dy else 1 - c["fy"]
        xi, yi = c["x0"] + dx, c["y0"] + dy
        inside = (xi >= 0) & (xi < F.col("width")) & (yi >= 0) & (yi < F.col("height"))
        v = F.when(inside, F.get(F.col("pixels"), yi * F.col("width") + xi))
        used = (wx > 0) & (wy > 0)
        bad = bad | (used & v.isNull())
        total = total + F.when(used, wx * wy * v).otherwise(F.lit(0.0))
    return F.when(bad, F.lit(None).cast("double")).otherwise(total)


def reproject_cutouts(cutouts: DataFrame) -> DataFrame:
    """Resample each cutout centred on the target, the Sun direction along +x.

    The work is staged through arrays (sample position, then cell and
    fraction, then the four-neighbour sum) so each step is evaluated once.
    """
    c = cutouts.filter(F.col("sun_angle").isNotNull())
    c = c.withColumn("_cos", F.cos(F.radians("sun_angle"))).withColumn("_sin", F.sin(F.radians("sun_angle")))
    ctr = (F.col("width") - 1) / 2.0

    def position(k: Column) -> Column:
        u = (k % F.col("width")).cast("double") - ctr
        v = F.floor(k / F.col("width")).cast("double") - ctr
        return F.struct(
            (F.col("cx") + F.col("_cos") * u - F.col("_sin") * v).alias("sx"),
            (F.col("cy") + F.col("_sin") * u + F.col("_cos") * v).alias("sy"),
        )

    def snapped(p: Column) -> Column:
        return F.struct(_snap(p["sx"]).alias("sx"), _snap(p["sy"]).alias("sy"))

    def corner(p: Column) -> Column:
        x0, y0 = F.floor(p["sx"]), F.floor(p["sy"])
        return F.struct(
            x0.cast("int").alias("x0"), y0.cast("int").alias("y0"),
            (p["sx"] - x0).alias("fx"), (p["sy"] - y0).alias("fy"),
        )

    c = c.withColumn("_p", F.transform(F.sequence(F.lit(0), F.col("width") * F.col("height") - 1), position))
    c = c.withColumn("_p", F.transform("_p", snapped))
    c = c.withColumn("_p", F.transform("_p", corner))
    return c.select("foundid", "objid", "nightid", "band", "zp", "width", "height", F.transform("_p", _sample).alias("pixels"))


def _grouped(projected: DataFrame) -> DataFrame:
    return projected.groupBy("objid", "nightid", "band").agg(
        F.count("*").alias("n_images"),
        F.max("width").alias("width"),
        F.max("height").alias("height"),
        F.median("zp").alias("zp"),
        F.collect_list("pixels").alias("stack"),
    )


def nightly_stacks(projected: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per target, night and filter: the per-pixel median of projected cutouts.

    ``extra`` may ask for ``zp``, the median of the cutouts' zero points.
    """
    g = _grouped(projected)

    def column_values(i: Column) -> Column:
        return F.array_sort(F.filter(F.transform(F.col("stack"), lambda a: F.get(a, i)), lambda v: v.isNotNull()))

    g = g.withColumn("_sorted", F.transform(F.sequence(F.lit(0), F.col("width") * F.col("height") - 1), column_values))
    pixels = F.transform("_sorted", _median)
    return g.select("objid", "nightid", "band", "n_images", *extra, "width", "height", pixels.alias("pixels"))


_CLIPPED = StructType([
    StructField("kept_min", LongType()),
    StructField("pixels", ArrayType(DoubleType())),
])


def stack_clipper(k: float, rounds: int):
    """A function clipping one stack (a list of equal-length images) per pixel.

    It is built as a closure so that Python workers receive it by value.
    """

    def clip(stack: list, n_pixels: int) -> tuple[int, list]:
        values = np.full((len(stack), n_pixels), np.nan)
        for row, image in enumerate(stack):
            if image is not None:
                a = np.array([np.nan if v is None else v for v in image], dtype=float)
                if len(a) != n_pixels:
                    raise ValueError(f"an image of {len(a)} pixels in a stack of {n_pixels}")
                values[row] = a
        kept = ~np.isnan(values)
        for _ in range(rounds):
            n = kept.sum(axis=0)
            with np.errstate(invalid="ignore", divide="ignore"):
                mean = np.where(kept, values, 0.0).sum(axis=0) / n
                sd = np.sqrt(np.where(kept, (values - mean) ** 2, 0.0).sum(axis=0) / n)
                drop = kept & (np.abs(values - mean) > k * sd)
            if not drop.any():
                break
            kept &= ~drop
        n = kept.sum(axis=0)
        with np.errstate(invalid="ignore", divide="ignore"):
            mean = np.where(kept, values, 0.0).sum(axis=0) / n
        pixels = [None if c == 0 else float(m) for c, m in zip(n, mean)]
        return (int(n.min()) if n_pixels else 0), pixels

    return clip


def sigma_clipped_stacks(projected: DataFrame, k: float = 3.0, rounds: int = 10) -> DataFrame:
    """Per target, night and filter: the mean of values kept by iterative
    k-sigma clipping at each pixel, with the smallest kept count."""

    clip_one = stack_clipper(k, rounds)

    @F.pandas_udf(_CLIPPED)
    def clip(stacks: pd.Series, widths: pd.Series, heights: pd.Series) -> pd.DataFrame:
        out = [clip_one(list(s), int(w) * int(h)) for s, w, h in zip(stacks, widths, heights)]
        return pd.DataFrame({"kept_min": [o[0] for o in out], "pixels": [o[1] for o in out]})

    g = _grouped(projected).withColumn("c", clip("stack", "width", "height"))
    return g.select("objid", "nightid", "band", "n_images", F.col("c.kept_min").alias("kept_min"), "width", "height", F.col("c.pixels").alias("pixels"))


def aperture_photometry(
    images: DataFrame, detections: DataFrame, r: float = 5.0, r_in: float = 10.0, r_out: float = 15.0,
    night_tiles: DataFrame | None = None,
) -> DataFrame:
    """Background-subtracted aperture flux and magnitude at each found target."""
    return measure_apertures(tile_position(detections, images, night_tiles), ["foundid"], r, r_in, r_out)


def forced_photometry(
    predicted: DataFrame, night_tiles: DataFrame, r: float = 5.0, r_in: float = 10.0, r_out: float = 15.0,
    places: DataFrame | None = None,
) -> DataFrame:
    """Measure the body's own latest tile at each predicted position, whether it was found there or not.

    ``predicted`` has objid, pid, nightid, obsjd, band, ra and dec, a row per body and
    exposure.  A flux of at least three times its noise is a detection; otherwise
    ``mag`` is that of three times the noise, the limit.  ``places`` may give those
    of its rows that can have a tile, if they are cheaper to find than all.
    """
    keys = ["objid", "pid"]
    places = (predicted if places is None else places).select(*keys, F.col("ra").alias("t_ra"), F.col("dec").alias("t_dec"))
    m = _placed(places.join(_latest_tiles(night_tiles), keys).join(night_tiles.select("tileid", *TILE), "tileid"))
    m = measure_apertures(m, keys, r, r_in, r_out, ["zp", "noise"]).select(*keys, "zp", "n_ap", "flux", "noise")
    # flagged after the join: a filter here would compute each measurement several times
    usable = (F.col("n_ap") > 0) & F.col("noise").isNotNull()
    rows = predicted.join(m, keys, "left").withColumns({c: F.when(usable, F.col(c)) for c in ("flux", "noise")})
    rows = rows.withColumn("detected", (F.col("flux") > 0) & (F.col("flux") >= 3 * F.col("noise")))
    light = F.when(F.col("detected"), F.col("flux")).otherwise(3 * F.col("noise"))
    return rows.select(
        *keys, "nightid", "obsjd", "band",
        F.when(F.col("detected"), "detected").when(F.col("detected").isNull(), "unmeasured").otherwise("limit").alias("status"),
        "flux", "noise",
        F.when(light > 0, F.col("zp") - 2.5 * F.log10(light)).alias("mag"),
        F.when(F.col("detected"), 1.0857 * F.col("noise") / F.col("flux")).alias("mag_err"),
    )


def stack_photometry(
    stacks: DataFrame, r: float = 5.0, r_in: float = 10.0, r_out: float = 15.0, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Aperture photometry of the target at the centre of each stack.

    ``stacks`` carry ``zp``.  The flux is NULL where the aperture or the annulus
    has no valid pixel.  ``extra`` names further columns to keep.
    """
    centre = lambda side: (F.col(side) - 1) / 2.0
    keys = ["objid", "nightid", "band", "n_images", *extra]
    m = measure_apertures(stacks.withColumns({"x": centre("width"), "y": centre("height")}), keys, r, r_in, r_out, ["zp"])
    return m.withColumn("flux", F.when(F.col("n_ap") > 0, F.col("flux"))).drop("x", "y")


def radial_profiles(measured: DataFrame, size: int, rings: int = 5, width: int = 2, max_error: float = 0.1) -> DataFrame:
    """Brightness around the centre of each well measured stack, in rings ``width`` pixels wide.

    ``measured`` are rows of ``stack_photometry`` with their ``pixels``, squares of
    ``size``; store them first, or the filter here measures them again.  ``level`` is a ring's
    median above the background and ``share`` compares it with the innermost ring.
    """
    y, x = np.indices((size, size)) - (size - 1) / 2
    ring_of = (np.hypot(x, y) // width).astype(int).ravel()
    m = measured.where(F.col("mag_err") <= max_error)

    def values(ring: int) -> Column:
        places = F.lit(np.flatnonzero(ring_of == ring).tolist())
        return F.array_sort(F.filter(F.transform(places, lambda i: F.get("pixels", i)), lambda v: v.isNotNull()))

    m = m.withColumn("rings", F.array(*(values(k) for k in range(rings))))
    m = m.withColumn("levels", F.transform("rings", lambda v: _median(v) - F.col("bg")))
    m = m.select("objid", "nightid", "band", "rings", F.get("levels", F.lit(0)).alias("inner"), F.posexplode("levels").alias("ring", "level"))
    return m.select(
        "objid", "nightid", "band", "ring", F.size(F.get("rings", F.col("ring"))).cast("bigint").alias("n_px"), "level",
        F.when(F.col("inner") > 0, F.col("level") / F.col("inner")).alias("share"),
    )


def measure_apertures(
    m: DataFrame, keys: list[str], r: float, r_in: float, r_out: float, keep: list[str] | None = None
) -> DataFrame:
    """Flux and magnitude at the position (x, y) of each row's image."""

    def entry(i: Column) -> Column:
        ix = (i % F.col("width")).cast("double")
        iy = F.floor(i / F.col("width")).cast("double")
        d = F.sqrt((ix - F.col("x")) ** 2 + (iy - F.col("y")) ** 2)
        return F.struct(F.get(F.col("pixels"), i).alias("v"), d.alias("d"))

    # only pixels within r_out of the target can count: visit its bounding box
    reach = max(r, r_out)
    x_lo = F.greatest(F.ceil(F.col("x") - reach), F.lit(0)).cast("int")
    x_hi = F.least(F.floor(F.col("x") + reach), F.col("width") - 1).cast("int")
    y_lo = F.greatest(F.ceil(F.col("y") - reach), F.lit(0)).cast("int")
    y_hi = F.least(F.floor(F.col("y") + reach), F.col("height") - 1).cast("int")
    box = F.flatten(F.transform(
        F.sequence(y_lo, y_hi),
        lambda yy: F.transform(F.sequence(x_lo, x_hi), lambda xx: yy * F.col("width") + xx),
    ))
    m = m.withColumn("pd", F.transform(box, entry))
    m = m.withColumn("ap", F.transform(F.filter("pd", lambda e: e["v"].isNotNull() & (e["d"] <= r)), lambda e: e["v"]))
    m = m.withColumn(
        "ann",
        F.array_sort(F.transform(
            F.filter("pd", lambda e: e["v"].isNotNull() & (e["d"] > r_in) & (e["d"] <= r_out)), lambda e: e["v"]
        )),
    )
    n_ap, n_ann = F.size("ap"), F.size("ann")
    m = m.select(
        *keys, "x", "y", "zp",
        n_ap.cast("bigint").alias("n_ap"),
        n_ann.cast("bigint").alias("n_ann"),
        F.aggregate("ap", F.lit(0.0), lambda a, v: a + v).alias("ap_sum"),
        _median(F.col("ann")).alias("bg"),
        F.aggregate("ann", F.lit(0.0), lambda a, v: a + v).alias("ann_sum"),
        "ann",
    )
    mean_ann = F.col("ann_sum") / F.col("n_ann")
    var = F.aggregate("ann", F.lit(0.0), lambda a, v: a + (v - mean_ann) * (v - mean_ann)) / (F.col("n_ann") - 1)
    m = m.withColumn("flux", F.col("ap_sum") - F.col("n_ap") * F.col("bg"))
    m = m.withColumn("noise", F.when(F.col("n_ann") >= 2, F.sqrt(var) * F.sqrt(F.col("n_ap"))))
    positive = F.col("flux") > 0
    return m.select(
        *keys, *(keep or []), "x", "y", "n_ap", "n_ann", "bg", "flux",
        F.when(positive & F.col("zp").isNotNull(), F.col("zp") - 2.5 * F.log10("flux")).alias("mag"),
        F.when(positive, 1.0857 * F.col("noise") / F.col("flux")).alias("mag_err"),
    )


def image_quality(images: DataFrame) -> DataFrame:
    """Shape, masked and saturated pixel counts and the median level per tile."""
    q = images.withColumn("_valid", F.array_sort(F.filter("pixels", lambda v: v.isNotNull())))
    return q.select(
        "pid",
        F.size("pixels").cast("bigint").alias("n_values"),
        (F.size("pixels") == F.col("width") * F.col("height")).alias("shape_ok"),
        (F.size("pixels") - F.size("_valid")).cast("bigint").alias("masked"),
        F.size(F.filter("_valid", lambda v: v >= 65535)).cast("bigint").alias("saturated"),
        _median(F.col("_valid")).alias("median"),
        F.col("zp").isNull().alias("zp_missing"),
    )


def stack_previews(stacks: DataFrame, objid: int | None = None, nightids: DataFrame | None = None) -> DataFrame:
    """8-bit quick-look images of stacks, stretched linearly between the
    stack's smallest and largest value; masked pixels are 0."""
    s = stacks if objid is None else stacks.filter(F.col("objid") == F.lit(objid))
    if nightids is not None:
        s = s.join(nightids.select("nightid"), "nightid", "left_semi")
    valid = F.filter("pixels", lambda v: v.isNotNull())
    s = s.withColumn("lo", F.array_min(valid)).withColumn("hi", F.array_max(valid))
    span = F.when(F.col("hi") > F.col("lo"), F.col("hi") - F.col("lo")).otherwise(F.lit(1.0))
    level = F.transform(
        "pixels",
        lambda v: F.when(v.isNull(), F.lit(0)).otherwise(F.round((v - F.col("lo")) / span * 255).cast("int")),
    )
    return s.select("objid", "nightid", "band", "width", "height", level.alias("preview"))


# DuckDB statement computing the same result (tables registered as views).

IMAGE_QUALITY_SQL = """
SELECT pid, len(pixels) AS n_values, len(pixels) = width * height AS shape_ok,
       len(pixels) - len(list_filter(pixels, lambda x: x IS NOT NULL)) AS masked,
       len(list_filter(pixels, lambda x: x >= 65535)) AS saturated,
       list_aggregate(pixels, 'median') AS median, zp IS NULL AS zp_missing
FROM images
"""
