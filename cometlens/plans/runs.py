"""The survey's recurring runs, as Spark jobs over a store of derived tables.

* ``daily_search_run``: newly landed pointings -> search -> products ->
  photometry and scores -> snapshot -> sky maps, for the nights touched;
* ``date_redo_run``: the same chain for one date, with orphan clean-up;
* ``target_add_run`` / ``target_update_run``: one target over all history.

Stages run in order and each only after the previous one's write succeeded
(a failed write raises and stops the run).  A stage of the night chain reads what
the stages before it have stored, and finished stages are noted: a run that was
stopped goes on where it ended.  Every write replaces whole nights or publishes a
new version, so rerunning a run with the same parameters leaves the stored tables
as they were.  Found-row ids derive only from (objid, pid).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cometlens.operators import images as imaging
from cometlens.operators.hygiene import night_exposure_counts
from cometlens.operators.lightcurves import outburst_score
from cometlens.operators.search import search_targets, with_foundid
from cometlens.operators.selection import night_by_date
from cometlens.operators.sky import sky_coverage_maps
from cometlens.plans.history import (
    STORED_FOUND,
    STORED_PHOTOMETRY,
    affected_pairs,
    found_as_detections,
    found_history,
    mark_searched,
    photometry_history,
    rescore,
)
from cometlens.plans.report import nightly_summary
from cometlens.plans.snapshot import browse_snapshot, rebuild_snapshot
from cometlens.sources import schemas
from cometlens.sources.ingest import POINTING_COLUMNS, ingest_ephemerides, ingest_pointings, merge_ephemerides
from cometlens.sources.store import Store, cut_lineage
from cometlens.sources.tables import Tables, current_pointings, current_pointings_of

FOUND_COLUMNS = [f.name for f in schemas.FOUND.fields]

CUTOUT = StructType([
    StructField("foundid", LongType()), StructField("objid", LongType()), StructField("nightid", LongType()),
    StructField("band", StringType()), StructField("sun_angle", DoubleType()), StructField("zp", DoubleType()),
    StructField("cx", DoubleType()), StructField("cy", DoubleType()), StructField("width", IntegerType()),
    StructField("height", IntegerType()), StructField("pixels", ArrayType(DoubleType())),
])
PROJECTED = StructType([f for f in CUTOUT.fields if f.name not in ("sun_angle", "cx", "cy")])
STACK = StructType([
    StructField("objid", LongType()), StructField("nightid", LongType()), StructField("band", StringType()),
    StructField("n_images", LongType()), StructField("width", IntegerType()), StructField("height", IntegerType()),
    StructField("pixels", ArrayType(DoubleType())),
])

PREVIEW = StructType([f for f in STACK.fields if f.name not in ("n_images", "pixels")] + [StructField("preview", ArrayType(IntegerType()))])
PAIRS = StructType([StructField("objid", LongType()), StructField("nightid", LongType())])

APERTURE_RADIUS = 5.0


def _products(images: DataFrame, found: DataFrame, run_at) -> dict[str, DataFrame]:
    det = found_as_detections(found, run_at)
    cut = imaging.extract_cutouts(images, det).persist()
    proj = imaging.reproject_cutouts(cut).persist()
    stacks = imaging.nightly_stacks(proj)
    return {"cutouts": cut, "projected": proj, "stacks": stacks, "photometry": measurements(images, det, run_at)}


def measurements(images: DataFrame, det: DataFrame, run_at, night_tiles: DataFrame | None = None) -> DataFrame:
    """New rows of the stored photometry, not scored yet."""
    ap = imaging.aperture_photometry(images, det, APERTURE_RADIUS, night_tiles=night_tiles)
    return ap.join(det.select("foundid", "objid", "nightid"), "foundid").select(
        "foundid", F.lit(run_at).cast(TimestampNTZType()).alias("measured_at"), F.lit(APERTURE_RADIUS).alias("radius"),
        "flux", "mag", "mag_err", F.lit(None).cast("double").alias("ostat"), F.lit(0).alias("flag"), "objid", "nightid",
    )


def _with_earlier(new: DataFrame, earlier: DataFrame, found: DataFrame) -> DataFrame:
    """New measurements, and for other observations in ``found`` the one they had."""
    kept = earlier.join(found.select("foundid"), "foundid", "left_semi").join(new.select("foundid"), "foundid", "left_anti")
    return new.unionByName(kept.select(*new.columns))


def _search(tables: Tables, current: DataFrame, objids=None, ephemerides: DataFrame | None = None) -> DataFrame:
    found = search_targets(
        current, ephemerides if ephemerides is not None else tables.ephemerides, tables.targets,
        objids=objids, extra=("sun_angle",), current=True,
    )
    return with_foundid(found)


def _nights_run(
    tables: Tables,
    store: Store,
    touched: DataFrame,
    run_at: dt.datetime,
    landed: DataFrame | None = None,
    with_summary: bool = False,
    name: str = "nights",
) -> DataFrame:
    """The night chain shared by the daily, redo and streaming runs.

    ``landed`` overrides the landed pointings (all deliveries so far);
    ``with_summary`` also refreshes the nightly summary of the touched nights.
    A run is known by ``name`` and the deliveries it works on; if it was stopped,
    the same call goes on where it ended.
    """
    nights = tables.nights
    landed = tables.pointings if landed is None else landed
    touched = touched.select("nightid").distinct()
    given = landed.join(touched, "nightid", "left_semi").agg(F.count("*"), F.sum(F.xxhash64("pid", "ingested_at").cast("decimal(38,0)"))).first()
    stage = store.resume(f"{name} {run_at} {given[0]} {given[1]}")
    of_nights = lambda table, schema: store.read(table, schema).join(touched, "nightid", "left_semi")

    def land() -> None:
        _, quarantine = ingest_pointings(landed, nights, touched)
        current = current_pointings_of(landed, touched).select(*POINTING_COLUMNS).persist()
        store.replace_nights("pointings", current, touched)
        store.replace_nights("quarantine_pointings", quarantine, touched)
        store.replace_nights("exposure_counts", night_exposure_counts(nights.join(touched, "nightid", "left_semi"), current), touched)
        current.unpersist()

    def search() -> None:
        store.replace_nights("found", _search(tables, of_nights("pointings", schemas.POINTINGS)), touched)
        mark_searched(store, nights=touched)
        store.publish("orphans", _orphans(store, touched))

    stage("pointings", land)
    stage("search", search)
    det = found_as_detections(of_nights("found", STORED_FOUND), run_at)
    stage("cutouts", lambda: store.replace_nights("cutouts", imaging.extract_cutouts(tables.images, det), touched))
    stage("projected", lambda: store.replace_nights("projected", imaging.reproject_cutouts(of_nights("cutouts", CUTOUT)), touched))
    stage("stacks", lambda: store.replace_nights("stacks", imaging.nightly_stacks(of_nights("projected", PROJECTED)), touched))
    stage("previews", lambda: store.replace_nights("previews", imaging.stack_previews(of_nights("stacks", STACK)), touched))

    # what happened on these nights also changes scores of the fortnight after them
    stage("scope", lambda: store.publish("refresh_scope", affected_pairs(tables, store, touched)))
    measure = lambda: cut_lineage(_with_earlier(measurements(tables.images, det, run_at), photometry_history(tables, store, touched), det))
    stage("photometry", lambda: store.replace_nights("photometry", measure(), touched))
    stage("scores", lambda: rescore(tables, store, store.read_published("refresh_scope", PAIRS), ["objid", "nightid"]))

    stage("snapshot", lambda: publish_snapshot(tables, store))
    current = of_nights("pointings", schemas.POINTINGS)
    stage("sky", lambda: store.replace_nights("sky", sky_coverage_maps(current, det), touched))
    if with_summary:
        summary = lambda: nightly_summary(
            found_as_detections(store.read("found", STORED_FOUND), run_at), tables.targets,
            store.read("photometry", STORED_PHOTOMETRY).drop("objid", "nightid"),
            nights.join(touched, "nightid", "left_semi"), few_nights=True,
        )
        stage("summary", lambda: store.replace_nights("summary", summary(), touched))
    stage("end")
    return of_nights("found", STORED_FOUND).select(*FOUND_COLUMNS)


def publish_snapshot(tables: Tables, store: Store, found: DataFrame | None = None, photometry: DataFrame | None = None) -> DataFrame:
    """Publish the browse table of all observations, with their measurements in force.

    A run that has already gathered all observations or measurements gives them as
    ``found`` and ``photometry``.
    """
    found = found_history(tables, store) if found is None else found
    photometry = photometry_history(tables, store) if photometry is None else photometry
    return rebuild_snapshot(store, browse_snapshot(found, tables.targets, tables.nights, photometry.drop("objid", "nightid")))


def _orphans(store: Store, scope: DataFrame) -> DataFrame:
    """Stored products of the scope whose found row is gone; the night rewrite
    that follows removes them."""
    found = store.read("found", STORED_FOUND).select("foundid")
    parts = []
    for name, schema in (("photometry", STORED_PHOTOMETRY), ("cutouts", CUTOUT), ("projected", PROJECTED)):
        rows = store.read(name, schema).join(scope, "nightid", "left_semi").join(found, "foundid", "left_anti")
        parts.append(rows.select(F.lit(name).alias("kind"), F.col("foundid").alias("product_id")).distinct())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_search_run(tables: Tables, store: Store, since: dt.datetime) -> DataFrame:
    """Process the nights that received pointing rows ingested after ``since``.

    The run's clock (``measured_at`` of new photometry) is ``since``, so a rerun
    with the same ``since`` writes the same rows.
    """
    touched = tables.pointings.filter(F.col("ingested_at") > F.lit(since)).select("nightid").distinct().persist()
    return _nights_run(tables, store, touched, since, name="daily")


def date_redo_run(tables: Tables, store: Store, date: str | dt.date, run_at: dt.datetime | None = None) -> DataFrame:
    """Redo one observing date from scratch; an unknown date changes nothing."""
    night = night_by_date(tables.nights, date).select("nightid").persist()
    if night.isEmpty():
        return store.spark.createDataFrame([], schemas.FOUND)
    if run_at is None:
        d = dt.date.fromisoformat(str(date))
        run_at = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(10, 2))
    return _nights_run(tables, store, night, run_at, name="redo")


def target_add_run(
    tables: Tables,
    store: Store,
    objid: int,
    limits: tuple[dt.date, dt.date] | None = None,
    run_at: dt.datetime = dt.datetime(2021, 1, 1),
    replace_ephemeris: bool = False,
) -> DataFrame:
    """Add (or redo) one target over all history: ephemeris, search, products,
    photometry, scores, snapshot.  Other targets' rows are left as they were.

    An objid absent from the catalogue finds nothing; its old rows are dropped.
    """
    spark = store.spark
    one = spark.createDataFrame([(int(objid),)], "objid bigint")

    # compute every new row first ...
    eph = ingest_ephemerides(tables.ephemerides, tables.targets, objids=[objid]).persist()

    current = current_pointings(tables.pointings)
    if limits is not None:
        lo, hi = limits
        window = tables.nights.filter((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi))).select("nightid")
        current = current.join(window, "nightid", "left_semi")
    found = cut_lineage(_search(tables, current, objids=[objid], ephemerides=eph))
    products = _products(tables.images, found, run_at)
    stacks = cut_lineage(products["stacks"])
    det = found_as_detections(found, run_at)
    measured = _with_earlier(products["photometry"], photometry_history(tables, store).join(one, "objid", "left_semi"), det)
    scores = outburst_score(measured.drop("objid", "nightid"), det, tables.nights).select("foundid", "ostat")
    scored = cut_lineage(measured.drop("ostat").join(scores, "foundid", "left").select(*STORED_PHOTOMETRY.fieldNames()))

    # ... then publish: a failure above leaves the target's stored rows as they were
    merge_ephemerides(store, eph, drop=one if replace_ephemeris else None)
    store.merge_nights("found", STORED_FOUND, found, one, ["objid"])
    store.merge_nights("cutouts", CUTOUT, products["cutouts"], one, ["objid"])
    store.merge_nights("projected", PROJECTED, products["projected"], one, ["objid"])
    store.merge_nights("stacks", STACK, stacks, one, ["objid"])
    store.merge_nights("previews", PREVIEW, imaging.stack_previews(stacks), one, ["objid"])
    store.merge_nights("photometry", STORED_PHOTOMETRY, scored, one, ["objid"])

    mark_searched(store, targets=one)
    publish_snapshot(tables, store)
    for df in (eph, products["cutouts"], products["projected"]):
        df.unpersist()
    return store.read("found", STORED_FOUND).filter(F.col("objid") == F.lit(int(objid))).select(*FOUND_COLUMNS)


def target_update_run(
    tables: Tables, store: Store, objid: int, limits: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """Redo one target, forcing every stage: the new rows are computed and
    merged night by night, replacing the target's old rows."""
    return target_add_run(tables, store, objid, limits, replace_ephemeris=True)


__all__ = [
    "daily_search_run",
    "date_redo_run",
    "target_add_run",
    "target_update_run",
]
