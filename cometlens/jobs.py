"""Ready-to-run jobs: each takes a session and the folder holding the survey
tables, and returns the job's result as a lazy DataFrame.

Parameters keep the defaults of the operators they call; pass others by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cometlens.config import run_folder

from cometlens.operators import (
    activity,
    aggregates,
    hygiene,
    images,
    lightcurves,
    periods,
    ranking,
    residuals,
    search,
    selection,
    sky,
    summaries,
    windows,
)
from cometlens.plans import history, merging, report, runs, snapshot, upkeep
from cometlens.sources import ingest, schemas
from cometlens.sources.store import Store, cut_lineage
from cometlens.sources.tables import Tables


# --- selections -------------------------------------------------------------

def comet_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return selection.comet_catalogue(Tables(spark, root).targets)


def night_by_date(spark: SparkSession, root: str, date: str | None = None) -> DataFrame:
    """The night of ``date``; without one, the night of the latest date."""
    t = Tables(spark, root)
    return selection.chosen_night(t.nights, date)


def latest_night(spark: SparkSession, root: str) -> DataFrame:
    return selection.latest_night(Tables(spark, root).nights)


def uncertainty_gate(spark: SparkSession, root: str, radius: float = 150.0) -> DataFrame:
    return selection.uncertainty_gate(Tables(spark, root).detections, radius)


def comet_detections(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return selection.comet_detections(t.detections, t.targets)


def night_detections(spark: SparkSession, root: str, date: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return selection.night_detections(t.detections, t.nights, date)


def detections_with_designation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return selection.detections_with_designation(t.detections, t.targets)


def photometry_detections(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return selection.photometry_detections(t.photometry, t.detections)


# --- report aggregates ------------------------------------------------------

def magnitude_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return aggregates.magnitude_coverage(t.detections, t.targets, t.nights)


def comet_total(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return aggregates.comet_total(t.detections, t.targets)


def mean_magnitude(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return aggregates.mean_magnitude(t.detections, t.targets)


def detection_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return aggregates.detection_counts(t.detections, t.targets)


def outburst_candidates(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    t = Tables(spark, root)
    return aggregates.outburst_candidates(t.photometry, t.detections, threshold=threshold)


def previous_detection(spark: SparkSession, root: str) -> DataFrame:
    return windows.previous_detection(Tables(spark, root).detections)


def uncertainty_rate(spark: SparkSession, root: str) -> DataFrame:
    return windows.uncertainty_rate(Tables(spark, root).detections)


def ephemeris_updates(spark: SparkSession, root: str) -> DataFrame:
    return windows.ephemeris_updates(Tables(spark, root).detections)


def brightest_comets(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    t = Tables(spark, root)
    return ranking.brightest_comets(t.detections, t.targets, k=k)


def best_observed_comets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ranking.best_observed_comets(t.detections, t.targets)


def crowded_exposures(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ranking.crowded_exposures(Tables(spark, root).detections, k)


# --- report assembly --------------------------------------------------------

def report_sections(spark: SparkSession, root: str, base_url: str = report.DEFAULT_BASE_URL) -> DataFrame:
    t = Tables(spark, root)
    return report.report_sections(t.detections, t.targets, t.photometry, t.nights, base_url)


def nightly_summary(spark: SparkSession, root: str, base_url: str = report.DEFAULT_BASE_URL) -> DataFrame:
    t = Tables(spark, root)
    return report.nightly_summary(t.detections, t.targets, t.photometry, t.nights, base_url)


def report_payloads(
    spark: SparkSession, root: str, base_url: str = report.DEFAULT_BASE_URL, product: str = report.DEFAULT_PRODUCT,
    folder: str | None = None,
) -> DataFrame:
    """Every night's chat message, also written as text, a line each, to ``folder``
    (a new run folder by default)."""
    t = Tables(spark, root)
    payloads = report.report_payloads(t.detections, t.targets, t.photometry, t.nights, base_url, product)
    payloads.select("payload").write.mode("errorifexists").text(folder or run_folder(spark, "report-payloads"))
    return payloads


def daily_report(
    spark: SparkSession,
    root: str,
    date: str | None = None,
    base_url: str = report.DEFAULT_BASE_URL,
    product: str = report.DEFAULT_PRODUCT,
    dry_run_folder: str | None = None,
) -> DataFrame:
    """The chat message of one night.  As a dry run it is written as text to
    ``dry_run_folder`` (a new run folder by default) instead of being sent."""
    t = Tables(spark, root)
    payload = report.daily_report(t.detections, t.targets, t.photometry, t.nights, date, base_url, product)
    report.write_payloads(payload, dry_run_folder or run_folder(spark, "daily-report"))
    return payload


# --- search -----------------------------------------------------------------

def search_targets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return search.search_targets(t.pointings, t.ephemerides, t.targets)


def search_single_target(spark: SparkSession, root: str, objid: int = 1) -> DataFrame:
    """A full search for one target (objid 1 by default)."""
    t = Tables(spark, root)
    return search.search_targets(t.pointings, t.ephemerides, t.targets, objids=[objid])


def search_date(spark: SparkSession, root: str, date: str | None = None) -> DataFrame:
    """All targets in one night's exposures; the latest night by default."""
    t = Tables(spark, root)
    night = selection.chosen_night(t.nights, date)
    return search.search_targets(t.pointings, t.ephemerides, t.targets, nights=night)


def undetected_predictions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return residuals.undetected_predictions(t.pointings, t.ephemerides, t.targets, t.detections)


def ephemeris_residuals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return residuals.ephemeris_residuals(t.detections, t.ephemerides, t.targets)


def targets_missing_ephemerides(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return residuals.targets_missing_ephemerides(t.targets, t.detections, t.ephemerides)


def secular_magnitude_fit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return residuals.secular_magnitude_fit(t.photometry, t.detections, t.ephemerides, t.targets)


# --- hygiene and landing checks ---------------------------------------------

def current_photometry(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return hygiene.current_photometry_flagged(t.photometry, t.detections)


def duplicate_designations(spark: SparkSession, root: str) -> DataFrame:
    return hygiene.duplicate_designations(Tables(spark, root).targets)


def validate_detections(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Found observations that break a rule; they become the store's ``quarantine_detections``."""
    t = Tables(spark, root)
    store = Store(spark, store_folder or run_folder(spark, "validate-detections"))
    failing = hygiene.validate_detections(t.detections, t.targets, t.pointings)
    store.publish("quarantine_detections", failing)
    return store.read_published("quarantine_detections", failing.schema)


def orphan_products(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return hygiene.orphan_products(t.photometry, t.images, t.detections)


def late_pointings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return hygiene.late_pointings(t.pointings, t.nights)


def night_exposure_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return hygiene.night_exposure_counts(t.nights, t.pointings)


def field_revisits(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return hygiene.field_revisits(t.pointings, t.nights)


def pending_work(spark: SparkSession, root: str, stage: str | None = None, force: bool = False) -> DataFrame:
    t = Tables(spark, root)
    return hygiene.pending_work(t.detections, t.photometry, t.images, stage, force)


def refresh_scope(
    spark: SparkSession, root: str, nightids: list[int] | None = None, objids: list[int] | None = None
) -> DataFrame:
    """Scope of a refresh; by default after a change of the latest night."""
    t = Tables(spark, root)
    changed_nights = (
        selection.latest_night(t.nights).select("nightid") if nightids is None
        else spark.createDataFrame([(int(n),) for n in nightids], "nightid bigint")
    )
    changed_objids = spark.createDataFrame([(int(o),) for o in (objids or [])], "objid bigint")
    return hygiene.refresh_scope(t.detections, t.nights, changed_nights, changed_objids)


# --- summaries ----------------------------------------------------------------

def target_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return summaries.target_summary(t.detections, t.targets)


def night_activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return summaries.night_activity(t.nights, t.pointings, t.detections, t.targets, t.photometry)


def first_detections(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return summaries.first_detections(t.detections, t.nights)


def detection_cadence(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return summaries.detection_cadence(t.detections, t.nights)


def band_colors(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return summaries.band_colors(t.photometry, t.detections)


def nightly_light_curve(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return summaries.nightly_light_curve(t.photometry, t.detections)


def brightness_residuals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return summaries.brightness_residuals(t.photometry, t.detections)


def approx_comet_total(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return summaries.approx_comet_total(t.detections, t.targets)


def vmag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return summaries.vmag_quantiles(t.detections, t.targets)


# --- images -------------------------------------------------------------------

def extract_cutouts(spark: SparkSession, root: str, size: int = 21) -> DataFrame:
    t = Tables(spark, root)
    return images.extract_cutouts(t.images, t.detections, size)


def reproject_cutouts(spark: SparkSession, root: str, size: int = 21) -> DataFrame:
    t = Tables(spark, root)
    return images.reproject_cutouts(images.extract_cutouts(t.images, t.detections, size))


def nightly_stacks(spark: SparkSession, root: str, size: int = 21) -> DataFrame:
    t = Tables(spark, root)
    return images.nightly_stacks(images.reproject_cutouts(images.extract_cutouts(t.images, t.detections, size)))


def sigma_clipped_stacks(spark: SparkSession, root: str, size: int = 21) -> DataFrame:
    t = Tables(spark, root)
    projected = images.reproject_cutouts(images.extract_cutouts(t.images, t.detections, size))
    return images.sigma_clipped_stacks(projected)


def aperture_photometry(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return images.aperture_photometry(t.images, t.detections)


def stack_photometry(spark: SparkSession, root: str, size: int = 33) -> DataFrame:
    t = Tables(spark, root)
    cutouts = images.extract_cutouts(t.images, t.detections, size, t.night_tiles)
    return images.stack_photometry(images.nightly_stacks(images.reproject_cutouts(cutouts), extra=("zp",)))


def coma_profiles(spark: SparkSession, root: str, size: int = 33, max_error: float = 0.1) -> DataFrame:
    t = Tables(spark, root)
    cutouts = images.extract_cutouts(t.images, t.detections, size, t.night_tiles)
    stacks = images.nightly_stacks(images.reproject_cutouts(cutouts), extra=("zp",))
    measured = cut_lineage(images.stack_photometry(stacks, extra=("pixels",)))
    return activity.coma_profiles(images.radial_profiles(measured, size, max_error=max_error), t.targets)


def image_quality(spark: SparkSession, root: str) -> DataFrame:
    return images.image_quality(Tables(spark, root).images)


def stack_previews(spark: SparkSession, root: str, objid: int | None = None, date: str | None = None) -> DataFrame:
    """Previews of the nightly stacks, for one target and/or one date (all by default)."""
    t = Tables(spark, root)
    stacks = images.nightly_stacks(images.reproject_cutouts(images.extract_cutouts(t.images, t.detections)))
    nights = None if date is None else selection.night_by_date(t.nights, date)
    return images.stack_previews(stacks, objid, nights)


# --- sky and light curves -------------------------------------------------------

def sky_coverage_maps(spark: SparkSession, root: str, nightid: int | None = None) -> DataFrame:
    t = Tables(spark, root)
    nights = None if nightid is None else t.nights.filter(t.nights.nightid == nightid)
    return sky.sky_coverage_maps(t.pointings, t.detections, nights)


def approx_sky_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sky.approx_sky_coverage(t.pointings, t.detections)


def outburst_score(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Score every measurement; the store's photometry gets the new statistics."""
    t = Tables(spark, root)
    store = Store(spark, store_folder or run_folder(spark, "outburst-score"))
    history.rescore(t, store, history.found_history(t, store).select("objid", "nightid").distinct(), ["objid", "nightid"])
    return lightcurves.outburst_score(t.photometry, t.detections, t.nights)


def outburst_episodes(spark: SparkSession, root: str, gap: int = 14) -> DataFrame:
    t = Tables(spark, root)
    return activity.outburst_episodes(t.photometry, t.detections, t.nights, t.targets, gap)


def dust_activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return activity.dust_activity(t.photometry, t.detections, t.ephemerides, t.targets)


def light_curve_periods(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return periods.light_curve_periods(t.photometry, t.detections, t.ephemerides, t.targets)


def light_curve_export(
    spark: SparkSession, root: str, desg: str | None = None, folder: str | None = None
) -> DataFrame:
    """One target's photometry in time order; by default that of objid 1's
    designation.  The curve is also written, sorted, to ``folder`` (a new run
    folder by default)."""
    t = Tables(spark, root)
    wanted = (
        t.targets.filter(t.targets.objid == 1).select("desg") if desg is None
        else spark.createDataFrame([(desg,)], "desg string")
    )
    curve = lightcurves.light_curve(t.targets, t.detections, t.photometry, t.nights, wanted)
    lightcurves.write_light_curve(curve, folder or run_folder(spark, "light-curve"))
    return curve


# --- runs -----------------------------------------------------------------------

def _default_since(tables: Tables) -> dt.datetime:
    """The previous morning's run: 10:02 on the latest night's date."""
    latest = selection.latest_night(tables.nights).first()
    if latest is None:
        return dt.datetime(1970, 1, 1)
    return dt.datetime.combine(latest["date"], dt.time(10, 2))


def daily_search_run(
    spark: SparkSession, root: str, since: dt.datetime | None = None, store_folder: str | None = None
) -> DataFrame:
    """The daily run into ``store_folder`` (a new folder by default)."""
    t = Tables(spark, root)
    store = Store(spark, store_folder or run_folder(spark, "daily-search"))
    return runs.daily_search_run(t, store, since or _default_since(t))


def date_redo_run(
    spark: SparkSession, root: str, date: str | None = None, store_folder: str | None = None
) -> DataFrame:
    """Redo one date (the latest night's by default) into ``store_folder``."""
    t = Tables(spark, root)
    store = Store(spark, store_folder or run_folder(spark, "date-redo"))
    if date is None:
        latest = selection.latest_night(t.nights).first()
        if latest is None:
            return spark.createDataFrame([], schemas.FOUND)
        date = latest["date"].isoformat()
    return runs.date_redo_run(t, store, date)


def target_add_run(spark: SparkSession, root: str, objid: int = 1, store_folder: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    store = Store(spark, store_folder or run_folder(spark, "target-add"))
    return runs.target_add_run(t, store, objid)


def target_update_run(
    spark: SparkSession, root: str, objid: int = 1, limits=None, store_folder: str | None = None
) -> DataFrame:
    t = Tables(spark, root)
    store = Store(spark, store_folder or run_folder(spark, "target-update"))
    return runs.target_update_run(t, store, objid, limits)


def date_rescore_run(spark: SparkSession, root: str, date: str | None = None, store_folder: str | None = None) -> DataFrame:
    """Rescore what a redone date affects; by default the latest date with a complete fortnight after it."""
    t = Tables(spark, root)
    store = Store(spark, store_folder or run_folder(spark, "date-rescore"))
    return upkeep.date_rescore_run(t, store, upkeep.last_complete_date(t) if date is None else selection.as_date(date))


def ephemeris_refresh_run(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return upkeep.ephemeris_refresh_run(t, Store(spark, store_folder or run_folder(spark, "ephemeris-refresh")))


def unfinished_products_run(
    spark: SparkSession, root: str, force: bool = False, store_folder: str | None = None
) -> DataFrame:
    """Make missing products and photometry, or all of them when forced."""
    store = Store(spark, store_folder or run_folder(spark, "unfinished-products"))
    return upkeep.unfinished_products_run(Tables(spark, root), store, dt.datetime.now(), force)


def measure_score_publish_run(
    spark: SparkSession, root: str, force: bool = False, store_folder: str | None = None
) -> DataFrame:
    """Measure what lacks photometry (all when forced), score everything, publish the browse table."""
    store = Store(spark, store_folder or run_folder(spark, "measure-score-publish"))
    return upkeep.measure_score_publish_run(Tables(spark, root), store, dt.datetime.now(), force)


def late_exposures_run(
    spark: SparkSession, root: str, since: dt.datetime | None = None, store_folder: str | None = None
) -> DataFrame:
    """Correct the scores that exposures landed after ``since`` change, with the alerts this raises or withdraws."""
    t = Tables(spark, root)
    store = Store(spark, store_folder or run_folder(spark, "late-exposures"))
    return upkeep.late_exposures_run(t, store, since or _default_since(t))


def forced_photometry_run(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Magnitudes or limits of every target in every exposure that covers it; they
    become the store's ``forced_photometry``."""
    store = Store(spark, store_folder or run_folder(spark, "forced-photometry"))
    return upkeep.forced_photometry_run(Tables(spark, root), store)


def target_merge_run(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Merge catalogue entries of the same body; see ``plans.merging``."""
    store = Store(spark, store_folder or run_folder(spark, "target-merge"))
    return merging.target_merge_run(Tables(spark, root), store)


def browse_snapshot_rebuild(spark: SparkSession, root: str, store_folder: str | None = None) -> DataFrame:
    """Rebuild and publish the browse snapshot; returns the published rows."""
    t = Tables(spark, root)
    store = Store(spark, store_folder or run_folder(spark, "snapshot"))
    return snapshot.rebuild_snapshot(store, snapshot.browse_snapshot(t.detections, t.targets, t.nights, t.photometry))


def ingest_pointings(spark: SparkSession, root: str, date: str | None = None, store_folder: str | None = None) -> DataFrame:
    """Load landed pointings (one night or all) into the store's exposure table."""
    t = Tables(spark, root)
    store = Store(spark, store_folder or run_folder(spark, "ingest-pointings"))
    loaded = None if date is None else selection.night_by_date(t.nights, date).select("nightid")
    current, quarantine = ingest.ingest_pointings(t.pointings, t.nights, loaded)
    # every loaded night is replaced, also one whose rows were all invalid
    nights = loaded if loaded is not None else t.pointings.select("nightid").distinct()
    store.replace_nights("quarantine_pointings", quarantine, nights)
    store.replace_nights("pointings", current, nights)
    return store.read("pointings", schemas.POINTINGS).select(*ingest.POINTING_COLUMNS)


def ingest_ephemerides(
    spark: SparkSession, root: str, start: dt.date = ingest.EPHEMERIS_START, stop: dt.date = ingest.EPHEMERIS_STOP,
    objids: list[int] | None = None, store_folder: str | None = None,
) -> DataFrame:
    """Upsert landed ephemerides into the store's table; returns the merged rows
    of the range."""
    t = Tables(spark, root)
    store = Store(spark, store_folder or run_folder(spark, "ingest-ephemerides"))
    new_rows = ingest.ingest_ephemerides(t.ephemerides, t.targets, start, stop, objids).persist()
    ingest.merge_ephemerides(store, new_rows)
    return store.read_published("ephemerides", schemas.EPHEMERIDES).join(new_rows.select("objid", "jd"), ["objid", "jd"], "left_semi")


def purge_targets(spark: SparkSession, root: str, objids: list[int] | None = None, store_folder: str | None = None) -> DataFrame:
    """Remove targets' ephemeris and found rows (none by default) from the store,
    which is filled from the landed tables first if it is new; returns the
    remaining found rows."""
    t = Tables(spark, root)
    store = Store(spark, store_folder or run_folder(spark, "purge"))
    drop = spark.createDataFrame([(int(o),) for o in (objids or [])], "objid bigint")
    if not store.has_nights("detections"):
        _, keep = hygiene.purge_targets(t.ephemerides, t.detections, drop)
        store.replace_nights("detections", keep, t.detections.select("nightid"))
    else:
        store.merge_nights("detections", schemas.DETECTIONS, spark.createDataFrame([], schemas.DETECTIONS), drop, ["objid"])
    landed = t.ephemerides.distinct().join(drop, "objid", "left_anti")
    ingest.merge_ephemerides(store, landed.limit(0) if store.has_published("ephemerides") else landed, drop)
    return store.read("detections", schemas.DETECTIONS).select(*selection.DETECTION_COLUMNS)


# --- survey efficiency and motion ---------------------------------------------

def night_completeness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return residuals.night_completeness(t.pointings, t.ephemerides, t.targets, t.detections, t.nights)


def rate_of_motion(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return residuals.rate_of_motion(t.ephemerides, t.targets, t.nights)


def outburst_followup(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    t = Tables(spark, root)
    due = lightcurves.followup_nights(t.photometry, t.detections, t.nights, threshold)
    pairs = due.select("objid", "next_nightid").withColumnRenamed("next_nightid", "nightid")
    found = search.search_targets(t.pointings, t.ephemerides, t.targets, pairs=pairs)
    return lightcurves.outburst_followup(t.photometry, t.detections, t.nights, found, threshold)
