"""Typed scans of the survey tables and their current, de-duplicated forms.

Landed tables carry repeats and revisions.  The functions here give the view
every operator works from:

* detections: rows sharing a ``foundid`` are copies, so one row per foundid;
* pointings: the latest delivery (``ingested_at``) of each exposure;
* ephemerides: the newest computation (``computed_at``) per (objid, jd);
* photometry: the latest measurement (``measured_at``) per foundid.

All of them shuffle on a key that is close to unique, so a hot target or field
does not concentrate work in one task; later aggregations combine map-side.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cometlens.sources.schemas import TABLES


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{root}/{name}.parquet")


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` value.

    Rows tied on key and order are copies of one delivery, so the pick
    among them does not matter.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def distinct_detections(detections: DataFrame) -> DataFrame:
    """One row per foundid; repeated rows of a foundid are exact copies."""
    return detections.dropDuplicates(["foundid"])


def current_pointings(pointings: DataFrame) -> DataFrame:
    """The latest delivery of each exposure."""
    return latest_per_key(pointings, ["pid"], "ingested_at")


def current_pointings_of(pointings: DataFrame, nights: DataFrame) -> DataFrame:
    """The exposures whose latest delivery lies in ``nights``.

    An exposure can move to another night.  So the latest delivery is chosen among
    all rows of every exposure that was ever delivered for these nights.
    """
    nights = nights.select("nightid")
    seen = pointings.join(nights, "nightid", "left_semi").select("pid").distinct()
    return current_pointings(pointings.join(seen, "pid", "left_semi")).join(nights, "nightid", "left_semi")


def current_ephemerides(ephemerides: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """The newest computation per (objid, jd), for catalogued targets only."""
    if targets is not None:
        ephemerides = ephemerides.join(targets.select("objid"), "objid", "left_semi")
    return latest_per_key(ephemerides, ["objid", "jd"], "computed_at")


def current_photometry(photometry: DataFrame) -> DataFrame:
    """The measurement in force for each foundid: the latest ``measured_at``."""
    return latest_per_key(photometry, ["foundid"], "measured_at")


class Tables:
    """Lazy, typed handles on the tables stored under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def scan(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.root, name)

    @cached_property
    def targets(self) -> DataFrame:
        return self.scan("targets")

    @cached_property
    def nights(self) -> DataFrame:
        return self.scan("nights")

    @cached_property
    def pointings(self) -> DataFrame:
        return self.scan("pointings")

    @cached_property
    def ephemerides(self) -> DataFrame:
        return self.scan("ephemerides")

    @cached_property
    def detections(self) -> DataFrame:
        return self.scan("detections")

    @cached_property
    def photometry(self) -> DataFrame:
        return self.scan("photometry")

    @cached_property
    def images(self) -> DataFrame:
        return self.scan("images")

    @cached_property
    def night_tiles(self) -> DataFrame:
        return self.scan("night_tiles")
