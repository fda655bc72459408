"""Declared schemas of the survey tables.  Scans never infer a schema."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TARGETS = _schema(("objid", LongType()), ("desg", StringType()), ("added_at", TimestampNTZType()))

NIGHTS = _schema(("nightid", LongType()), ("date", DateType()), ("exposures", LongType()))

POINTINGS = _schema(
    ("pid", LongType()),
    ("nightid", LongType()),
    ("obsjd", DoubleType()),
    ("ra", DoubleType()),
    ("dec", DoubleType()),
    ("radius", DoubleType()),
    ("band", StringType()),
    ("field", IntegerType()),
    ("seeing", DoubleType()),
    ("maglimit", DoubleType()),
    ("ingested_at", TimestampNTZType()),
)

EPHEMERIDES = _schema(
    ("objid", LongType()),
    ("jd", DoubleType()),
    ("ra", DoubleType()),
    ("dec", DoubleType()),
    ("delta", DoubleType()),
    ("rh", DoubleType()),
    ("vmag", DoubleType()),
    ("ra3sig", DoubleType()),
    ("dec3sig", DoubleType()),
    ("sun_angle", DoubleType()),
    ("computed_at", TimestampNTZType()),
)

DETECTIONS = _schema(
    ("foundid", LongType()),
    ("objid", LongType()),
    ("pid", LongType()),
    ("nightid", LongType()),
    ("obsjd", DoubleType()),
    ("ra", DoubleType()),
    ("dec", DoubleType()),
    ("vmag", DoubleType()),
    ("ra3sig", DoubleType()),
    ("dec3sig", DoubleType()),
    ("sun_angle", DoubleType()),
    ("band", StringType()),
    ("found_at", TimestampNTZType()),
)

PHOTOMETRY = _schema(
    ("foundid", LongType()),
    ("measured_at", TimestampNTZType()),
    ("radius", DoubleType()),
    ("flux", DoubleType()),
    ("mag", DoubleType()),
    ("mag_err", DoubleType()),
    ("ostat", DoubleType()),
    ("flag", IntegerType()),
)

IMAGES = _schema(
    ("pid", LongType()),
    ("path", StringType()),
    ("ra", DoubleType()),
    ("dec", DoubleType()),
    ("deg_per_px", DoubleType()),
    ("zp", DoubleType()),
    ("band", StringType()),
    ("width", IntegerType()),
    ("height", IntegerType()),
    ("pixels", ArrayType(DoubleType(), True)),
    ("downloaded_at", TimestampNTZType()),
)

# Tiles cut for one body; several can belong to an exposure.
NIGHT_TILES = StructType([StructField("tileid", LongType()), StructField("objid", LongType()), *IMAGES.fields])

# First alert per (nightid, objid) raised by the outburst stream.
ALERTS = _schema(("nightid", LongType()), ("objid", LongType()), ("alert_at", TimestampNTZType()))

# Found rows produced by the search, keyed by (objid, pid).
FOUND = _schema(
    ("foundid", LongType()),
    ("objid", LongType()),
    ("pid", LongType()),
    ("nightid", LongType()),
    ("obsjd", DoubleType()),
    ("band", StringType()),
    ("ra", DoubleType()),
    ("dec", DoubleType()),
    ("separation", DoubleType()),
    ("vmag", DoubleType()),
    ("ra3sig", DoubleType()),
    ("dec3sig", DoubleType()),
)

TABLES = {
    "targets": TARGETS,
    "nights": NIGHTS,
    "pointings": POINTINGS,
    "ephemerides": EPHEMERIDES,
    "detections": DETECTIONS,
    "photometry": PHOTOMETRY,
    "images": IMAGES,
    "night_tiles": NIGHT_TILES,
}

__all__ = [
    "TABLES",
    "TARGETS",
    "NIGHTS",
    "POINTINGS",
    "EPHEMERIDES",
    "DETECTIONS",
    "PHOTOMETRY",
    "IMAGES",
    "NIGHT_TILES",
    "FOUND",
    "ALERTS",
]
