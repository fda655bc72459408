"""Stored tables written by the runs.

Two kinds of table:

* night-partitioned tables (``nightid=...`` folders), rewritten one night at a
  time with Spark's dynamic partition overwrite, so a run touches only the
  nights it recomputed.  Each rewritten night also gets one marker row
  (``_live`` false, other columns NULL), so a night whose new content is empty
  still replaces its old files; readers drop the markers;
* versioned tables, written whole to a new version folder; a small manifest
  row is appended only after the data write succeeded, and readers take the
  newest listed version, so a failed rebuild leaves the previous one readable.
  Such a table can also be published in parts, each with versions of its own, so
  that a change writes only the parts it touches.

A run that rewrites rows it has just read cuts the lineage with
``checkpoint()`` (into the shared ``spark.checkpoint.dir``) first; frames that
are only reused by several writes are persisted instead.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from cometlens.config import checkpoint_root

# Column telling real rows (true) from night markers (false).
LIVE = "_live"

# Column naming a row's part in the folders of a table published in parts.
PART = "_part"

MANIFEST = "version string, path string, part bigint"

# Finished stages of runs.
STAGES = StructType([StructField("run", StringType()), StructField("stage", StringType()), StructField("at", LongType())])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a frame reading it.

    Needed before rewriting a table the frame was read from.  The frame is
    cached first, so the checkpoint does not compute it a second time.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint()
    cached.unpersist()
    return out


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _new_version(table_dir: str) -> tuple[str, str]:
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
    return version, f"{table_dir}/versions/{version}"


def _list_versions(spark: SparkSession, table_dir: str, rows: list[tuple]) -> None:
    """Make complete versions visible to readers, all at once."""
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").json(f"{table_dir}/manifest")


def publish_version(df: DataFrame, table_dir: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a new version of a versioned table and list it.

    Rows of a partitioned table are gathered by partition first, so that not every
    task writes a file to every partition.
    """
    version, path = _new_version(table_dir)
    if partition_by:
        df.hint("rebalance", partition_by).write.mode("errorifexists").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    _list_versions(df.sparkSession, table_dir, [(version, path, None)])
    return path


def published_paths(spark: SparkSession, table_dir: str) -> dict[int | None, str | None]:
    """Folder of each part's newest complete version; a table published whole is one part, None.

    Parts that became empty have no folder.
    """
    try:
        manifest = spark.read.schema(MANIFEST).json(f"{table_dir}/manifest")
    except AnalysisException:
        return {}
    return {r.part: r.path for r in manifest.groupBy("part").agg(F.max_by("path", "version").alias("path")).collect()}


def read_published(spark: SparkSession, table_dir: str, schema: StructType, parts: list[int] | None = None) -> DataFrame:
    """The published rows, of the listed parts only if any are listed."""
    folders = published_paths(spark, table_dir)
    paths = [path for part, path in folders.items() if path and (parts is None or part in parts)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


class Store:
    """The tables a run writes, under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        checkpoint_root(spark)

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def new_folder(self, name: str) -> str:
        """A folder nobody has used yet, for a set of tables that belong together."""
        return f"{self.table_path(name)}/{uuid.uuid4().hex}"

    def read(self, name: str, schema: StructType) -> DataFrame:
        """The live rows of a night-partitioned table (empty before the first write)."""
        stored = StructType(schema.fields + [StructField(LIVE, BooleanType())])
        df = _read_or_empty(self.spark, self.table_path(name), stored)
        return df.filter(F.col(LIVE)).select(*schema.fieldNames())

    def has_nights(self, name: str) -> bool:
        """Whether a night-partitioned table was ever written, even if it is empty now."""
        return not _read_or_empty(self.spark, self.table_path(name), StructType([StructField(LIVE, BooleanType())])).isEmpty()

    def read_batches(self, name: str, schema: StructType) -> DataFrame:
        """All rows of a table written as one folder per stream batch."""
        return _read_or_empty(self.spark, self.table_path(name), schema)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a small table that is only ever added to."""
        df.coalesce(1).write.mode("append").parquet(self.table_path(name))

    def resume(self, run: str) -> Callable[[str, Callable[[], object]], None]:
        """Begin a run, or go on with it if it was stopped.

        Returns a function that does one named stage, unless the stopped run had
        finished it.  The stage ``"end"`` closes the run, so the next one with this
        name does all its stages again.
        """
        noted = self.read_batches("stages", STAGES).where(F.col("run") == run)
        last_end = noted.where("stage = 'end'").agg(F.coalesce(F.max("at"), F.lit(0))).first()[0]
        finished = {r.stage for r in noted.where(F.col("at") > last_end).collect()}

        def stage(name: str, work: Callable[[], object] = lambda: None) -> None:
            if name not in finished:
                work()
                self.append("stages", self.spark.createDataFrame([(run, name, time.time_ns())], STAGES))

        return stage

    def replace_nights(self, name: str, df: DataFrame, nights: DataFrame | None = None) -> None:
        """Replace the ``nightid`` partitions present in ``df`` and in ``nights``.

        Nights listed in ``nights`` are rewritten even when ``df`` has no row
        for them, which empties them.  Other nights stay as they were.
        """
        rows = df.withColumn(LIVE, F.lit(True))
        if nights is not None:
            markers = nights.select("nightid").distinct().select(
                *[
                    F.col("nightid") if f.name == "nightid" else F.lit(None).cast(f.dataType).alias(f.name)
                    for f in df.schema.fields
                ],
                F.lit(False).alias(LIVE),
            )
            rows = rows.unionByName(markers)
        # Adaptive execution gathers each night in few files and spreads a large
        # one over several tasks.
        (
            rows.hint("rebalance", "nightid")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("nightid")
            .parquet(self.table_path(name))
        )

    def merge_nights(self, name: str, schema: StructType, new_rows: DataFrame, drop: DataFrame, keys: list[str]) -> None:
        """Drop the stored rows matching ``drop`` on ``keys``, add ``new_rows``.

        Only nights holding a dropped or a new row are rewritten.
        """
        old = self.read(name, schema)
        stale = old.join(drop, keys, "left_semi")
        affected = new_rows.select("nightid").unionByName(stale.select("nightid")).distinct()
        kept = old.join(affected, "nightid", "left_semi").join(drop, keys, "left_anti")
        affected = cut_lineage(affected)
        merged = cut_lineage(kept.unionByName(new_rows.select(*old.columns)))
        self.replace_nights(name, merged, affected)

    def publish(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        return publish_version(df, self.table_path(name), partition_by)

    def publish_parts(self, name: str, df: DataFrame, part: Column, parts: list[int]) -> None:
        """Replace the listed parts of a table by the rows of ``df``; other parts stay as they are.

        ``part`` gives the part of each row, one of ``parts``.  A listed part without
        rows becomes empty.  The manifest is read whole, so the number of parts should be fixed.
        """
        if not parts:
            return
        version, path = _new_version(self.table_path(name))
        df.withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).parquet(path)
        written = _read_or_empty(self.spark, path, StructType([StructField(PART, LongType())]))
        filled = {r[0] for r in written.distinct().collect()}
        _list_versions(self.spark, self.table_path(name), [(version, f"{path}/{PART}={p}" if p in filled else None, p) for p in parts])

    def read_published(self, name: str, schema: StructType, parts: list[int] | None = None) -> DataFrame:
        return read_published(self.spark, self.table_path(name), schema, parts)

    def has_published(self, name: str) -> bool:
        return bool(published_paths(self.spark, self.table_path(name)))
