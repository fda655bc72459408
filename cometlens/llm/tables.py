"""Reading the corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cometlens.config import run_folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def with_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and text are in ``wanted``, which has ``doc_id`` and ``text_hash``.

    Null counts as an id.  Texts that share a ``doc_id`` are told apart.
    """
    wanted = wanted.select(F.col("doc_id").alias("wanted_id"), F.col("text_hash").alias("wanted_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("wanted_id")) & (F.xxhash64("text") == F.col("wanted_hash"))
    return docs.join(wanted, same, "left_semi")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and read it from there.

    Later stages then neither recompute it nor depend on the executors that did.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
