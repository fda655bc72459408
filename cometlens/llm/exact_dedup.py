"""Exact duplicates: texts that are equal once white space is removed.

Rows meet by a 128-bit hash of the normalised text.  Each hash group also keeps
its smallest and largest text; if the two differ, different texts share the
hash, and that group is split again by the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cometlens.llm.tables import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _order() -> Column:
    """The row that stays is the first of its group in this order."""
    return F.struct((-F.col("chars")).alias("shorter"), F.isnull("doc_id").alias("nameless"), F.col("doc_id"), F.col("text_hash"))


def _groups(rows: DataFrame, *keys: str) -> DataFrame:
    """Per key: its size, the row that stays, and whether its texts differ."""
    return rows.groupBy(*keys).agg(
        F.count("*").alias("group_size"),
        F.min(_order()).alias("keep"),
        (F.min("body") != F.max("body")).alias("differs"),
    )


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Group documents with equal normalised text and choose the one that stays.

    Reads ``doc_id`` and ``text`` and ignores other columns.  A null text counts
    as empty; texts may be of any length.  Of equal texts the row with the most
    characters stays, then the smallest ``doc_id``; a row without one comes last.
    Only rows that repeat both ``doc_id`` and text share one verdict.  An empty
    table gives an empty result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, text_hash``, one row
    per row.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.length(text).alias("chars"), F.regexp_replace(text, WHITE_SPACE, "").alias("body"))
    rows = rows.withColumn("content", content_hash(F.col("body")))
    groups = stored(_groups(rows, "content"), "exact-groups")

    rows = rows.withColumn("text_sha256", F.sha2("body", 256))
    found = rows.drop("body").join(groups.where(~F.col("differs")), "content")
    mixed = groups.where("differs").select("content")
    if not mixed.isEmpty():
        clashing = rows.join(mixed, "content", "left_semi")
        found = found.unionByName(clashing.join(_groups(clashing, "content", "body"), ["content", "body"]).drop("body"))
    return found.select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        _order().eqNullSafe(F.col("keep")).alias("kept"),
        "text_sha256",
        "text_hash",
    )
