"""From raw documents to packed training sequences.

Each stage takes a session, the documents its predecessor kept and the folder of
the tables, and returns a DataFrame that is written before the next stage reads
it.  All stages but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cometlens.llm.exact_dedup import exact_duplicates
from cometlens.llm.jobs import tokenizer_file
from cometlens.llm.language import with_known_language
from cometlens.llm.mixing import mixed_documents
from cometlens.llm.packing import pack_documents
from cometlens.llm.simhash import near_duplicates
from cometlens.llm.tables import read_table, stored, with_texts


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters or in no recognisable language."""
    return with_known_language(docs)


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of equal texts; rows given twice count once."""
    return with_texts(docs, exact_duplicates(docs).where("kept")).dropDuplicates(["doc_id", "text"])


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one text of each group of near-duplicates, that of the smallest document id."""
    return with_texts(docs, near_duplicates(docs).where("kept"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, in training order."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the token ids of all documents into sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    rows = read_table(spark, root, "documents")
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, root), name.replace(" ", "-"))
    return rows
