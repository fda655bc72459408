"""The corpus jobs: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cometlens.llm.exact_dedup import exact_duplicates
from cometlens.llm.language import identify_languages
from cometlens.llm.license_scan import license_report
from cometlens.llm.mixing import curriculum_mix
from cometlens.llm.neighbours import nearest_neighbours
from cometlens.llm.packing import pack_documents
from cometlens.llm.personal_data import KINDS, digest, personal_data
from cometlens.llm.quality import quality_verdicts
from cometlens.llm.repeats import remove_repeats
from cometlens.llm.simhash import near_duplicates
from cometlens.llm.tables import read_table
from cometlens.llm.token_matrix import token_windows
from cometlens.llm.vector_codes import vector_codes


def tokenizer_file() -> str:
    """The vocabulary used by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_token_matrices(spark: SparkSession, root: str) -> DataFrame:
    """Windows of token ids with segment boundaries and positions, over all documents."""
    return token_windows(read_table(spark, root, "documents"), tokenizer_file())


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document, counts and places of personal data."""
    found = personal_data(read_table(spark, root, "documents"))
    base = KINDS[:4]
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(digest(of(*base)), 256).alias("base_sha256"),
        digest(F.col("found")).alias("spans"),
        F.array_max(F.transform("found", lambda s: s["score"])).alias("top_score"),
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Per document, licence and rights notices."""
    return license_report(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, what is left once passages that occur elsewhere are removed."""
    return remove_repeats(read_table(spark, root, "documents"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the packed sequences."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file())


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the training mix takes, in training order."""
    return curriculum_mix(read_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "first_position")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of equal texts and the one that stays."""
    return exact_duplicates(read_table(spark, root, "documents"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's predicted language."""
    return identify_languages(read_table(spark, root, "documents"))


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding as four codebook numbers, with its error and that of its label."""
    return vector_codes(read_table(spark, root, "embeddings"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality counts and whether it is kept."""
    return quality_verdicts(read_table(spark, root, "documents"))
