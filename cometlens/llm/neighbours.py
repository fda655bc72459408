"""Nearest neighbours by cosine, with randomly rotated one-bit codes.

Every vector is rotated by one fixed random rotation and kept as the signs of its
components plus one correction scalar.  Signs and scalar estimate an inner product
with a known error bound, so only vectors whose bound reaches the best found so
far are compared exactly.

Vectors and queries are dealt into blocks of bounded size, and each block of
vectors meets each block of queries in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cometlens.llm.tables import stored

VECTOR_BLOCK = 8192
QUERY_BLOCK = 1024

# Width of the error bound, in standard deviations of the estimate.
BOUND = 3.0


def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and each vector's inner product with its own code."""
    dims = vectors.shape[1]
    turned = vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None] @ rotation(dims)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(dims)


def estimate(codes: np.ndarray, own: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines, one row per query, and the error bound of each vector."""
    dims = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dims).astype(np.float32) * 2 - 1
    turned = (queries / np.sqrt((queries * queries).sum(axis=1))[:, None] @ rotation(dims)).astype(np.float32)
    return turned @ signs.T / (np.sqrt(dims) * own), BOUND * np.sqrt(np.maximum(0, 1 - own**2)) / own / np.sqrt(max(1, dims - 1))


def search_block(ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, own: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """The ``k`` nearest vectors of one block for each query: rows of query id, vector id and cosine."""
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    for first in range(0, len(queries), 128):
        guesses, bound = estimate(codes, own, queries[first : first + 128])
        for query_id, query, guess in zip(query_ids[first:], queries[first : first + 128], guesses):
            guess[ids == query_id] = -np.inf

            def cosine(rows):
                return (vectors[rows] * query).sum(axis=1) / (lengths[rows] * np.sqrt((query * query).sum()))

            best = np.argpartition(-guess, min(k, len(guess)) - 1)[:k]
            reach = cosine(best).min() if len(best) == k and np.isfinite(guess[best]).all() else -np.inf
            near = np.flatnonzero((guess + bound >= reach - 1e-9) & (guess > -np.inf))
            near = np.union1d(near, best[np.isfinite(guess[best])])
            scores = cosine(near)
            for i in np.lexsort((ids[near], -scores))[:k]:
                yield int(query_id), int(ids[near[i]]), float(scores[i])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, vector_block: int = VECTOR_BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries``, a row with the query's id left out.

    Both have ``vec_id`` and ``embedding``; other columns are ignored.  Vectors
    that are null, empty or zero, or hold a null or non-finite component, take no
    part, nor do rows without ``vec_id``; only vectors with as many components are compared.  Equal cosines
    are ordered by ``vec_id``.  Repeated rows count as rows.  An empty table gives
    an empty result.

    Returns ``query_id, rank`` (from 1), ``vec_id, score`` (the exact cosine).
    """
    usable = F.forall("embedding", lambda x: F.coalesce((x > float("-inf")) & (x < float("inf")), F.lit(False))) & F.exists("embedding", lambda x: x != 0)

    def dealt(rows: DataFrame, block: int, name: str) -> tuple[DataFrame, int]:
        rows = rows.where(usable & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("dims"))
        blocks = -(-rows.count() // block) or 1
        return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")), blocks

    @F.pandas_udf("code binary, own double")
    def coded(embeddings: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"code": [b""] * len(embeddings), "own": np.ones(len(embeddings))})
        for _, rows in embeddings.reset_index(drop=True).groupby(embeddings.map(len).to_numpy()):
            codes, own = encode(np.stack(rows))
            out.loc[rows.index, "code"] = pd.Series([c.tobytes() for c in codes], rows.index)
            out.loc[rows.index, "own"] = own
        return out

    rows, vector_blocks = dealt(vectors, vector_block, "vector_block")
    asked, query_blocks = dealt(queries, query_block, "query_block")
    index = stored(rows.withColumn("c", coded("embedding")).select("vec_id", "embedding", "dims", "vector_block", "c.*"), "vector-codes")
    every = lambda blocks, name: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias(name)
    cell = ["dims", "vector_block", "query_block"]

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            codes = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1)
            found = search_block(rows["vec_id"].to_numpy(), np.stack(rows["embedding"]), codes, rows["own"].to_numpy(), asked["vec_id"].to_numpy(), np.stack(asked["embedding"]), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = (
        index.select("*", every(query_blocks, "query_block"))
        .groupBy(*cell)
        .cogroup(asked.select("*", every(vector_blocks, "vector_block")).groupBy(*cell))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
