"""Near-duplicate documents by SimHash fingerprints.

Links are pairs of fingerprints within a few bits.  If ``d`` bits may differ and
the 64 bits are cut into ``d + 2`` groups, at least two groups are equal, so
every linked pair meets in a shard keyed by two groups.  A shard that outgrows
``SHARD_ROWS`` is cut by Hamming distance to a vantage point; by the triangle
inequality only pieces whose distances differ by at most ``d`` can hold links,
and only those are compared.  Within a task, a vantage-point tree finds the
neighbours, and links are returned as a spanning forest, not as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cometlens.llm.components import component_roots
from cometlens.llm.tables import stored

SEED = 42
SHINGLE = 4
MAX_BITS = 4

# Shards with more fingerprints are cut into pieces of about this size.
SHARD_ROWS = 8192
LEAF = 2048
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1).tolist()[min(shingle, len(words)) - 1 :]
    joined = b" ".join(words)
    ones, total = np.zeros(64, np.int64), len(ends)
    for i in range(0, total, BLOCK):
        parts = [joined[s:e] for s, e in zip(starts[i : i + BLOCK], ends[i : i + BLOCK])]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64, len(parts))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


class VantageTree:
    """Fingerprints arranged by Hamming distance to vantage points."""

    def __init__(self, codes: np.ndarray, rows: np.ndarray | None = None):
        self.rows = np.arange(len(codes)) if rows is None else rows
        self.codes = codes
        self.near = None
        if len(codes) > LEAF:
            apart = np.bitwise_count(codes ^ codes[0])
            radius = np.median(apart)
            inside = apart <= radius
            if not inside.all():
                self.vantage, self.radius = codes[0], radius
                self.near = VantageTree(codes[inside], self.rows[inside])
                self.far = VantageTree(codes[~inside], self.rows[~inside])

    def within(self, code: np.uint64, bits: int) -> Iterator[np.ndarray]:
        """Row numbers of the fingerprints within ``bits`` of ``code``."""
        if self.near is None:
            yield self.rows[np.bitwise_count(self.codes ^ code) <= bits]
            return
        apart = int(np.bitwise_count(self.vantage ^ code))
        if apart - bits <= self.radius:
            yield from self.near.within(code, bits)
        if apart + bits > self.radius:
            yield from self.far.within(code, bits)


def spanning_links(codes: np.ndarray, nodes: np.ndarray, bits: int) -> tuple[list, list]:
    """Links that connect the same nodes as all pairs within ``bits`` do, at most one per node."""
    tree, new, one, two = VantageTree(codes), np.ones(len(codes), bool), [], []
    for first in range(len(codes)):
        if not new[first]:
            continue
        new[first] = False
        reached = [first]
        while reached:
            for found in tree.within(codes[reached.pop()], bits):
                found = found[new[found]]
                new[found] = False
                reached.extend(found.tolist())
                one.extend(repeat(int(nodes[first]), len(found)))
                two.extend(nodes[found].tolist())
    return one, two


def _shard_links(batches: Iterator[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """Links within each shard of a partition that is sorted by shard."""
    rest = None

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        shard, codes, nodes = (rows[c].to_numpy() for c in ("shard", "code", "node"))
        codes = codes.view(np.uint64)
        cuts = np.flatnonzero(np.diff(shard)) + 1
        starts, sizes = np.concatenate(([0], cuts)), np.diff(np.concatenate(([0], cuts, [len(shard)])))
        one, two = [], []
        # Small shards are compared all at once, neighbour by neighbour.
        small = np.repeat(sizes <= 16, sizes)
        for k in range(1, min(16, len(shard))):
            hit = np.flatnonzero((shard[k:] == shard[:-k]) & small[k:] & (np.bitwise_count(codes[k:] ^ codes[:-k]) <= bits))
            one.extend(nodes[hit].tolist())
            two.extend(nodes[hit + k].tolist())
        for start, size in zip(starts[sizes > 16], sizes[sizes > 16]):
            a, b = spanning_links(codes[start : start + size], nodes[start : start + size], bits)
            one += a
            two += b
        return pd.DataFrame({"one": one, "two": two}, dtype="int64")

    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rows["shard"].to_numpy() == rows["shard"].iat[-1] if len(rows) else np.zeros(0, bool)
        rest = rows[last]
        if not last.all():
            yield linked(rows[~last])
    if rest is not None and len(rest):
        yield linked(rest)


def _bit_groups(bits: int) -> list[int]:
    """Masks of every two of ``bits + 2`` groups of bits, as signed 64-bit numbers."""
    edges = np.linspace(0, 64, bits + 3).astype(int)
    groups = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(groups, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(codes: DataFrame, bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links among distinct fingerprints within ``bits`` of each other.

    ``codes`` has ``node`` and ``code``.  Returns ``one, two``: enough links to
    connect whatever all pairs would connect.
    """
    masks = F.array(*(F.struct(F.lit(i).alias("band"), F.lit(m).alias("mask")) for i, m in enumerate(_bit_groups(bits))))
    keyed = codes.select("node", "code", F.explode(masks).alias("m")).select(
        "node", "code", F.xxhash64("m.band", F.col("code").bitwiseAND(F.col("m.mask"))).alias("shard")
    )
    crowded = stored(
        keyed.groupBy("shard").agg(F.count("*").alias("size"), F.min("code").alias("vantage")).where(F.col("size") > shard_rows), "crowded-shards"
    )
    shards = keyed
    if not crowded.isEmpty():
        shards = keyed.join(crowded, "shard", "left_anti").unionByName(_cut_by_distance(keyed.join(crowded, "shard"), bits, shard_rows))
    shards = shards.repartition("shard").sortWithinPartitions("shard")
    return shards.mapInPandas(lambda batches: _shard_links(batches, bits), "one long, two long").distinct()


def _cut_by_distance(rows: DataFrame, bits: int, piece_rows: int) -> DataFrame:
    """Give each row of a crowded shard a copy for every pair of pieces in which it may have links."""
    rows = rows.withColumn("ring", F.bit_count(F.col("code").bitwiseXOR(F.col("vantage"))))
    rings = rows.groupBy("shard", "ring").agg(F.ceil(F.count("*") / (piece_rows // 2)).cast("int").alias("pieces"))
    rows = rows.join(rings, ["shard", "ring"]).withColumn("piece", F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int"))
    others = rings.select("shard", F.col("ring").alias("other_ring"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other_piece"))
    pairs = rows.join(others, "shard").where(F.abs(F.col("ring") - F.col("other_ring")) <= bits)
    own, other = F.struct("ring", "piece"), F.struct(F.col("other_ring").alias("ring"), F.col("other_piece").alias("piece"))
    return pairs.select("node", "code", F.xxhash64("shard", F.least(own, other), F.greatest(own, other)).alias("shard"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Group documents whose fingerprints are linked within ``bits`` bits, directly or through others.

    Reads ``doc_id`` and ``text`` and ignores other columns.  ASCII letters are
    lower-cased; words are split at white space, in texts of any length.  Null,
    empty and blank texts have fingerprint 0 and are linked like any other.  Rows
    that repeat a ``doc_id`` each get the result of their own text, and rows
    without ``doc_id`` are linked too.  An empty table gives an empty result.

    Returns ``doc_id, fingerprint`` (16 hex digits), ``component_id``, the smallest
    ``doc_id`` of the group (null if none has one), ``text_hash``, and ``kept``,
    true for one text of each group: that of ``component_id``.
    """
    fingerprints = F.pandas_udf(
        lambda texts: pd.Series(np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts)).view(np.int64)), "long"
    )
    prints = stored(docs.select("doc_id", fingerprints("text").alias("code"), F.xxhash64("text").alias("text_hash")), "fingerprints")
    row = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    codes = stored(prints.groupBy("code").agg(F.min(row).alias("first")), "distinct-fingerprints")
    roots = stored(component_roots(near_links(codes.select("code", F.col("code").alias("node")), bits, shard_rows)), "fingerprint-groups")
    linked = codes.join(roots.union(roots.select("root", "root").distinct()), F.col("code") == F.col("node"))
    firsts = linked.groupBy("root").agg(F.min("first").alias("group_first"))
    linked = linked.join(firsts, "root").select("code", "group_first")
    groups = codes.join(linked, "code", "left").select("code", F.coalesce("group_first", "first").alias("first"))
    return prints.join(groups, "code").select(
        "doc_id",
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        "text_hash",
        row.eqNullSafe(F.col("first")).alias("kept"),
    )
