"""Removal of passages of at least ``LENGTH`` bytes that also start anywhere else.

1. Every place where such a passage can start is assigned to its anchor: the
   rarest-looking ``GRAM`` bytes inside the passage, chosen by hash.  Equal
   passages have equal anchors, and neighbouring places mostly share one, so a
   text becomes a few runs of places.
2. Runs that are equal as a whole repeat throughout; counting their hashes finds
   them.  Most repeated text ends here.
3. Runs that share an anchor but differ, as at the edges of a copied passage, are
   compared exactly: their bytes go to the task of their anchor, where shards of
   them are turned into Burrows-Wheeler transforms and merged.  Places in one
   group of ``LENGTH / STEP`` equal symbols start equal passages.
4. The runs around a very common passage are too many for one task.  They are cut
   into ever shorter pieces by distance to the anchor, and equal pieces are counted
   like whole runs, down to single places; nothing is gathered.
5. Each document drops the bytes that its repeated places cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cometlens.llm.interleave import STEP, merge, transform
from cometlens.llm.tables import stored

LENGTH = 400
DEPTH = LENGTH // STEP
GRAM = 32
PLACES = LENGTH - GRAM + 1

# Bytes hashed at a time, and suffixes merged at a time and held by one shard.
CHUNK = 1 << 18
MERGED = 1 << 20
SHARD = 1 << 18

# The runs of an anchor with more different ones are counted in pieces of so many places.
CROWDED = 2000
WIDTHS = (64, 8, 1)

BASE = 0x9E3779B97F4A7C15
VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


class Hasher:
    """Hashes of all substrings of a byte array, by differences of one running sum."""

    def __init__(self, size: int):
        self.up, self.down = np.full(size + 1, BASE, np.uint64), np.full(size + 1, pow(BASE, -1, 1 << 64), np.uint64)
        for powers in (self.up, self.down):
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(VALUES[data] * self.up[: len(data)], dtype=np.uint64)))

    def of(self, sums: np.ndarray, start, stop) -> np.ndarray:
        value = sums[stop] - sums[start]
        value *= self.down[start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(29)
        return value


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    rows = -(-len(values) // width)
    table = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    table[: len(values)] = values
    table = table.reshape(rows, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchored_runs(data: np.ndarray, bounds: np.ndarray, hasher: Hasher) -> dict[str, np.ndarray]:
    """Runs of neighbouring places with one anchor, in texts that lie one after another.

    ``bounds`` holds where each text starts, and the end.  ``row`` numbers the
    texts; ``lead`` is the distance from the first place to the anchor.
    """
    parts = []
    for at in range(0, len(data) - LENGTH + 1, CHUNK):
        part = data[at : at + CHUNK + LENGTH - 1]
        sums = hasher.sums(part)
        grams = np.arange(len(part) - GRAM + 1, dtype=np.uint64)
        hashes = hasher.of(sums, slice(0, len(grams)), slice(GRAM, None))
        places = np.uint64((1 << 21) - 1)
        anchor = (lowest(hashes & ~places | grams, PLACES) & places).astype(np.int64)
        inner = bounds[(bounds > at) & (bounds < at + len(anchor) + LENGTH)] - at
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1, inner, inner - LENGTH + 1))
        starts = np.unique(cuts[(cuts >= 0) & (cuts < len(anchor))])
        stops = np.append(starts[1:], len(anchor))
        row = np.searchsorted(bounds, starts + at, side="right") - 1
        whole = starts + at + LENGTH <= bounds[row + 1]
        starts, stops, row = starts[whole], stops[whole], row[whole]
        lead = anchor[starts] - starts
        body = hasher.of(sums, starts, stops + LENGTH - 1) + lead.astype(np.uint64)
        parts.append((row, starts + at - bounds[row], stops - starts, lead, hashes[anchor[starts]].view(np.int64), body.view(np.int64)))
    columns = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0, np.int64)] * 6
    return dict(zip(("row", "start", "places", "lead", "anchor", "body"), columns))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher(CHUNK + LENGTH)
    for batch in batches:
        texts = batch["bytes"]
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]] if len(texts) else np.zeros(0, np.uint8)
        runs = anchored_runs(data, bounds - bounds[0], hasher)
        row = pa.array(runs.pop("row"))
        out = {"doc_id": batch["doc_id"].take(row), "version": batch["version"].take(row)}
        out |= {k: pa.array(v, pa.int64() if k in ("anchor", "body") else pa.int32()) for k, v in runs.items()}
        yield pa.RecordBatch.from_pydict(out)


def repeated_places(texts: list[bytes], hasher: Hasher) -> list[np.ndarray]:
    """For each text, which of its places start a passage that starts at another place of these texts."""
    counts = [len(t) - LENGTH + 1 for t in texts]
    symbols = []
    for text in texts:
        sums = hasher.sums(np.frombuffer(text, np.uint8))
        symbols += [hasher.of(sums, slice(0, len(text) - STEP + 1), slice(STEP, None)), np.zeros(STEP, np.uint64)]
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    symbols = np.concatenate(symbols)
    closing = (ends[:, None] - np.arange(1, STEP + 1)).ravel()
    _, numbers, seen = np.unique(symbols, return_inverse=True, return_counts=True)
    numbers = np.where(seen[numbers] > 1, numbers + 1, 0)
    numbers[closing] = 0

    orders, befores, first = [], [], 0
    for last in [*np.flatnonzero(np.diff(ends // SHARD)), len(ends) - 1]:
        order, before = transform(numbers[first : ends[last]], DEPTH)
        orders.append(order + first)
        befores.append(before)
        first = ends[last]
    rows, group = merge(befores, DEPTH)
    rows = np.concatenate(orders)[rows]
    repeated = np.zeros(len(symbols), bool)
    repeated[rows] = np.bincount(group, minlength=1)[group] > 1
    for place in range(DEPTH):
        repeated[: len(numbers) - STEP * place] &= numbers[STEP * place :] > 0
    return [repeated[end - size : end - size + count] for end, size, count in zip(ends, sizes, counts)]


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated stretches of places among runs that arrive in order of ``meet``."""
    hasher = Hasher(2 * LENGTH)
    waiting, size = [], 0

    def stretches(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for doc, version, start, alone, hit in zip(rows["doc_id"], rows["version"], rows["start"], rows["alone"], repeated_places(rows["bytes"].tolist(), hasher)):
            if alone and hit.any():
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
                found += [(doc, version, start + a, start + b - 1 + LENGTH) for a, b in edges.reshape(-1, 2)]
        return pd.DataFrame(found, columns=["doc_id", "version", "start", "stop"])

    for part in (batch[i : i + 1000] for batch in batches for i in range(0, len(batch), 1000)):
        waiting.append(part)
        size += int(part["bytes"].map(len).sum())
        if size > MERGED:
            rows = pd.concat(waiting, ignore_index=True)
            last = rows["meet"] == rows["meet"].iat[-1]
            waiting, size = [rows[last]], int(rows["bytes"][last].map(len).sum())
            if not last.all():
                yield stretches(rows[~last])
    if waiting and len(rows := pd.concat(waiting, ignore_index=True)):
        yield stretches(rows)


def cut_pieces(data: np.ndarray, begin: np.ndarray, lead: np.ndarray, offset: np.ndarray, places: np.ndarray, width: int, hasher: Hasher) -> dict[str, np.ndarray]:
    """Cut stretches of places at every ``width`` places before their anchor.

    A stretch lies ``offset`` places into a run whose bytes start at ``begin`` and
    whose anchor is ``lead`` bytes further.  ``core`` hashes the bytes that all
    passages of a full piece share, so pieces with different cores have no passage
    in common; pieces with equal ``body`` are equal.
    """
    far = lead - offset
    near = far - places + 1
    counts = far // width - near // width + 1
    row = np.repeat(np.arange(len(far)), counts)
    block = far[row] // width - (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts))
    top, bottom = np.minimum(far[row], block * width + width - 1), np.maximum(near[row], block * width)
    anchor = (begin + lead)[row]
    sums = hasher.sums(data)
    core = hasher.of(sums, anchor - block * width, anchor - block * width - width + 1 + LENGTH) + block.astype(np.uint64)
    body = hasher.of(sums, anchor - top, anchor - bottom + LENGTH) + top.astype(np.uint64)
    return {"row": row, "offset": lead[row] - top, "places": top - bottom + 1, "core": core.view(np.int64), "body": body.view(np.int64)}


def _pieces(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    rows = 1000
    hasher = Hasher(2 * LENGTH * rows)
    for batch in (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows)):
        texts = batch["bytes"].to_pylist()
        sizes = np.array([len(t) for t in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        lead, offset, places = (batch[c].to_numpy().astype(np.int64) for c in ("lead", "offset", "places"))
        pieces = cut_pieces(data, np.cumsum(sizes) - sizes, lead, offset, places, width, hasher)
        row = pa.array(pieces.pop("row"))
        out = {c: batch[c].take(row) for c in ("doc_id", "version", "start", "anchor", "alone")}
        out |= {k: pa.array(v, pa.int64() if k in ("core", "body") else pa.int32()) for k, v in pieces.items()}
        yield pa.RecordBatch.from_pydict(out)


def remaining(text: bytes, starts: np.ndarray | None, stops: np.ndarray | None) -> tuple[int, int, int, str]:
    """Size of a text, bytes removed, number of gaps, and the SHA-256 of what is left."""
    digest, removed, gaps, at = hashlib.sha256(), 0, 0, 0
    if starts is not None:
        order = np.argsort(starts)
        starts, stops = np.asarray(starts)[order], np.maximum.accumulate(np.asarray(stops)[order])
        opens = np.concatenate(([True], starts[1:] > stops[:-1]))
        for start, stop in zip(starts[opens].tolist(), stops[np.append(opens[1:], True)].tolist()):
            digest.update(text[at:start])
            removed, gaps, at = removed + stop - start, gaps + 1, stop
    digest.update(text[at:])
    return len(text), removed, gaps, digest.hexdigest()


def _with_bytes(docs: DataFrame, runs: DataFrame, *columns: str) -> DataFrame:
    """Add the bytes of each run, cut from its text.

    Runs of rows given twice come twice; these are never ``alone``, so no result changes.
    """
    by_text = runs.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "places", *columns)).alias("runs"))
    cut = F.transform("runs", lambda r: F.struct(*(r[c].alias(c) for c in ("start", "places", *columns)), F.substring("bytes", r["start"] + 1, r["places"] + LENGTH - 1).alias("bytes")))
    # Outer, so that the texts are shuffled as for the removal and Spark does it once for both.
    found = docs.join(by_text, ["doc_id", "version"], "left").select("doc_id", "version", F.explode_outer(cut).alias("c"))
    return found.where("c IS NOT NULL").select("doc_id", "version", "c.*")


def _counted(runs: DataFrame) -> DataFrame:
    """Repeated stretches among the different runs of crowded anchors, by counting equal pieces."""
    schema = "doc_id long, version long, start int, anchor long, alone boolean, offset int, places int, core long, body long"
    stretches, found = runs.withColumn("offset", F.lit(0)), []
    for width in WIDTHS:
        pieces = stored(stretches.mapInArrow(lambda batches, width=width: _pieces(batches, width), schema), f"pieces-of-{width}")
        kinds = pieces.groupBy("anchor", "core", "body").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "version", "start", "offset", "places", "alone")).alias("piece"))
        kinds = stored(kinds, f"kinds-of-{width}")
        found.append(pieces.where("alone").join(kinds.where("copies > 1"), ["anchor", "core", "body"], "left_semi"))
        # Pieces that differ but share a core may still have places in common.
        shared = kinds.groupBy("anchor", "core").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest")).where("kinds > 1 AND fewest = 1")
        rest = kinds.join(shared, ["anchor", "core"], "left_semi").select("piece.*", "copies")
        rest = rest.withColumn("alone", F.col("alone") & (F.col("copies") == 1)).drop("copies")
        stretches = runs.drop("places", "alone").join(rest, ["doc_id", "version", "start"])
    begin = F.col("start") + F.col("offset")
    return reduce(DataFrame.unionByName, found).select("doc_id", "version", begin.alias("start"), (begin + F.col("places") - 1 + LENGTH).alias("stop"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of bytes covered by repeated passages; they may overlap.

    ``docs`` has ``doc_id``, ``version`` and ``bytes``.  Returns ``doc_id, version,
    start, stop``.
    """
    schema = "doc_id long, version long, start int, places int, lead int, anchor long, body long"
    runs = stored(docs.mapInArrow(_runs, schema), "anchored-runs")
    kinds = runs.groupBy("anchor", "body").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "version", "start", "places", "lead")).alias("run"))
    kinds = stored(kinds, "kinds-of-runs")
    whole = runs.join(kinds.where("copies > 1").select("anchor", "body"), ["anchor", "body"], "left_semi")
    whole = whole.select("doc_id", "version", "start", (F.col("start") + F.col("places") - 1 + LENGTH).alias("stop"))

    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest")).where("kinds > 1 AND fewest = 1")
    shared = stored(shared, "shared-anchors")
    open_runs = kinds.join(shared, "anchor").select("anchor", "run.*", (F.col("copies") == 1).alias("alone"), "kinds")
    crowded = F.col("kinds") > CROWDED
    compared = (
        _with_bytes(docs, open_runs.where(~crowded).withColumnRenamed("anchor", "meet"), "meet", "alone")
        .drop("places")
        .repartition("meet")
        .sortWithinPartitions("meet")
        .mapInPandas(_compared, "doc_id long, version long, start int, stop int")
    )
    found = whole.unionByName(compared)
    if shared.where(crowded).isEmpty():
        return found
    return found.unionByName(_counted(stored(_with_bytes(docs, open_runs.where(crowded), "anchor", "lead", "alone"), "crowded-runs")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a passage of ``LENGTH`` bytes that also starts elsewhere.

    Reads ``doc_id`` and ``text`` and ignores other columns.  Texts are UTF-8
    bytes; a null text is empty.  Passages lie within one document, may repeat in
    the same one and may overlap.  Rows that repeat a ``doc_id`` are documents of
    their own, so two equal ones remove each other.  A row without ``doc_id`` counts
    as a place where passages occur, but keeps its own text whole.  An empty table gives an empty
    result.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``, one row per row.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("bytes"))
    found = repeated_stretches(texts).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("gaps"))
    left = F.pandas_udf(
        lambda text, starts, stops: pd.DataFrame([remaining(*row) for row in zip(text, starts, stops)], columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"]),
        "n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    )
    return texts.join(found, ["doc_id", "version"], "left").select("doc_id", left("bytes", "gaps.start", "gaps.stop").alias("r")).select("doc_id", "r.*")
