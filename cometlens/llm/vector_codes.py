"""Compressing vectors to a few bytes: every part of a vector becomes the number of
its nearest codebook entry.

The nearest entry is found by equal-average search.  Two parts whose component
sums differ by ``g`` are at least ``g * g / width`` apart (squared), so entries are
sorted by their sum and compared outward from a part's own sum until that bound
exceeds the best distance.  Parts of similar sum are searched together.

Components are whole numbers, so all results are exact.  Tasks return sums and
counts per entry; only the codebooks, whose size is fixed, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cometlens.llm.tables import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024

# Parts searched together, and entries compared at each step outward.
TOGETHER = 256
STEP = 16


def whole_numbers(vectors: np.ndarray, width: int) -> np.ndarray:
    """Components times ``SCALE``, rounded down, and bounded so that squared distances are exact."""
    largest = 2.0 ** ((51 - width.bit_length()) // 2)
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -largest, largest)


def nearest_entries(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest entry, the lowest if several are, and the squared distance."""
    width, count = rows.shape[1], len(entries)
    order = np.argsort(entries.sum(axis=1), kind="stable")
    entries = entries[order]
    sums, squares = entries.sum(axis=1), (entries * entries).sum(axis=1)
    found = np.zeros(len(rows), np.int64)
    row_sums = rows.sum(axis=1)
    by_sum = np.argsort(row_sums, kind="stable")
    for first in range(0, len(rows), TOGETHER):
        chosen = by_sum[first : first + TOGETHER]
        own, own_sums = rows[chosen], row_sums[chosen]
        own_squares = (own * own).sum(axis=1)
        best = np.full(len(chosen), np.iinfo(np.int64).max)

        def compare(low: int, high: int) -> None:
            apart = own_squares[:, None] + squares[low:high] - 2 * (own @ entries[low:high].T)
            np.minimum(best, (apart.astype(np.int64) * count + order[low:high]).min(axis=1), out=best)

        def may_hold_nearer(gaps: np.ndarray) -> bool:
            return bool(((gaps <= 0) | (gaps * gaps <= best // count * width)).any())

        low = high = int(np.searchsorted(sums, own_sums[len(own_sums) // 2]))
        down = up = True
        while down or up:
            down = low > 0 and may_hold_nearer(own_sums - sums[low - 1])
            if down:
                low, before = max(0, low - STEP), low
                compare(low, before)
            up = high < count and may_hold_nearer(sums[high] - own_sums)
            if up:
                high, before = min(count, high + STEP), high
                compare(before, high)
        found[chosen] = best
    return found % count, found // count


class Codebooks:
    """One list of entries for each part position."""

    def __init__(self, entries: list[np.ndarray]):
        self.entries = entries
        self.width = entries[0].shape[1]

    def parts(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
        return np.split(whole_numbers(values.reshape(batch.num_rows, -1), self.width), len(self.entries), axis=1)

    def sha256(self) -> str:
        """Fingerprint of all components, in order."""
        numbers = (str(int(x)) for entries in self.entries for x in entries.ravel())
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()

    def moved(self, rows: DataFrame) -> Codebooks:
        """Replace every entry by the mean, rounded down, of the parts nearest to it; unused ones stay."""

        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            most = max(map(len, self.entries))
            sums = np.zeros((len(self.entries), most, self.width + 1), np.int64)
            for batch in batches:
                for part, rows in enumerate(self.parts(batch) if batch.num_rows else []):
                    nearest, _ = nearest_entries(rows, self.entries[part])
                    for place, column in enumerate([np.ones(len(rows)), *rows.T]):
                        sums[part, :, place] += np.bincount(nearest, column, most).astype(np.int64)
            part, entry = np.nonzero(sums[:, :, 0])
            place = np.tile(np.arange(self.width + 1), len(part))
            columns = [np.repeat(part, self.width + 1), np.repeat(entry, self.width + 1), place, sums[part, entry].ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "place", "total"])

        summed = rows.select("embedding").mapInArrow(totals, "part long, entry long, place long, total long")
        entries = [e.copy() for e in self.entries]
        found = {(r.part, r.entry, r.place): r.total for r in summed.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect()}
        for (part, entry, place), total in found.items():
            if place:
                entries[part][entry, place - 1] = total // found[part, entry, 0]
        return Codebooks(entries)


def usable_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """Rows whose vector has only finite components, and as many as most others have."""
    finite = F.forall("embedding", lambda x: F.coalesce((x > float("-inf")) & (x < float("inf")), F.lit(False)))
    rows = vectors.where(finite)
    size = F.size("embedding")
    common = rows.where((size > 0) & (size % parts == 0)).groupBy(size.alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    return rows.where(size == (common.dims if common else -1))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks | None]:
    """Learn codebooks from all vectors and encode each vector with them.

    Reads ``vec_id``, ``embedding`` and ``label`` and ignores other columns.
    Vectors that are null or hold a null or non-finite component take no part, nor
    do those whose number of components differs from the most common multiple of
    ``parts``.  Codebooks start from the vectors of the smallest ids (those without
    an id come last, equal ids are ordered by vector) and have fewer entries if
    there are fewer vectors.  Repeated rows count as rows.  Components beyond
    some thousands in size count as that bound.  Without any vector the result is
    empty and there are no codebooks.

    Returns the rows ``vec_id, label, code`` (two hex digits a part) and ``error``
    (squared distance to the entries), and the codebooks.
    """
    rows = stored(usable_vectors(vectors, parts).select("vec_id", "label", "embedding"), "usable-vectors")
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    if not first:
        return rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), None
    start = np.array([r.embedding for r in first], np.float64)
    books = Codebooks(np.split(whole_numbers(start, start.shape[1] // parts), parts, axis=1))
    for _ in range(rounds):
        books = books.moved(rows)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [nearest_entries(part, book) for part, book in zip(books.parts(batch), books.entries)]
                numbers = np.stack([n for n, _ in found], axis=1).astype(np.uint8)
                code = [n.tobytes().hex() for n in numbers]
                error = sum(apart for _, apart in found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), pa.array(code, pa.string()), pa.array(error, pa.int64())], ["vec_id", "label", "code", "error"]
                )

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(encoded, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"), books


def vector_codes(vectors: DataFrame) -> DataFrame:
    """Each vector's code and error, the error of all vectors with its label, and the codebooks' fingerprint."""
    codes, books = compress_vectors(vectors)
    codes = stored(codes, "vector-codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "error_label")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("error_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256() if books else None).cast("string").alias("codebooks_sha256")
    )
