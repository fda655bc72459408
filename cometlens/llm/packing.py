"""Packing tokenised documents into fixed windows by best-fit decreasing.

A document longer than a window is first cut into full windows.  What remains of
each document goes, longest first, into the open window with the least room that
still holds it; a segment tree over remaining room finds that window.  Every
Spark partition packs its own documents, so no rows are shuffled, and only the
lengths of pieces are kept until the end of the partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cometlens.llm.tokens import END_ID, word_tokenizer

WINDOW = 2048


class RoomTree:
    """Open windows by remaining room, with a search for the tightest fit."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return the room and number of the tightest window with at least ``least`` room."""
        node = least + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.windows[room].pop()


def best_fit(lengths: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; no piece is longer than ``size``."""
    tree, window, offset, opened = RoomTree(size), np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room, number = tree.take(length) or (size, opened)
        opened += number == opened
        window[i], offset[i] = number, size - room
        if room > length:
            tree.add(room - length, number)
    return window, offset


def cut(length: int, size: int = WINDOW) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full windows, then what remains."""
    return [(start, min(size, length - start)) for start in range(0, length, size)]


def first_window() -> int:
    """Window numbers of a partition start here, so they never meet those of another."""
    return TaskContext.get().partitionId() << 40


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = WINDOW) -> DataFrame:
    """Place every token of every document into windows of at most ``size`` tokens.

    Reads ``doc_id`` and ``text`` and ignores other columns.  A document's tokens
    end with the id ``END_ID``; a null or empty text is that id alone.  Rows that
    repeat a ``doc_id`` are packed as documents of their own.  An empty table
    gives an empty result.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_tokenizer(tokenizer_file)
        pieces = []
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + END_ID
                n = len(ids) // 4
                pieces += [(doc, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), n) for start, length in cut(n, size)]
        if pieces:
            out = pd.DataFrame(pieces, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            window, offset = best_fit(out["length"].to_numpy(), size)
            yield out.assign(sequence_id=window + first_window(), offset=offset)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInPandas(pack, schema)
