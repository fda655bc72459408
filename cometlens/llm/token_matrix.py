"""Packed token-id matrices with segment boundaries, ready for training.

Documents are placed by best-fit decreasing; a document longer than a window is
split without loss.  Each row of the result is one window: its ids, the running
totals of its segments' lengths, and positions that start again at every segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cometlens.llm.packing import WINDOW, best_fit, cut, first_window
from cometlens.llm.tokens import END_ID, word_tokenizer

# Pieces are packed and written whenever this many tokens are waiting.
WAITING_TOKENS = 4_000_000


def token_windows(docs: DataFrame, tokenizer_file: str, size: int = WINDOW, pad: int = 0) -> DataFrame:
    """Pack all documents into windows of ``size`` token ids.

    Reads ``doc_id`` and ``text`` and ignores other columns.  A document's ids end
    with ``END_ID``; a null or empty text is that id alone.  Rows that repeat a
    ``doc_id`` are documents of their own.  An empty table gives an empty result.
    The vocabulary must have fewer than 65,536 ids.

    Returns ``window_id``; ``doc_ids`` and ``starts``, the document of each segment
    and the segment's first token in it; ``cu_seqlens``, running totals from 0;
    ``input_ids``, ``size`` little-endian 16-bit ids, ``pad`` after the last
    segment; ``position_ids``, as many 16-bit positions.
    """

    def windows(pieces: list[tuple[int, int, np.ndarray]], first: int) -> pd.DataFrame:
        lengths = np.array([len(ids) for _, _, ids in pieces])
        window, offset = best_fit(lengths, size)
        order = np.lexsort((offset, window))
        rows = []
        for group in np.split(order, np.flatnonzero(np.diff(window[order])) + 1):
            ids, positions = np.full(size, pad, "<u2"), np.zeros(size, "<u2")
            for i in group:
                ids[offset[i] : offset[i] + lengths[i]] = pieces[i][2]
                positions[offset[i] : offset[i] + lengths[i]] = np.arange(lengths[i])
            docs, starts = [pieces[i][0] for i in group], [pieces[i][1] for i in group]
            rows.append((first + int(window[group[0]]), docs, starts, [0, *np.cumsum(lengths[group]).tolist()], ids.tobytes(), positions.tobytes()))
        return pd.DataFrame(rows, columns=["window_id", "doc_ids", "starts", "cu_seqlens", "input_ids", "position_ids"])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, pieces, waiting, first = word_tokenizer(tokenizer_file), [], 0, first_window()
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = np.frombuffer(encode(text) + END_ID, "<u4").astype("<u2")
                pieces += [(doc, start, ids[start : start + length]) for start, length in cut(len(ids), size)]
                waiting += len(ids)
                if waiting >= WAITING_TOKENS:
                    out = windows(pieces, first)
                    first, pieces, waiting = first + len(out), [], 0
                    yield out
        if pieces:
            yield windows(pieces, first)

    schema = "window_id long, doc_ids array<long>, starts array<int>, cu_seqlens array<int>, input_ids binary, position_ids binary"
    return docs.select("doc_id", "text").mapInPandas(pack, schema)
