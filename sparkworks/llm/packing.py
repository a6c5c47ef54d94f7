"""Packing documents into training windows of a fixed number of tokens.

Whole windows are cut from each document as it is read; only its tail is left to combine with
others. Tails are cut into pieces of at most a quarter window and dealt to windows by multiway
differencing (N. Karmarkar and R. M. Karp, "The Differencing Method of Set Partitioning", 1982):
each piece starts as a partition of its own, and the two partitions with the widest gap between
their fullest and emptiest window merge, the fullest of one onto the emptiest of the other. That
evens the windows out. If the fullest still exceeds the capacity, one more window is tried.

Every task packs the documents it reads, so nothing is shuffled, and a task holds the ids of
``GROUP_TAILS`` tails at a time whatever the size of the table.
"""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.tokenizing import ID_BYTES, encoder_for

WINDOW_TOKENS = 1024
GROUP_TAILS = 512  # tails that are dealt to windows together
SEQUENCE_BITS = 33  # of a sequence id; the bits above name the task

_PIECES_DDL = ("id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary")
_PIECES = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64()), ("tokens", pa.binary())])


def balanced_windows(lengths: list[int], windows: int) -> list[int]:
    """The window of each piece when ``windows`` windows share the pieces as evenly as differencing can."""
    merged_into = list(range(len(lengths)))
    # A partition is its non-empty windows, ``(tokens, piece)`` in ascending order; one without empty windows has as many as there are.
    partitions = [(-length, piece, [(length, piece)]) for piece, length in enumerate(lengths)]
    heapq.heapify(partitions)
    turn = len(lengths)
    while len(partitions) > 1:
        one, other = sorted((heapq.heappop(partitions)[2], heapq.heappop(partitions)[2]), key=len)
        both = max(0, len(one) + len(other) - windows)  # windows that get something from either
        for (tokens, piece), (more, added) in zip(one[:both], other[both - 1::-1] if both else ()):
            merged_into[added] = piece
            insort(other, (tokens + more, piece), lo=both)
        del other[:both]
        if len(one) - both > 8:
            other = sorted(other + one[both:])
        else:
            for window in one[both:]:
                insort(other, window)
        gap = other[-1][0] - (other[0][0] if len(other) == windows else 0)
        heapq.heappush(partitions, (-gap, turn, other))
        turn += 1
    window_of = {piece: w for w, (_, piece) in enumerate(partitions[0][2])} if partitions else {}

    def first(piece: int) -> int:
        while merged_into[piece] != piece:
            merged_into[piece] = merged_into[merged_into[piece]]
            piece = merged_into[piece]
        return piece

    return [window_of[first(piece)] for piece in range(len(lengths))]


def fitting_windows(lengths: list[int], capacity: int) -> list[int]:
    """The window of each piece, in as few balanced windows as hold at most ``capacity`` each."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        chosen = balanced_windows(lengths, windows)
        if np.bincount(chosen, lengths, minlength=1).max() <= capacity:
            return chosen
        windows += 1


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                   text_col: str = "text", window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """One row for each piece of a document: where it lies in the document and in its window.

    Columns: ``id``; ``start`` and ``length`` in the document's ids, ``end_id`` included;
    ``doc_tokens``; ``sequence_id`` of the window, ``offset`` in it; ``tokens``, the ids as
    little-endian unsigned 32-bit integers. Each id of each document lies in exactly one piece. A null or
    empty text still has its end id; repeated rows are packed each; an empty table gives no pieces.
    """
    longest = max(1, window_tokens // 4)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_file)
        end = end_id.to_bytes(ID_BYTES, "little")
        sequence = TaskContext.get().partitionId() << SEQUENCE_BITS
        rows, tails, held = [], [], 0

        def deal() -> int:
            """Adds the waiting tails to ``rows``; returns the number of windows they take."""
            windows = fitting_windows([t[2] for t in tails], window_tokens)
            filled = [0] * (max(windows) + 1)
            for tail, window in zip(tails, windows):
                rows.append((*tail[:4], sequence + window, filled[window], tail[4]))
                filled[window] += tail[2]
            tails.clear()
            return len(filled)

        def table() -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_id, tokens = doc_id.as_py(), encoder.encode(text.as_py()) + end
                total = len(tokens) // ID_BYTES
                whole = total - total % window_tokens
                for start in range(0, whole, window_tokens):
                    rows.append((doc_id, start, window_tokens, total, sequence, 0,
                                 tokens[start * ID_BYTES:(start + window_tokens) * ID_BYTES]))
                    sequence += 1
                for start in range(whole, total, longest):
                    length = min(longest, total - start)
                    tails.append((doc_id, start, length, total,
                                  tokens[start * ID_BYTES:(start + length) * ID_BYTES]))
                held += total > whole
                if held == GROUP_TAILS:
                    sequence, held = sequence + deal(), 0
                if len(rows) >= 4096:
                    yield table()
                    rows.clear()
        if tails:
            deal()
        if rows:
            yield table()

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        pack, _PIECES_DDL)
