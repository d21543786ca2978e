"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are measured once, into a narrow table of pieces.  The pieces are
dealt over blocks by hash and packed by best-fit decreasing: longest first,
each into the open sequence with the least room that still fits.  A segment
tree over the possible amounts of room finds it in logarithmic time.  A block
keeps only its open sequences in memory and wastes less than one sequence.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestguard.llm.token_ids import piece_encoder, slices

#: Tokens of a sequence, and the id that ends every document.
SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces packed by one task.
BLOCK_PIECES = 250_000


def measure_pieces(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32: every document's ids, cut into pieces of ``size``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for batch in slices(batches):
            ids, ends = encoder.encode(batch["text"])
            rows = []
            for doc, a, b in zip(batch["doc_id"].to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                rows += [(doc, i // size, i, len(part), zlib.crc32(part))
                         for i in range(0, len(own), size) for part in [own[i:i + size]]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(
        measure, "doc_id bigint, piece bigint, start bigint, length bigint, ids_crc32 bigint")


class BestFit:
    """Open sequences by the room left in them, with the tightest fit found by a segment tree."""

    def __init__(self, size: int):
        self.size = size
        self.leaves = 1 << size.bit_length()
        self.filled = [False] * (2 * self.leaves)  # does any sequence below this node have room?
        self.open: dict[int, list[int]] = {}
        self.made = 0

    def _mark(self, room: int, value: bool) -> None:
        node = self.leaves + room
        self.filled[node] = value
        while node > 1:
            node //= 2
            value = self.filled[2 * node] or self.filled[2 * node + 1]
            if self.filled[node] == value:
                break
            self.filled[node] = value

    def _tightest(self, length: int) -> int | None:
        """The least room of ``length`` or more that an open sequence has."""
        node = self.leaves + length
        if self.filled[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.filled[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.filled[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece, and the piece's offset in it."""
        room = self._tightest(length)
        if room is None:
            room, sequence = self.size, self.made
            self.made += 1
        else:
            sequence = self.open[room].pop()
            if not self.open[room]:
                self._mark(room, False)
        left = room - length
        if left:
            same = self.open.setdefault(left, [])
            same.append(sequence)
            if len(same) == 1:
                self._mark(left, True)
        return sequence, self.size - room


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, block: int = BLOCK_PIECES) -> DataFrame:
    """Add sequence_id and offset to every piece (length from 1 to ``size``).

    ``pieces`` is read twice, so pass a stored table or a checkpoint.
    """
    blocks = max(1, math.ceil(pieces.count() / block))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = BestFit(size), TaskContext.get().partitionId() << 32
        for batch in batches:
            placed = [bins.place(n) for n in batch["length"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    keys = ["doc_id", "piece", "ids_crc32"]
    return (pieces.repartition(blocks, F.xxhash64(*keys))
            .sortWithinPartitions(F.desc("length"), *keys)
            .mapInArrow(place, ", ".join(f"{n} {t}" for n, t in pieces.dtypes)
                        + ", sequence_id bigint, offset bigint"))


def pack_documents(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A null text is an empty document, which is its end id alone.  Repeated
    rows and rows without a doc_id are packed each on their own; an empty
    table gives no rows; other columns are ignored.
    """
    return pack(measure_pieces(documents, tokenizer, size).checkpoint(), size)
