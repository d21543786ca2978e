"""Token-id files in which every id takes only the bits that the vocabulary needs.

A file set is a Parquet folder of blocks in document order.  A block holds
whole documents: ``packed`` has their ids, ``width`` bits each, highest bit
first; ``doc_ids`` and ``ends`` say which document's ids end where, so one
document can be read from its block alone.  ``shard`` and ``first_id`` place
the block in the whole stream of ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ingestguard.llm.ranges import range_bounds, range_number
from ingestguard.llm.token_ids import piece_encoder, slices
from ingestguard.operators.ordinals import default_parallelism

#: A block is closed once it holds so many ids.
BLOCK_IDS = 1 << 16
END_ID = 1
BLOCK_SCHEMA = ("shard int, first_id bigint, width int, doc_ids array<bigint>, ends array<bigint>, "
                "packed binary")


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """``width`` bits per id, highest first, without gaps; the last byte is filled with zeros."""
    bits = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(bits[:, 32 - width:]).tobytes()


def unpack_bits(packed: bytes, width: int, first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive), reading only their bytes."""
    start, stop = first * width // 8, -(-last * width // 8)
    bits = np.unpackbits(np.frombuffer(packed, np.uint8)[start:stop])
    bits = bits[first * width - 8 * start:][:(last - first) * width]
    wide = np.zeros((last - first, 32), np.uint8)
    wide[:, 32 - width:] = bits.reshape(-1, width)
    return np.packbits(wide).view(">u4").astype(np.uint32)


def write_ids(documents: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text, end it with ``end_id`` and write all ids in ascending doc_id order.

    A null text is empty.  Documents without a doc_id come first; repeated
    doc_ids stay neighbours.  An empty table writes an empty file set.
    """
    width = max(1, (Tokenizer.from_file(tokenizer).get_vocab_size() - 1).bit_length())
    shards = default_parallelism(documents)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for batch in slices(batches):
            ids, ends = encoder.encode(batch["text"])
            own = [np.append(ids[a:b], np.uint32(end_id)) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["shard"], batch["doc_id"], pa.array([len(o) for o in own], pa.int64()),
                 pa.array([pack_bits(o, width) for o in own], pa.binary())],
                ["shard", "doc_id", "n", "packed"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, held, doc_ids, ends = None, 0, [], [], [0]

        def block() -> pa.RecordBatch:
            packed = pack_bits(np.concatenate(held), width)
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "first_id": first, "width": width, "doc_ids": doc_ids,
                "ends": ends[1:], "packed": packed}], schema=pa.schema([
                    ("shard", pa.int32()), ("first_id", pa.int64()), ("width", pa.int32()),
                    ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("packed", pa.binary())]))

        for batch in batches:
            for row in batch.to_pylist():
                if held and (row["shard"] != shard or ends[-1] >= BLOCK_IDS):
                    yield block()
                    first, held, doc_ids, ends = first + ends[-1], [], [], [0]
                if row["shard"] != shard:
                    shard, first = row["shard"], 0
                held.append(unpack_bits(row["packed"], width, 0, row["n"]))
                doc_ids.append(row["doc_id"])
                ends.append(ends[-1] + row["n"])
        if held:
            yield block()

    (documents.select(range_number("doc_id", range_bounds(documents, "doc_id", shards)).alias("shard"),
                      "doc_id", "text")
     .mapInArrow(encode, "shard int, doc_id bigint, n bigint, packed binary")
     .repartition(shards, "shard").sortWithinPartitions("shard", "doc_id", "n", "packed")
     .mapInArrow(blocks, BLOCK_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a file set: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ends = [0, *block["ends"]]
                ids = unpack_bits(block["packed"], block["width"], 0, ends[-1]).astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array([block["start"] + e for e in ends[:-1]], pa.int64()),
                    pa.array(np.diff(ends), pa.int64()),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = stored.groupBy("shard").agg(F.max(F.col("first_id") + F.element_at("ends", -1)).alias("size"))
    # One row per shard, a number bounded by the session's parallelism.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.broadcast(sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")))
    return (stored.join(starts, "shard")
            .select((F.col("before") + F.col("first_id")).alias("start"), "width", "doc_ids", "ends", "packed")
            .mapInArrow(digests, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
