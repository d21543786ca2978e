"""Encode whole texts with a byte-level BPE vocabulary and decode them again.

Texts are cut where the vocabulary never merges, before a space that leads a
word.  A piece that stays long (no spaces for thousands of characters) is
halved down to short leaves, the leaves are encoded in parallel, and
neighbours are joined upwards.  A join encodes a window around the seam again
and widens it until its first and last ids equal those of both sides.  BPE
ids are right when every adjacent pair is, so the joined ids are those of the
whole piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ingestguard.llm.token_ids import PieceEncoder, slices

#: Characters of a leaf, the least length that is halved.
LEAF_CHARS = 4096
#: Ids on which a window and each side must agree.
AGREE = 4


@lru_cache(maxsize=4)
def id_bytes(vocabulary: str | Tokenizer) -> pa.Array:
    """The bytes behind every id.  Vocabulary files write byte b as chr(b) if it is
    printable in Latin-1, and the other bytes, in order, as the characters from 256 on."""
    tokenizer = Tokenizer.from_file(vocabulary) if isinstance(vocabulary, str) else vocabulary
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    table = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        table[number] = bytes(byte[c] for c in token)
    for number, token in tokenizer.get_added_tokens_decoder().items():
        table[number] = token.content.encode()
    return pa.array(table, pa.binary())


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _join(tokenizer: Tokenizer, table: list[bytes], left: list[int], right: list[int]) -> list[int]:
    """The ids of two neighbouring texts' concatenation."""
    reach = 4 * AGREE
    while True:
        i, j = max(0, len(left) - reach), min(len(right), reach)
        while i > 0 and table[left[i]][0] & 0xC0 == 0x80:  # not inside a character
            i -= 1
        while j < len(right) and table[right[j]][0] & 0xC0 == 0x80:
            j += 1
        window = _ids(tokenizer, b"".join(table[t] for t in left[i:] + right[:j]).decode())
        if ((i == 0 or window[:AGREE] == left[i:i + AGREE])
                and (j == len(right) or window[-AGREE:] == right[j - AGREE:j])):
            return left[:i] + window + right[j:]
        reach *= 2


def encode_unsplit(tokenizer: Tokenizer, text: str, leaf: int = LEAF_CHARS) -> np.ndarray:
    """Ids of one long text, by encoding its leaves and joining neighbours upwards."""
    table = id_bytes(tokenizer).to_pylist()
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    if any(t in text for t in added):  # such a string is one id and may lie across a seam
        return np.array(_ids(tokenizer, text), np.uint32)
    leaves = [text[i:i + leaf] for i in range(0, len(text), leaf)] or [""]
    parts = [e.ids for e in tokenizer.encode_batch(leaves, add_special_tokens=False)]
    while len(parts) > 1:
        parts = [_join(tokenizer, table, *parts[i:i + 2]) if i + 1 < len(parts) else parts[i]
                 for i in range(0, len(parts), 2)]
    return np.array(parts[0], np.uint32)


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(Tokenizer.from_file(path), LEAF_CHARS, encode_unsplit)


def decode(ids: np.ndarray, ends: np.ndarray, table: pa.Array) -> list[memoryview]:
    """The UTF-8 bytes of each text, whose ids end at ``ends`` (the first begins at ends[0])."""
    found = table.take(pa.array(ids))
    offsets = np.frombuffer(found.buffers()[1], np.int32)[found.offset:found.offset + len(found) + 1]
    data = memoryview(found.buffers()[2] or b"")
    at = offsets[ends]
    return [data[a:b] for a, b in zip(at[:-1], at[1:])]


def round_trip(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256: digests of each text's ids and decoded bytes.

    Null texts are empty, with no ids.  Repeated rows and null doc_ids give a
    row each; other columns are ignored.  ``vocabulary`` is a tokenizers file
    that every executor can read.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = _encoder(vocabulary), id_bytes(vocabulary)
        for batch in slices(batches):
            ids, ends = encoder.encode(batch["text"])
            raw = memoryview(ids.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.diff(ends), pa.int64()),
                pa.array([hashlib.sha256(raw[4 * a:4 * b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])],
                         pa.string()),
                pa.array([hashlib.sha256(t).hexdigest() for t in decode(ids, ends, table)], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
