"""Align the tokens that two tokenizers make of the same texts.

Tokens are compared by where they end in the text's bytes.  Where both
tokenizers end a token at the same byte, a group of tokens ends.  Each side
marks its ends on the bytes, and the other side looks its own ends up there,
so the work is the same however rarely the two vocabularies agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ingestguard.llm.byte_bpe import LEAF_CHARS, encode_unsplit, id_bytes
from ingestguard.llm.components import stored
from ingestguard.llm.token_ids import PieceEncoder, slices, text_bytes

#: Text bytes aligned at once, and the pieces that each encoder remembers.
#: A worker holds two encoders, so these are less than for one.
SLICE_BYTES, REMEMBERED = 1 << 19, 200_000

ALIGNMENT = "doc_id bigint, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"


class SentenceEncoder(PieceEncoder):
    """Encodes texts that begin with a space, as the model does without that space.

    No entry of the model's vocabulary has a space after another character,
    so a text splits before every space that follows something else.
    """

    def __init__(self, model: SentencePieceProcessor):
        super().__init__(None, remembered=REMEMBERED)
        self.model = model
        self.space = model.piece_to_id("▁")

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        cut = data == 32
        cut[1:] &= data[:-1] != 32
        return cut

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
        found = self.model.encode([p[1:].decode() for p in pieces], num_threads=1)
        found = [ids or [self.space] for ids in found]  # the piece is a single space
        return [np.fromiter(chain.from_iterable(found), np.uint32)], np.fromiter(map(len, found), np.int32, len(found))


@lru_cache(maxsize=1)
def _vocabularies(bytes_path: str, pieces_path: str) -> tuple[PieceEncoder, pa.Array, PieceEncoder, pa.Array]:
    """Both encoders, each with the bytes behind its ids."""
    tokenizer = Tokenizer.from_file(bytes_path)
    tokenizer.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=pieces_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    table = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return (PieceEncoder(tokenizer, LEAF_CHARS, encode_unsplit, REMEMBERED), id_bytes(tokenizer),
            SentenceEncoder(model), pa.array(table, pa.binary()))


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the tokens that end where one of the other tokenizer ends.

    ``a`` and ``b`` are rising and finish with the same value.
    """
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = a.astype(np.int64), b.astype(np.int64)
    ends_a, ends_b = np.zeros((2, a[-1] + 1), bool)
    ends_a[a] = ends_b[b] = True
    return np.flatnonzero(ends_b[a]), np.flatnonzero(ends_a[b])


def _offsets(ends: np.ndarray) -> pa.Array:
    return pa.array(ends, pa.int32())


def _aligned(batches: Iterator[pa.RecordBatch], bytes_path: str, pieces_path: str) -> Iterator[pa.RecordBatch]:
    """Batches of doc_id and text as batches of the columns in ALIGNMENT."""
    encode_a, bytes_a, encode_b, bytes_b = _vocabularies(bytes_path, pieces_path)
    for batch in slices(batches, max_bytes=SLICE_BYTES):
        texts = batch["text"].cast(pa.large_string())
        empty, space = (pa.scalar(t, pa.large_string()) for t in ("", " "))
        texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(space, texts, empty))
        (ids_a, at_a), (ids_b, at_b) = encode_a.encode(texts), encode_b.encode(texts)
        size_a, size_b = (pc.binary_length(table).to_numpy()[ids] for table, ids in ((bytes_a, ids_a), (bytes_b, ids_b)))
        data, ends = text_bytes(texts)
        whole = np.ones(len(batch), bool)
        for table, ids, sizes, at in ((bytes_a, ids_a, size_a, at_a), (bytes_b, ids_b, size_b, at_b)):
            own = np.frombuffer(table.take(pa.array(ids)).buffers()[2] or b"", np.uint8)[:sizes.sum()]
            if not np.array_equal(own, data):
                cuts = np.append(0, np.cumsum(sizes))[at]
                whole &= [np.array_equal(own[c:d], data[e:f]) for c, d, e, f in zip(cuts[:-1], cuts[1:], ends[:-1], ends[1:])]
        if not whole.all():
            keep_a, keep_b = np.repeat(whole, np.diff(at_a)), np.repeat(whole, np.diff(at_b))
            ids_a, size_a, ids_b, size_b = ids_a[keep_a], size_a[keep_a], ids_b[keep_b], size_b[keep_b]
            at_a, at_b = (np.append(0, np.cumsum(np.diff(at) * whole)) for at in (at_a, at_b))
        last_a, last_b = common_ends(np.cumsum(size_a), np.cumsum(size_b))
        groups = np.searchsorted(last_a, at_a)
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"],
            pa.ListArray.from_arrays(_offsets(at_a), pa.array(ids_a.astype(np.int32))),
            pa.ListArray.from_arrays(_offsets(at_b), pa.array(ids_b.astype(np.int32))),
            pa.ListArray.from_arrays(_offsets(groups), pa.array(np.diff(last_a, prepend=-1).astype(np.int32))),
            pa.ListArray.from_arrays(_offsets(groups), pa.array(np.diff(last_b, prepend=-1).astype(np.int32))),
        ], ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])


def align(documents: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """doc_id, a_ids, b_ids and, for each group of tokens in order, how many ids of each it has.

    A is a byte-level BPE vocabulary (tokenizers library), B a sentencepiece
    model that adds a space before the text; A gets the text with that space.
    Strings of special tokens are plain text.  A text that is null or empty,
    or that either vocabulary cannot give back byte for byte, has no tokens.
    Repeated rows and rows without a doc_id give a row each.
    """
    return documents.select("doc_id", "text").mapInArrow(lambda b: _aligned(b, bytes_path, pieces_path), ALIGNMENT)


def _flat(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column in a row, and where each row's begin and end."""
    lists = batch[column]
    ends = lists.offsets.to_numpy()
    return lists.values.to_numpy()[ends[0]:ends[-1]], ends - ends[0]


def _links(batch: pa.RecordBatch) -> np.ndarray:
    """The pair of ids that ends each group, as A's id << 32 | B's id."""
    a, b = (_flat(batch, ids)[0][np.cumsum(_flat(batch, sizes)[0], dtype=np.int64) - 1].astype(np.int64)
            for ids, sizes in (("a_ids", "a_sizes"), ("b_ids", "b_sizes")))
    return a << 32 | b


def _written(ids: np.ndarray, last: np.ndarray, inner: str, outer: str) -> np.ndarray:
    """Decimal ids, each followed by ``inner``, or by ``outer`` at the end of a group."""
    distinct, place = np.unique(ids, return_inverse=True)
    texts = np.array([f"{i}{mark}" for mark in (inner, outer) for i in distinct.tolist()] or [""], object)
    place = place.copy()
    place[last] += len(distinct)
    return texts[place]


def _group_texts(batch: pa.RecordBatch) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` per row."""
    (a, at_a), (b, at_b) = _flat(batch, "a_ids"), _flat(batch, "b_ids")
    sizes_a, sizes_b = _flat(batch, "a_sizes")[0], _flat(batch, "b_sizes")[0]
    ends_a, ends_b = np.cumsum(sizes_a, dtype=np.int64), np.cumsum(sizes_b, dtype=np.int64)
    # Each id stands after all ids before it and the other side's groups that come first.
    joined = np.empty(len(a) + len(b), object)
    joined[np.arange(len(a)) + np.repeat(ends_b - sizes_b, sizes_a)] = _written(a, ends_a - 1, ",", "|")
    joined[np.arange(len(b)) + np.repeat(ends_a, sizes_b)] = _written(b, ends_b - 1, ",", ";")
    ends = (at_a + at_b).tolist()
    return ["".join(joined[i:j].tolist())[:-1] for i, j in zip(ends[:-1], ends[1:])]


def alignment_summary(documents: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    Texts are aligned as by ``align``.  A link is a pair of tokens that end
    together; its count is how often its pair of ids is linked in all
    documents.  n_best counts the links whose pair is the most frequent of its
    B id.  groups_sha256 is the digest of all groups (``a1,a2|b1;a3|b2,b3``),
    or '' for a document without tokens.

    The counts are broadcast.  Of two tokens that end together the shorter is
    the end of the longer, so there are never more pairs than the bytes of
    both vocabularies.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _aligned(batches, bytes_path, pieces_path):
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], *(pa.array(np.diff(_flat(batch, ids)[1]), pa.int64()) for ids in ("a_ids", "b_ids")),
                pa.array([t and hashlib.sha256(t.encode()).hexdigest() for t in _group_texts(batch)], pa.string()),
                pa.ListArray.from_arrays(_offsets(_flat(batch, "a_sizes")[1]), pa.array(_links(batch))),
            ], ["doc_id", "n_a", "n_b", "groups_sha256", "links"])

    linked = stored(documents.select("doc_id", "text").mapInArrow(
        link, "doc_id bigint, n_a bigint, n_b bigint, groups_sha256 string, links array<bigint>"))
    counted = linked.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).toArrow()
    pairs, n = (counted[c].to_numpy().astype(np.int64) for c in ("pair", "n"))
    order = np.argsort(pairs)
    pairs, n = pairs[order], n[order]
    b = pairs & 0xFFFFFFFF
    best = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(best, b, n)
    shared = documents.sparkSession.sparkContext.broadcast((pairs, n, n == best[b]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, is_best = shared.value
        for batch in batches:
            links, ends = _flat(batch, "links")
            place = np.searchsorted(pairs, links)
            sums, bests = (np.append(0, np.cumsum(v[place], dtype=np.int64))[ends] for v in (counts, is_best))
            n_links = pa.array(np.diff(ends), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "n_a", "n_b")), n_links, n_links, pa.array(np.diff(bests)),
                 pa.array(np.diff(sums)), batch["groups_sha256"]],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return linked.mapInArrow(
        weigh, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
        "groups_sha256 string")
