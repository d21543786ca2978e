"""Token ids of whole texts, with each distinct word encoded once.

BPE vocabularies split a text before a space that leads a word, and between a
letter and a punctuation mark, before they merge anything.  A text's ids are
therefore those of the pieces between such places, one after another, and
only pieces not met before go through the tokenizers library.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Text bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 2 << 20
#: Distinct pieces that a worker remembers; later ones are encoded again when they return.
REMEMBERED = 600_000
#: Bytes that may begin a word after a space: not white space, and no lead byte of wide white space.
WORD_LEADS = np.array([b > 32 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])
#: Marks that end a run of ASCII letters.  Added tokens such as <|endoftext|> hold none of them.
MARKS = np.isin(np.arange(256), list(b".,;:!?#*$%&)"))
LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins and ends; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text at most."""
    for batch in batches:
        ends = text_bytes(batch[column])[1]
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


class PieceEncoder:
    """Encodes batches of texts; equal to encoding each text with the library itself."""

    def __init__(self, tokenizer: Tokenizer, long_piece: int = 0,
                 encode_long: Callable[[Tokenizer, str], np.ndarray] | None = None, remembered: int = REMEMBERED):
        """``encode_long`` encodes pieces of ``long_piece`` bytes or more."""
        self.remembered = remembered
        self.tokenizer = tokenizer
        self.long_piece, self.encode_long = long_piece, encode_long
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.sizes = np.zeros(0, np.int32)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Bytes at which a piece may begin."""
        cut = np.zeros(len(data), bool)
        cut[:-1] = (data[:-1] == 32) & WORD_LEADS[data[1:]]
        cut[1:] |= LETTERS[data[:-1]] & MARKS[data[1:]]
        return cut

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
        ids, sizes = [], []
        words = [p.decode() for p in pieces]
        for first in range(0, len(words), 512):
            group = words[first:first + 512]
            if self.encode_long and max(map(len, group)) >= self.long_piece:
                found = [self.encode_long(self.tokenizer, w) if len(w) >= self.long_piece
                         else self.tokenizer.encode(w, add_special_tokens=False).ids for w in group]
            else:
                encoded = self.tokenizer.encode(group, is_pretokenized=True, add_special_tokens=False)
                numbers = encoded.word_ids
                if None not in numbers:
                    ids.append(np.array(encoded.ids, np.uint32))
                    sizes.append(np.bincount(np.array(numbers, np.int64), minlength=len(group)))
                    continue
                # Ids of added tokens carry no word number.
                found = [e.ids for e in self.tokenizer.encode_batch(group, add_special_tokens=False)]
            ids.extend(np.array(f, np.uint32) for f in found)
            sizes.append(np.array([len(f) for f in found]))
        return ids, np.concatenate(sizes).astype(np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin and end."""
        data, ends = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), ends
        cut = self._cuts(data)
        cut[ends[:-1][ends[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts),
            [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        slot = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(slot < 0)
        ids, sizes = self.ids, self.sizes
        if len(new):
            new_pieces = [distinct[i] for i in new]
            new_ids, new_sizes = self._encode_pieces(new_pieces)
            slot[new] = len(sizes) + np.arange(len(new))
            ids, sizes = np.concatenate([ids, *new_ids]), np.concatenate([sizes, new_sizes])
            if len(sizes) <= self.remembered:
                self.known.update(zip(new_pieces, slot[new].tolist()))
                self.ids, self.sizes = ids, sizes
        first = np.cumsum(sizes, dtype=np.int64) - sizes
        used = slot[pieces.indices.to_numpy()]
        counts = sizes[used]
        reached = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        take = np.repeat((first[used] - reached[:-1]).astype(np.int32), counts)
        take += np.arange(len(take), dtype=np.int32)
        return ids[take], reached[np.searchsorted(starts, ends)]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per tokenizer file and Python worker."""
    return PieceEncoder(Tokenizer.from_file(path))
