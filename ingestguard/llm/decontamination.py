"""Find and remove passages of benchmark items in training documents.

The normalised items go into one suffix automaton, which knows every run of
words that any of them holds.  Each document's words stream through it once,
and it tells at every word how long a passage of some item ends there.
Passages that reach the window's length are hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestguard.llm.components import stored
from ingestguard.llm.token_ids import slices, text_bytes

#: Words of an item's passage that count as a hit; a shorter item counts as a whole.
WINDOW = 10
#: Item words in one automaton, and those of one piece of a longer item.
PART_WORDS, PIECE_WORDS = 300_000, 20_000

#: Lower-cases A-Z and turns all other ASCII but letters and digits into spaces.
_NORMAL = bytes(b + 32 if chr(b).isupper() and b < 128 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

OVERLAP = "struct<n_words: bigint, spans: array<struct<start: int, end: int, words: int>>, items: array<string>>"


class ItemAutomaton:
    """All runs of words of some items, with the windows among them marked by their items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.words.setdefault(w, len(self.words)) for w in words]) for item, words in items]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.marks: dict[int, dict[int, set]] = {}  # state -> passage length -> items
        for item, words in coded:
            for state, size in self._windows(words):
                self.marks.setdefault(state, {}).setdefault(size, set()).add(item)
        # The nearest marked state along the links, itself included, and the least length marked from there on.
        self.marked, self.least = [-1] * len(self.next), [1 << 60] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            above = self.link[state]
            own = self.marks.get(state)
            self.marked[state] = state if own else self.marked[above]
            self.least[state] = min(self.least[above], min(own) if own else 1 << 60)

    def _new(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the text read so far, after one more word of the same item."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        state = None if known is not None else self._new(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at < 0:
            return state
        target = self.next[at][word]
        if self.length[target] > self.length[at] + 1:  # only part of the target's runs end here: split it
            part = self._new(self.length[at] + 1, dict(self.next[target]), self.link[target])
            self.link[target] = part
            while at >= 0 and self.next[at].get(word) == target:
                self.next[at][word] = part
                at = self.link[at]
            target = part
        if state is None:
            return target
        self.link[state] = target
        return state

    def _windows(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """The state and length of every window of an item."""
        state, size = 0, min(self.window, len(words))
        for i, word in enumerate(words):
            state = self.next[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if i + 1 >= size > 0:
                yield state, size

    def hits(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """The stretches [first, last + 1] of words in windows, and the items these come from."""
        following, link, lengths, least = self.next, self.link, self.length, self.least
        spans: list[list[int]] = []
        sources = set()
        state = length = 0
        for i, word in enumerate(map(self.words.get, words)):
            if word is None:
                state = length = 0
                continue
            to = following[state].get(word)
            while to is None and state:
                state = link[state]
                length = lengths[state]
                to = following[state].get(word)
            if to is None:
                continue
            state, length = to, length + 1
            if length >= least[state]:
                longest, at = 0, self.marked[state]
                while at >= 0:
                    for size in self.marks[at]:
                        if size <= length:
                            longest = max(longest, size)
                            sources.add((at, size))
                    at = self.marked[link[at]]
                first = i + 1 - longest
                while spans and first <= spans[-1][1]:
                    first = min(first, spans.pop()[0])
                spans.append([first, i + 1])
        items = set().union(*(self.marks[at][size] for at, size in sources))
        return spans, items


def normal_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_NORMAL).split()


def _item_parts(benchmark: DataFrame, window: int, part_words: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The normalised items in parts of bounded size.  Pieces of a long item share window - 1 words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                words = normal_words((text or "").encode())
                rows += [(item, b" ".join(words[i:i + PIECE_WORDS]), min(PIECE_WORDS, len(words) - i))
                         for i in range(0, max(1, len(words) - window + 1), PIECE_WORDS - window + 1) if words]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.string(), pa.binary(), pa.int64()))],
                    ["item_id", "words", "n"])

    part, size = [], 0
    for row in (benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(cut, "item_id string, words binary, n bigint")
                .distinct().toLocalIterator()):
        if part and size + row.n > part_words:
            yield part
            part, size = [], 0
        part.append((row.item_id, bytes(row.words)))
        size += row.n
    yield part


@lru_cache(maxsize=1)
def _automaton(part: Broadcast, window: int) -> ItemAutomaton:
    return ItemAutomaton([(item, words.split()) for item, words in part.value], window)


def find_overlaps(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, name: str = "overlap",
                  part_words: int = PART_WORDS) -> DataFrame:
    """Add a column to documents: n_words, spans (start, end, words) and items.

    A span is a stretch of the text, in characters, that lies in passages of
    ``window`` words of an item, or in whole items with fewer words.  ``items``
    lists the item_ids they come from, as sorted text.  A null text has no
    words, nor has an item without letters or digits.  Items without an
    item_id count as one, listed as null.  Items of more than ``part_words``
    words in all are matched part by part, with the documents stored in between.
    """
    columns = [c for c in documents.columns if c.lower() != name.lower()]
    found = documents.select(*columns, F.expr(f"CAST(NULL AS {OVERLAP})").alias(name))
    schema = ", ".join(f"`{column}` {kind}" for column, kind in found.dtypes)
    for number, part in enumerate(_item_parts(benchmark, window, part_words)):
        items = documents.sparkSession.sparkContext.broadcast(part)  # at most part_words words

        def match(batches: Iterator[pa.RecordBatch], items: Broadcast = items) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(items, window)
            for batch in slices(batches):
                data, ends = text_bytes(batch["text"])
                data, rows = memoryview(data), []
                for a, b, earlier in zip(ends[:-1], ends[1:], batch[name].to_pylist()):
                    text = bytes(data[a:b])
                    words = normal_words(text)
                    rows.append(_overlap(text, words, *automaton.hits(words), earlier))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, batch.schema.field(name).type)],
                                                 batch.schema.names)

        found = (stored(found) if number else found).mapInArrow(match, schema)
    return found


def _overlap(text: bytes, words: list[bytes], spans: list[list[int]], items: set, earlier: dict | None) -> dict:
    """One document's result, joined with that of earlier items."""
    if earlier:
        items = items.union(earlier["items"])
    placed = []
    if spans or earlier and earlier["spans"]:
        at = [match.span() for match in _WORD.finditer(text.decode(errors="replace"))]
        if earlier:
            starts = {start: i for i, (start, _) in enumerate(at)}
            spans = spans + [[starts[s["start"]], starts[s["start"]] + s["words"]] for s in earlier["spans"]]
        joined: list[list[int]] = []
        for first, end in sorted(spans):
            if joined and first <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], end)
            else:
                joined.append([first, end])
        placed = [{"start": at[a][0], "end": at[b - 1][1], "words": b - a} for a, b in joined]
    return {"n_words": len(words), "spans": placed, "items": sorted(items, key=lambda item: (item is None, item))}


def hit_words(overlap: Column) -> Column:
    """Words of a document that lie in passages of items."""
    return F.aggregate(overlap["spans"]["words"], F.lit(0).cast("bigint"), lambda total, words: total + words)


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_coverage: float = 0.5) -> DataFrame:
    """Cut passages of benchmark items out of the texts; drop documents that consist of them.

    A document goes if more than ``max_coverage`` of its words lie in such
    passages.  All others stay, with their columns; a null text stays null.
    """
    found = find_overlaps(documents, benchmark, window, "_overlap")
    spans, text = F.col("_overlap.spans"), F.col("text")
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))
    left = F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(text, a + 1, b - a)), "")
    return (found.where(hit_words(F.col("_overlap")) <= max_coverage * F.col("_overlap.n_words"))
            .withColumn("text", F.when(F.size(spans) > 0, left).otherwise(text)).select(*documents.columns))
