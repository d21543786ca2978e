"""Benchmark passages in documents against a plain search, on made-up rows."""

from __future__ import annotations

import random
import re

import pytest

from ingestguard.llm.decontamination import decontaminate, find_overlaps


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text: str | None, items: list[tuple[str | None, str | None]]) -> tuple[int, set[int], set[str | None]]:
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        own = split(item_text)
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words)):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(words), hit, found


@pytest.mark.parametrize("part_words", [60, 10_000])
def test_overlaps_equal_a_plain_search(spark, part_words):
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["a", "B", "é", "c1", "A-b"]) for _ in range(n))
    items = [(f"i{k}", some(rng.choice([2, 5, 9, 10, 11, 40]))) for k in range(25)]
    items += [items[3], ("copy", items[3][1]), (None, "only here, without an id"), ("none", None), ("marks", "?! -")]
    texts = [None, "", "?", "Only HERE -- without\nan id!", *(some(rng.choice([3, 12, 200])) for _ in range(60))]
    texts += [f"zz {items[k][1]} zz {items[k + 1][1].upper()} zz" for k in range(20)]
    documents = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id bigint, text string, items string")
    found = find_overlaps(documents, spark.createDataFrame(items, "item_id string, text string"), part_words=part_words).collect()
    assert len(found) == len(texts)
    for r in found:
        n_words, hit, sources = plain_search(r.text, items)
        own = r.overlap
        assert (own.n_words, sum(s.words for s in own.spans), set(own.items)) == (n_words, len(hit), sources)
        assert sum(len(split(r.text[s.start:s.end])) for s in own.spans) == len(hit)


def test_passages_are_cut_and_copies_dropped(spark):
    item = "what is the name of the man who stood at the old door that day"  # made up for the test
    rows = [(1, f"A long text about doors and days, with many words of its own. {item.title()}? So it goes on and ends."),
            (2, item), (3, None), (4, "clean")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([("q", item)], "item_id string, text string")
    found = {r.doc_id: r.text for r in decontaminate(documents, benchmark).collect()}
    assert found == {1: rows[0][1].replace(item.title(), ""), 3: None, 4: "clean"}
    assert decontaminate(documents, benchmark.limit(0)).count() == 4
    assert decontaminate(documents.limit(0), benchmark).count() == 0
