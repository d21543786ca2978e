"""Compared pairs must grow with a group's size, not with its square."""

from __future__ import annotations

import random

import pytest

from ingestguard.llm import near_duplicates


def compared_pairs(spark, monkeypatch, texts: list[str]) -> tuple[int, int]:
    """How many pairs were compared, and how many groups were found."""
    found = []
    confirm = near_duplicates.confirm

    def counted(pairs, texts):
        result = confirm(pairs, texts)
        found.append(result.count())
        return result

    monkeypatch.setattr(near_duplicates, "confirm", counted)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    groups = near_duplicates.near_duplicates(documents).select("component_id").distinct().count()
    monkeypatch.undo()
    return sum(found), groups


def texts(kind: str, n: int) -> list[str]:
    rng = random.Random(n)
    word = lambda: f"w{rng.randrange(10 ** 9)}"
    common = [f"c{i}" for i in range(100)]
    if kind == "common passage":
        return [" ".join(common[:60] + [word() for _ in range(40)]) for _ in range(n)]
    changed = []
    for _ in range(n):  # scattered changes keep copies apart from each other, and from the text they stem from
        own = list(common)
        for place in rng.sample(range(100), 5):
            own[place] = word()
        changed.append(" ".join(own))
    return changed


@pytest.mark.parametrize("kind", ["common passage", "scattered changes"])
def test_compared_pairs_grow_with_the_group(spark, monkeypatch, kind):
    small, groups = compared_pairs(spark, monkeypatch, texts(kind, 150))
    large, _ = compared_pairs(spark, monkeypatch, texts(kind, 300))
    assert large <= 2.5 * small and groups > 100
