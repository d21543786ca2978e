"""Linked pages are fetched whole, each once, over failures and restarts."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ingestguard.plans.paging import fetch_linked_pages


def _site(folder: str, links: dict[str, str | None]) -> None:
    """Made-up pages as files, each naming the next one."""
    for name, link in links.items():
        with open(f"{folder}/{name}", "w") as page:
            json.dump({"next": link and f"file://{folder}/{link}"}, page)


def _fetch(spark, folder, *starts):
    urls = spark.createDataFrame([(f"file://{folder}/{s}" if s else None,) for s in starts], "url string")
    pages = fetch_linked_pages(urls, f"{folder}/requests", F.get_json_object("body", "$.next")).collect()
    return sorted((p.url.rsplit("/", 1)[-1], p.start.rsplit("/", 1)[-1], p.position, p.attempts, p.error is None) for p in pages)


def test_chains_end_in_loops_failures_and_shared_pages(spark, scratch):
    _site(scratch, {"a1": "a2", "a2": "a3", "a3": "a1", "b1": "gone", "behind": None, "c1": "a2", "d1": None})
    assert _fetch(spark, scratch, "a1", "a1", "b1", "c1", "d1", None) == [
        ("a1", "a1", 1, 1, True), ("a2", "a1", 2, 1, True), ("a3", "a1", 3, 1, True), ("b1", "b1", 1, 1, True),
        ("c1", "c1", 1, 1, True), ("d1", "d1", 1, 1, True), ("gone", "b1", 2, 3, False)]
    log = spark.read.parquet(f"{scratch}/requests")
    assert log.count() == 9 and log.where("error LIKE '%gone%'").count() == 3


def test_second_run_requests_only_what_is_new(spark, scratch):
    _site(scratch, {"a1": "a2", "a2": None})
    first = _fetch(spark, scratch, "a1")
    _site(scratch, {"b1": "a1"})
    assert _fetch(spark, scratch, "a1", "b1") == [*first, ("b1", "b1", 1, 1, True)]
    assert spark.read.parquet(f"{scratch}/requests").count() == 3


def test_nothing_to_fetch(spark, scratch):
    assert _fetch(spark, scratch, None) == []
