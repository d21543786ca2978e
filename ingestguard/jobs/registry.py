"""All runnable jobs by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ingestguard.jobs import cells, people, reports, responses, streams, topics

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Every public job function of the job modules, keyed by its name."""
    found: dict[str, Job] = {}
    for module in (people, responses, topics, cells, streams, reports):
        for name in dir(module):
            fn = getattr(module, name)
            if not name.startswith("_") and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return dict(sorted(found.items()))
