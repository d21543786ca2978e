"""DuckDB SQL that states the exact result of a job, used to test the job.

Each ``<job>.sql`` file beside the jobs is plain SQL over views named like
the landed tables.  The tests run it with DuckDB and compare its rows with
those of the Spark job.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Every ``<job>.sql`` beside the jobs, keyed by job name."""
    found = {}
    for item in resources.files("ingestguard.jobs").iterdir():
        if item.name.endswith(".sql"):
            found[item.name[:-4]] = item.read_text(encoding="utf-8")
    return dict(sorted(found.items()))
