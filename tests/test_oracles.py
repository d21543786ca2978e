"""Every job that has a SQL statement of its result matches it, on clean and odd tables."""

from __future__ import annotations

import pytest

from ingestguard.jobs import cells, people, responses, streams, topics
from ingestguard.jobs.oracles import oracle_queries
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import tables

JOB_MODULES = [cells, people, responses, streams, topics]


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


ORACLES = oracle_queries()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, name, scale):
    folder = tables(scale)
    got = spark_rows(job(name)(spark, folder))
    want = duck_rows(duck(folder), ORACLES[name])
    assert got == want, diff(got, want)
