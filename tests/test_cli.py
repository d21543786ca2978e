"""The command-line runner lists jobs, writes results and fails a failed report."""

from __future__ import annotations

from ingestguard.__main__ import main
from tests.conftest import tables


def test_list(capsys):
    assert main(["--list"]) == 0
    assert "full_load_count_check" in capsys.readouterr().out.split()


def test_run_and_write(spark, scratch):
    out = f"{scratch}/count"
    assert main(["row_count", tables("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).first()["count"] == spark.read.parquet(
        f"{tables('sf0.001')}/people_warehouse.parquet").count()


def test_failed_report_fails_the_run(spark):
    folder = tables("sf0.001")
    equal = (spark.read.parquet(f"{folder}/people.parquet").count()
             == spark.read.parquet(f"{folder}/people_warehouse.parquet").count())
    assert main(["full_load_count_check", folder, "--fail"]) == (0 if equal else 1)
