from __future__ import annotations

import inspect
from datetime import date
from pathlib import Path

import pytest

from aquifold import cli
from aquifold.catalogue import jobs


def test_parse_option_handles_json_dates_and_strings():
    assert cli.parse_option("alpha=0.01") == ("alpha", 0.01)
    assert cli.parse_option("target=/data/a=b") == ("target", "/data/a=b")
    assert cli.parse_option("start=2019-01-01") == ("start", date(2019, 1, 1))
    assert cli.parse_option('run_dates=["2021-12-01", null]') == (
        "run_dates",
        [date(2021, 12, 1), None],
    )


def test_list_prints_jobs_with_options(capsys):
    cli.main(["list"])
    assert "quality_trends(target, years, alpha)" in capsys.readouterr().out


def test_every_job_is_documented_and_requires_only_spark_and_source():
    job_docs = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    for name, job in jobs().items():
        inspect.signature(job).bind("spark", "source")
        assert f"| `{name}` |" in job_docs


def test_run_passes_options_to_job(spark, tiny, target):
    cli.main(
        ["run", "quality_annual_q90", tiny, "years=[2019, 2021]", "--output", target]
    )
    assert {row.year for row in spark.read.parquet(target).collect()} == {2019, 2021}


@pytest.mark.parametrize(
    "arguments", [["no_such_job", "."], ["quality_trends", ".", "beta=1"]]
)
def test_invalid_arguments_fail_before_spark_starts(capsys, arguments):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])
    assert "error:" in capsys.readouterr().err
