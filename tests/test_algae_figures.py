"""Tests for the algae dashboard and its aggregates. The inline rows are synthetic."""

from __future__ import annotations

import pytest

from aquifold.plans.algae import publication
from aquifold.plans.algae.campaigns import aggregate_dashboard
from aquifold.plans.algae.jobs import algae_dashboard_publish
from aquifold.sinks.store import Store
from tests.comparison import assert_rows_equal

DASHBOARD_SCHEMA = """site_name string, period string, series string, result double, site_id bigint, territory_type string,
    territory_code string"""


def test_placement_count_includes_nulls_and_ignores_duplicates(frame):
    placements = [
        (1, "SAGE", "a"),
        (1, "SAGE", "a"),
        (1, "SAGE", None),
        (1, None, "SAGE"),
        (2, "SAGE", "a"),
        (None,) * 3,
    ]
    rows = [
        ("Anse", "2020", "Surface", float(result), *placement)
        for result, placement in enumerate(placements)
    ]
    rows += [(None, None, "Surface", None, None, None, None)] * 2 + [
        ("Ria", None, None, None, 3, "SAGE", "a")
    ]
    aggregated_df = aggregate_dashboard(frame(DASHBOARD_SCHEMA, rows).repartition(3))
    assert_rows_equal(
        aggregated_df,
        [("Anse", "2020", "Surface", 5.0, 5), (None, None, "Surface", None, 1)],
    )
    assert aggregated_df.dtypes[-1] == ("placements", "bigint")
    assert aggregate_dashboard(frame(DASHBOARD_SCHEMA, [])).isEmpty()


def test_aggregation_does_not_shuffle_by_territory(frame, capsys):
    aggregate_dashboard(
        frame(
            DASHBOARD_SCHEMA,
            [("Anse", "2020", "Surface", 1.0, 1, "SAGE", code) for code in "ab"],
        )
    ).explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert shuffles and not any("territory" in line for line in shuffles)


def test_dashboard_reads_written_series_and_failure_publishes_nothing(
    spark, tiny, target, monkeypatch
):
    input_files = []

    def failing_dashboard(series, *_):
        input_files.extend(series.inputFiles())
        raise RuntimeError("stopped")

    monkeypatch.setattr(publication, "dashboard", failing_dashboard)
    with pytest.raises(RuntimeError, match="stopped"):
        algae_dashboard_publish(spark, tiny, target)
    assert input_files and all("/algae_series/" in path for path in input_files)
    assert Store(spark, target).names() == []
