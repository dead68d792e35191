"""Check job scan and shuffle costs using the Spark event log, since a result's query plan omits earlier actions."""

from __future__ import annotations

import json
import os
import shlex
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pyarrow.dataset as ds
import pytest

ROWS_READ_METRIC = "internal.metrics.input.recordsRead"
ROWS_SHUFFLED_METRIC = "internal.metrics.shuffle.write.recordsWritten"


def collect_stage_metrics(job: str, source: str, tmp_dir: Path) -> list[Counter]:
    """Run a job in a separate Spark session and return per-stage metrics, including rows read and shuffled."""
    (log_dir := tmp_dir / "events").mkdir()
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_dir.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.checkpoint.dir": tmp_dir / "shared",
        "spark.sql.warehouse.dir": tmp_dir / "warehouse",
        "spark.sql.shuffle.partitions": 4,
    }
    submit_args = [
        arg
        for name, value in spark_conf.items()
        for arg in ("--conf", f"{name}={value}")
    ]
    subprocess.run(
        [
            sys.executable,
            "-m",
            "aquifold",
            "run",
            job,
            source,
            "--master",
            "local[2]",
            "--output",
            tmp_dir / "result",
        ],
        env=os.environ
        | {"PYSPARK_SUBMIT_ARGS": shlex.join([*submit_args, "pyspark-shell"])},
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=300,
    )
    events = [
        json.loads(line)
        for log in log_dir.glob("local-*")
        for line in log.read_bytes().splitlines()
    ]
    stages = [
        event["Stage Info"]
        for event in events
        if event["Event"] == "SparkListenerStageCompleted"
    ]
    return [
        Counter({metric["Name"]: metric["Value"] for metric in stage["Accumulables"]})
        for stage in stages
    ]


@pytest.mark.parametrize(
    ("job", "table", "most_scans", "shuffled_per_fact"),
    [
        ("groundwater_monthly_means", "level_readings", 1, 0.25),
        # Scans: group size sampling, then percentiles.
        ("quality_trends", "lab_analyses", 2, 0.75),
        # Scans: duplicate keys, the write, its checksum, row counts and the final result.
        ("lab_analyses_standardize", "lab_analyses", 5, 2),
        # Scans: duplicate keys, nine for the three runs, fresh-side duplicates, digests, profiles and the row diff.
        ("lab_catalog_reconcile", "lab_analyses", 14, 4),
    ],
)
def test_job_stays_within_scan_and_shuffle_limits(
    small, tmp_path, job, table, most_scans, shuffled_per_fact
):
    stages = collect_stage_metrics(job, small, tmp_path)
    row_count = ds.dataset(f"{small}/{table}.parquet").count_rows()
    assert (
        1
        <= sum(stage[ROWS_READ_METRIC] > row_count / 2 for stage in stages)
        <= most_scans
    )
    assert (
        0
        < sum(stage[ROWS_SHUFFLED_METRIC] for stage in stages)
        <= shuffled_per_fact * row_count
    )
