"""Text logs on disk: written, read back and imported."""

import os
from pathlib import Path

import model
import pytest

from lurelog.plans import import_jobs
from lurelog.sources import tables as S


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "60b")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture()
def many_writers(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_throughput_counts(spark, data_root):
    folder = os.path.join(data_root, "odd")
    row = import_jobs.import_throughput(spark, folder).first()
    rows = [tuple(r) for r in S.log_lines(spark, folder).collect()]
    assert row.records == len(model.records(rows)) and row.events == len(model.import_tables(rows)["events"])
    assert row.seconds > 0 and abs(row.lines_per_s * row.seconds - row.lines) < 1e-6 * row.lines
