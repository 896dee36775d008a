"""Results kept for a session follow their input; stores fail loudly."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lurelog.plans import capture_jobs, import_jobs


def test_new_lines_and_connections_are_seen(spark, data_root, scratch):
    source = os.path.join(data_root, "odd")
    for name in ("connections", "log_lines"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    before = capture_jobs.distinct_connections(spark, scratch).count()
    events = import_jobs.log_events(spark, scratch).count()
    more = spark.read.parquet(f"{source}/connections.parquet").limit(1).withColumn("conn_id", F.lit(-5).cast("long"))
    more.write.mode("append").parquet(f"{scratch}/connections.parquet")
    # A made-up record in a new file.
    line = "[2026-03-20 10:00:00] [LOGIN ATTEMPT] From 203.0.113.9:4000 | User: root"
    new = [("hpot-new", "honeypot_port_23.log", 1, line)]
    spark.createDataFrame(new, "sensor string, file_name string, line_no long, line string").write.mode("append").parquet(f"{scratch}/log_lines.parquet")
    assert capture_jobs.distinct_connections(spark, scratch).count() == before + 1
    assert import_jobs.log_events(spark, scratch).count() == events + 1


def test_messages_of_unknown_connections_are_labelled(spark, data_root):
    folder = os.path.join(data_root, "odd")
    known = spark.read.parquet(f"{folder}/connections.parquet").select("conn_id")
    assert capture_jobs.label_phases(spark, folder).join(known, "conn_id", "left_anti").count() > 0


def test_geo_cache_keeps_what_it_has(spark, scratch):
    def merge(*rows):
        table = spark.createDataFrame(rows, "ip string, looked_up_at timestamp_ntz, body string")
        table.write.mode("overwrite").parquet(f"{scratch}/geo.parquet")
        found = capture_jobs.latest_geo(spark, scratch, f"{scratch}/cache").collect()
        return {r["ip"]: r["body"] for r in found}, set(Path(scratch, "cache").rglob("*.parquet"))

    early, late = datetime(2026, 1, 1), datetime(2026, 1, 2)
    first, files = merge(("a", late, "{}"), ("b", early, "old"), ("b", early, "old"))
    assert first == {"a": "{}", "b": "old"}
    second, more = merge(("a", early, "stale"), ("b", late, "new"), ("c", late, None))
    assert second == {"a": "{}", "b": "new", "c": None}
    assert files < more
