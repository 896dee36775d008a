"""Tables with the texts of logs take fewer bytes than with the session's usual codec."""

import os
from datetime import datetime
from urllib.parse import urlparse

from lurelog.plans import capture_jobs
from lurelog.plans.importer import import_logs


def _is_dense(spark, table, scratch) -> bool:
    """Whether the files of a written table are much smaller than its rows written plainly."""
    plain = f"{scratch}/plain"
    table.write.parquet(plain)
    size, usual = (sum(os.path.getsize(urlparse(f).path) for f in df.inputFiles()) for df in (table, spark.read.parquet(plain)))
    return 0 < size < 0.8 * usual


def _lines(spark):
    # Made-up commands of random hexadecimal digits.
    rows = [("s1", "honeypot_port_23.log", i, f"[2026-03-01 00:00:00] [SHELL COMMAND] From 192.0.2.1:4000 | Command: {os.urandom(200).hex()}") for i in range(1, 3000)]
    return spark.createDataFrame(rows, "sensor string, file_name string, line_no long, line string")


def test_records_of_an_import(spark, scratch):
    assert _is_dense(spark, import_logs(_lines(spark)).records.drop("payload"), scratch)


def test_messages_of_recorded_traffic(spark, scratch):
    at = datetime(2026, 3, 1)
    # Made-up payloads of random hexadecimal digits.
    rows = [(i // 10, i % 10, at, bytearray(os.urandom(200).hex().encode())) for i in range(3000)]
    spark.createDataFrame(rows, "conn_id long, seq int, ts timestamp_ntz, payload binary").write.parquet(f"{scratch}/messages.parquet")
    conns = [(i, "s1", "192.0.2.1", 4000, 23, at, at, "eof") for i in range(300)]
    columns = "conn_id long, sensor string, ip string, client_port int, honeypot_port int, opened_at timestamp_ntz, ended_at timestamp_ntz, end_signal string"
    spark.createDataFrame(conns, columns).write.parquet(f"{scratch}/connections.parquet")
    configs = spark.createDataFrame([("s1", "23", 20, at)], "sensor string, ports_spec string, max_messages int, deployed_at timestamp_ntz")
    configs.write.parquet(f"{scratch}/sensor_configs.parquet")
    assert _is_dense(spark, capture_jobs.flow(spark, scratch), scratch)
