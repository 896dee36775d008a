"""Long texts and payloads are shuffled as seldom as the jobs allow."""

import os
from datetime import datetime

from lurelog.operators import logs, reports, traffic

ROWS, SIZE = 4000, 250


def _moved(spark, table) -> int:
    """Bytes of the shuffle files that a run of ``table`` writes."""

    def files() -> dict:
        found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        paths = [found.apply(i) for i in range(found.size())]
        return {p.getPath(): p.length() for p in paths if p.getName().startswith("shuffle_") and p.getName().endswith(".data")}

    before = files()
    table() if callable(table) else table.write.format("noop").mode("overwrite").save()
    return sum(size for path, size in files().items() if path not in before)


def test_records_take_two_shuffles_of_the_text(spark):
    # Made-up commands of random characters, which don't compress.
    rows = [("s1", "honeypot_port_23.log", i, f"[2026-03-01 00:00:00] [SHELL COMMAND] {os.urandom(SIZE).hex()}") for i in range(1, ROWS + 1)]
    lines = spark.createDataFrame(rows, "sensor string, file_name string, line_no long, line string")
    assert ROWS * SIZE < _moved(spark, logs.records_of(lines)) < 2.5 * ROWS * 2 * SIZE


def _commands(spark):
    """Made-up sessions with one command of random characters each, which don't compress."""
    rows = []
    for i in range(1, 2 * ROWS, 2):
        client = f"10.0.{i >> 8}.{i & 255}:{i}"
        rows.append((i, f"[2026-03-01 00:00:00] [NEW CONNECTION]: Port: 23 IP: {client} | Name: A | Domain: a.test | Country: Peru | Continent: x"))
        rows.append((i + 1, f"[2026-03-01 00:00:00] [SHELL COMMAND] From {client} | Command: {os.urandom(SIZE).hex()}"))
    return spark.createDataFrame([("s1", "honeypot_port_23.log", *r) for r in rows], "sensor string, file_name string, line_no long, line string")


def test_records_take_one_shuffle_of_the_text(spark):
    assert ROWS * SIZE < _moved(spark, logs.records_of(_commands(spark))) < 1.5 * ROWS * 2 * SIZE


def test_counting_lines_moves_no_text(spark):
    lines = _commands(spark)
    assert _moved(spark, lambda: logs.count_lines(lines)) < 0.2 * ROWS * 2 * SIZE


def test_top_commands_move_commands_once(spark):
    commands = spark.range(ROWS).selectExpr("id AS session_id", "sha2(cast(id AS string), 512) AS command")
    sessions = spark.range(ROWS).selectExpr("id", "id AS attacker_id", "23 AS honeypot_port")
    top = reports.top_commands({"shellcommand": commands, "session": sessions})
    assert _moved(spark, top) < 1.8 * ROWS * 128


def test_message_flow_takes_one_shuffle_of_the_payload(spark):
    at = datetime(2026, 3, 1)
    rows = [(i // 10, i % 10, at, bytearray(os.urandom(2 * SIZE))) for i in range(ROWS)]
    messages = spark.createDataFrame(rows, "conn_id long, seq int, ts timestamp_ntz, payload binary")
    connections = spark.createDataFrame([(i, "s1", at) for i in range(ROWS // 10)], "conn_id long, sensor string, opened_at timestamp_ntz")
    configs = spark.createDataFrame([("s1", 20)], "sensor string, max_messages int")
    assert ROWS * SIZE < _moved(spark, traffic.message_flow(messages, connections, configs)) < 1.5 * ROWS * 2 * SIZE
