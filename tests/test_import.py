import datetime as dt
import os

import pytest
import model
from lurelog.operators import logs
from lurelog.plans.importer import import_logs
from lurelog.sources import tables as S

# Log lines made up for the tests: addresses come from documentation ranges,
# and the odd rows (a stray fragment, CR line ends, a repeated row, a forged
# record inside a payload, a bad endpoint, a token in an error) are planted.
P21 = [
    "[2024-03-01 10:00:30] [NEW CONNECTION]: Port: 21 IP: 203.0.113.5:41000 | Name: Unknown | Domain: Unknown | Country: Unknown | Continent: Unknown",
    "[2024-03-01 10:00:31] [LOGIN ATTEMPT] From 203.0.113.5:41000 | User: USER anonymous",
    "PASS guest",
    "[2024-03-01 10:00:32] [CONNECTION CLOSED] clent 203.0.113.5:41000 disconnected",
    "[2024-03-01 10:02:02] [NEW CONNECTION]: Port: 21 IP: 192.0.2.10:40001 | Name: Other Net | Domain: example.org | Country: Chile | Continent: South America",
]
P23 = [
    "stray line before any header",
    "[2024-03-01 10:00:00] Listener started on port 23",
    "[2024-03-01 10:00:01] [NEW CONNECTION]: Port: 23 IP: 192.0.2.10:40001 | Name: Example Net | Domain: example.net | Country: Brazil | Continent: South America",
    "[2024-03-01 10:00:01] [LOGIN ATTEMPT] From 192.0.2.10:40001 | User: guest",
    "[2024-03-01 10:00:02] [LOGIN ATTEMPT] From 192.0.2.10:40001 | User: ROOT\r",
    '[2024-03-01 10:00:03] [PASSWORD ATTEMPT] From 192.0.2.10:40001 | Password: a,"b" | c',
    "[2024-03-01 10:00:04] [SHELL COMMAND] From 192.0.2.10:40001 | Command: cd /tmp",
    "uname -a\recho ${a[0]}",
    "[2024-03-01 10:00:05] [SHELL COMMAND] From 192.0.2.10:40001 | Command: echo [LOGIN ATTEMPT]",
    "[2024-03-01 10:00:06] [CONNECTION CLOSED] clent 192.0.2.10:40001 disconnected",
    "[2024-03-01 10:01:00] [NEW CONNECTION]: Port: 23 IP: 198.51.100.7:50000 | Unable to get ip location: https://geo.invalid/x?token=abc123&q=1 failed",
    "[2024-03-01 10:01:01] [LOGIN ATTEMPT] From 198.51.100.7:50000 | User: admin x",
    "[2024-03-01 10:01:31] [CONNECTION TIMEOUT] client 198.51.100.7:50000 did not respond.",
    "[2024-03-01 10:02:00] [NEW CONNECTION]: Port: 23 IP: 192.0.2.10:40001 | Name: Other Net | Domain: example.org | Country: Chile | Continent: South America",
    "[2024-03-01 10:02:05] [LOGIN ATTEMPT] From 192.0.2.10:40001 | User: test",
    "[2024-03-01 10:02:06] [NEW CONNECTION]: Port: 23 IP: 10.250.0.1:5:6 | Name: A | Domain: b | Country: C | Continent: D",
    "[2024-03-01 10:02:07] [SHELL COMMAND] From 10.250.0.1:5:6 | Command: x [2024-03-01 10:02:08] y",
    "[2024-02-30 10:00:00] not a time, a continuation",
    "[2024-03-01 09:59:59] [PASSWORD ATTEMPT] From 192.0.2.10:40001 | Password: clock went back",
]


def built_rows():
    rows = [("s1", "honeypot_port_21.log", i + 1, line) for i, line in enumerate(P21)]
    rows += [("s1", "honeypot_port_23.log", i + 1, line) for i, line in enumerate(P23)]
    rows += [("s1", "honeypot_port_23.log", 3, P23[2])]
    rows += [("s2", "honeypot_port_23.log", 1, P23[2]), ("s2", "honeypot_port_23.log", 2, P23[3].replace("guest", "other"))]
    rows += [("s1", "honeypot_main.log", 1, P23[2])]
    return rows


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, S.ddl("log_lines"))


def compare(spark, rows, bucket_rows):
    expected = model.import_tables(rows)
    imp = import_logs(lines_frame(spark, rows), bucket_rows=bucket_rows)
    for name in ["attacker", "session", "loginattempt", "passwordattempt", "shellcommand"]:
        got = sorted(tuple(r) for r in imp.table(name).collect())
        want = sorted(tuple(r) for r in expected[name])
        assert got == want, name
    ev = sorted((r["ord"], r["sensor"], r["file_name"], r["line_no"], r["piece"], r["type"]) for r in imp.events.collect())
    want_ev = [(e["ord"], e["sensor"], e["file_name"], e["line_no"], e["piece"], e["type"]) for e in expected["events"]]
    assert ev == want_ev
    reasons = sorted((r["line_no"], r["reason"]) for r in imp.rejects.collect())
    assert reasons == sorted((r["line_no"], why) for r, why in expected["rejects"])


@pytest.mark.parametrize("bucket_rows", [2, 1 << 20])
def test_built_rows_match_model(spark, bucket_rows):
    compare(spark, built_rows(), bucket_rows)


def test_built_rows_details(spark):
    imp = import_logs(lines_frame(spark, built_rows()), bucket_rows=3)
    attackers = {r["ip_address"]: r for r in imp.attacker.collect()}
    assert attackers["192.0.2.10"]["country"] == "Brazil "
    commands = [r["command"] for r in imp.shellcommand.orderBy("id").collect()]
    assert commands[0] == "cd /tmp\nuname -a\necho ${a[0]}\n"
    users = [r["username"] for r in imp.loginattempt.orderBy("id").collect()]
    assert "USER anonymous" in users and "ROOT" in users
    rejects = imp.rejects.collect()
    assert {r["reason"] for r in rejects} == {"pattern", "endpoint", "orphan"}
    assert all("abc123" not in r["text"] for r in rejects)


def test_orphans_keep_their_whole_text(spark):
    # Made-up details without a session: as usually written, and with a time and an ending of their own.
    texts = [
        "[2026-03-01 00:00:01] [LOGIN ATTEMPT] From 192.0.2.1:5 | User: root",
        "[2026-03-01 00:00:02] [SHELL COMMAND] From 192.0.2.1:5 | Command: ls\n\n",
        "x [2026-3-1 0:0:3] [PASSWORD ATTEMPT] From 192.0.2.1:5 | Password: a\nb",
    ]
    lines = "\n".join(texts).split("\n")
    rows = [("s", "honeypot_port_1.log", n, line) for n, line in enumerate(lines, 1)]
    imp = import_logs(lines_frame(spark, rows))
    assert [r["text"] for r in imp.rejects.orderBy("line_no").collect()] == [t + "\n" for t in texts]
    assert imp.events.filter("text is null").count() == 2


def test_records_cross_blocks(spark):
    rows = [("s", "honeypot_port_1.log", n, line) for n, line in enumerate(["lost", "[2026-03-01 00:00:01] a", "b", "c", "d\r[2026-03-01 00:00:02] e", "f"], 1)]
    for size in (1, 2, 3, 100):
        got = [(r["line_no"], r["piece"], r["text"]) for r in logs.records_of(lines_frame(spark, rows + rows), bucket_rows=size).orderBy("line_no").collect()]
        assert got == [(2, 0, "[2026-03-01 00:00:01] a\nb\nc\nd\n"), (5, 1, "[2026-03-01 00:00:02] e\nf\n")]


def test_scan_splits_carriage_returns(spark):
    rows = [("s", "honeypot_port_1.log", 1, "a\r\rb\r"), ("s", "honeypot_port_1.log", 1, "a\r\rb\r"), ("s", "honeypot_port_1.log", 2, "\r")]
    got = [(r["line_no"], r["piece"], r["text"]) for r in logs.scan_lines(lines_frame(spark, rows)).orderBy("line_no", "piece").collect()]
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (2, 0, "")]


def test_header_rules(spark):
    rows = [
        ("s", "honeypot_port_1.log", 1, "x [2024-3-5 1:2:3] first"),
        ("s", "honeypot_port_1.log", 2, "[0] then [2024-03-05 01:02:04] not a header"),
        ("s", "honeypot_port_1.log", 3, "[2024-03-05 01:02:60] bad second"),
    ]
    recs = logs.records_of(lines_frame(spark, rows), bucket_rows=1).collect()
    assert len(recs) == 1
    assert recs[0]["ts"] == dt.datetime(2024, 3, 5, 1, 2, 3)
    assert recs[0]["text"].count("\n") == 3


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_given_tables_match_model(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = [tuple(r) for r in S.log_lines(spark, data_dir).collect()]
    compare(spark, rows, bucket_rows=64)


def test_clean_import_keeps_failed_lookups(spark):
    imp = import_logs(lines_frame(spark, built_rows()), clean=True, bucket_rows=4)
    attackers = {r["ip_address"]: r for r in imp.attacker.collect()}
    assert attackers["198.51.100.7"]["country"] is None
    assert attackers["192.0.2.10"]["country"] == "Brazil"
    users = [r["username"] for r in imp.loginattempt.collect()]
    assert "USER anonymous\nPASS guest" in users
    commands = [r["command"] for r in imp.shellcommand.collect()]
    assert "echo [LOGIN ATTEMPT]" in commands
