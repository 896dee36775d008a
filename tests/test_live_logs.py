"""Growing log files, session ends and pairs of credentials against plain Python."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import model

from lurelog.plans import import_jobs, report_jobs
from lurelog.sources import tables as S

DETAILS = {"LOGIN": "logins", "PASSWORD": "passwords", "SHELL": "commands"}
END_LINES = {
    "limit": r"\[MESSAGE LIMIT\] client ([0-9.:]+) already sent [0-9]+ messages\.",
    "closed": r"\[CONNECTION CLOSED\] clent ([0-9.:]+) disconnected",
    "timeout": r"\[CONNECTION TIMEOUT\] client ([0-9.:]+) did not respond\.",
    "error": r"\[CONNECTION ERROR\] connection with client ([0-9.:]+) error",
}


def given_rows(spark, data_root, folder="odd"):
    return sorted({tuple(r) for r in S.log_lines(spark, os.path.join(data_root, folder)).collect()})


def import_by_hand(rows, growth):
    """One run per date and a closing one, as a single process would do it."""
    events = model.import_tables(rows)["events"]
    starts, reach, taken, runs = defaultdict(list), Counter(), Counter(), []
    for r in model.records(rows):
        starts[r["sensor"], r["file_name"]].append((r["line_no"], r["piece"]))
    numbers = {(s, f): sorted(n for s2, f2, n, _ in rows if (s2, f2) == (s, f)) for s, f, *_ in rows if model.PORT_LOG.fullmatch(f)}
    attackers, sessions, done = set(), defaultdict(list), set()
    place = lambda e: (e["ts"], e["sensor"], e["file_name"], e["line_no"], e["piece"])
    for day in [*sorted({g[2].date() for g in growth}), None]:
        run = Counter()
        for sensor, name, at, count, _ in growth:
            if at.date() == day:
                reach[sensor, name] = max(reach[sensor, name], count)
        for file, lines in numbers.items():
            upto = reach[file] if day else 10**9
            run["lines"] += sum(taken[file] < n <= upto for n in lines)
            taken[file] = max(taken[file], upto)
        new = []
        for e in events:
            file = e["sensor"], e["file_name"]
            later = [s for s in starts[file] if s > (e["line_no"], e["piece"])]
            if place(e) not in done and (day is None or (later and min(later)[0] <= taken[file])):
                done.add(place(e))
                new.append(e)
        run["events"] = len(new)
        for e in new:
            if e["type"] == "CONNECTION" and model.endpoint_ok(e["endpoint"], e["honeypot_port"]):
                run["sessions"] += 1
                run["attackers"] += (ip := e["endpoint"].split(":")[0]) not in attackers
                attackers.add(ip)
                sessions[e["sensor"], e["endpoint"]].append(place(e))
        for e in new:
            if e["type"] in DETAILS:
                run[DETAILS[e["type"]] if any(s < place(e) for s in sessions[e["sensor"], e["endpoint"]]) else "orphans"] += 1
        runs.append((day, run))
    return runs


def ends_by_hand(rows):
    tables = model.import_tables(rows)
    sessions = [e for e in tables["events"] if e["type"] == "CONNECTION" and model.endpoint_ok(e["endpoint"], e["honeypot_port"])]
    files = defaultdict(list)
    for r in model.records(rows):
        files[r["sensor"], r["file_name"]].append(r)
    out = {}
    for number, s in enumerate(sessions, 1):
        out[number] = (None, None, None)
        for r in files[s["sensor"], s["file_name"]]:
            if (r["line_no"], r["piece"]) <= (s["line_no"], s["piece"]):
                continue
            head = r["text"].split("\n")[0]
            ends = [name for name, p in END_LINES.items() if (m := re.fullmatch(r"\[[0-9 :-]+\] " + p, head)) and m[1] == s["endpoint"]]
            if ends:
                out[number] = (ends[0], r["ts"], int((r["ts"] - s["ts"]).total_seconds()))
                break
            if s["endpoint"] in re.findall(r"\[NEW CONNECTION\]: Port: [0-9]+ IP: ([0-9.:]+) ", r["text"]):
                break
    return out


def test_session_ends_equal_a_pass_over_each_file(spark, data_root):
    for folder in ("odd", "sf0.001"):
        found = import_jobs.session_ends(spark, os.path.join(data_root, folder)).collect()
        assert {r.session_id: tuple(r)[1:] for r in found} == ends_by_hand(given_rows(spark, data_root, folder))
        assert len(found) == len({r.session_id for r in found})


def test_credentials_and_urls(spark, data_root):
    folder = "sf0.001"
    tables = model.import_tables(given_rows(spark, data_root, folder))
    owner = {s[0]: s[1] for s in tables["session"]}
    latest, login, pairs, who = {}, {}, Counter(), defaultdict(set)
    number = 0
    for e in tables["events"]:
        key = e["sensor"], e["endpoint"]
        if e["type"] == "CONNECTION" and model.endpoint_ok(e["endpoint"], e["honeypot_port"]):
            number += 1
            latest[key] = number
        elif e["type"] == "LOGIN" and key in latest:
            login[latest[key]] = e["payload"]
        elif e["type"] == "PASSWORD" and latest.get(key) in login:
            pair = login[latest[key]], e["payload"]
            pairs[pair] += 1
            who[pair].add(owner[latest[key]])
    top = sorted(pairs, key=lambda p: (-pairs[p], *p))[:100]
    found = report_jobs.top_credentials(spark, os.path.join(data_root, folder)).orderBy("rank").collect()
    assert top and [tuple(r) for r in found] == [(*p, pairs[p], len(who[p]), i) for i, p in enumerate(top, 1)]

    urls = defaultdict(list)
    for _, session, command, ts in tables["shellcommand"]:
        for url in set(re.findall(r"(?ai:https?)://[^\t-\r '\"`;|&<>()]+", command)):
            urls[url].append((session, ts))
    found = {r.url: tuple(r)[1:] for r in report_jobs.download_urls(spark, os.path.join(data_root, folder)).collect()}
    assert urls and found == {
        url: (len(s), len({x for x, _ in s}), len({owner[x] for x, _ in s}), min(t for _, t in s), max(t for _, t in s)) for url, s in urls.items()
    }
