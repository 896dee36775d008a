"""A sequential model of the log import, written for the tests: one pass
over the lines of each file, then one pass over the events in order, as a
single-process importer would do it."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

PORT_LOG = re.compile(r"honeypot_port_[0-9]+\.log")
BRACKET = re.compile(r"\[([0-9 :-]+)\]")
TIME = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})")
CONN = re.compile(r"\[NEW CONNECTION\]: Port: ([0-9]+) IP: ([0-9.:]+) \| Name: ([^|]+) \| Domain: ([^|]+) \| Country: ([^|]+)")
LOGIN = re.compile(r"\[LOGIN ATTEMPT\] From ([0-9.:]+) \| User: ([^\n]+)")
PASSWORD = re.compile(r"\[PASSWORD ATTEMPT\] From ([0-9.:]+) \| Password: ([^\n]+)")
SHELL = re.compile(r"\[SHELL COMMAND\] From ([0-9.:]+) \| Command: (.+)", re.S)
TAGS = [("CONNECTION", "[NEW CONNECTION]", CONN), ("LOGIN", "[LOGIN ATTEMPT]", LOGIN), ("PASSWORD", "[PASSWORD ATTEMPT]", PASSWORD), ("SHELL", "[SHELL COMMAND]", SHELL)]


def header_time(text):
    m = BRACKET.search(text)
    if not m:
        return None
    t = TIME.fullmatch(m.group(1))
    if not t:
        return None
    y, mo, d, h, mi, s = (int(x) for x in t.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def records(rows):
    files = defaultdict(dict)
    for sensor, file_name, line_no, line in rows:
        if PORT_LOG.fullmatch(file_name):
            files[(sensor, file_name)][line_no] = line
    out = []
    for (sensor, file_name), lines in files.items():
        current = None
        for line_no in sorted(lines):
            value = lines[line_no]
            if value.endswith("\r"):
                value = value[:-1]
            for piece, text in enumerate(re.split(r"\r\n|\r", value)):
                ts = header_time(text)
                if ts is not None:
                    current = {"sensor": sensor, "file_name": file_name, "line_no": line_no, "piece": piece, "ts": ts, "lines": [text]}
                    out.append(current)
                elif current is not None:
                    current["lines"].append(text)
    for r in out:
        r["text"] = "".join(t + "\n" for t in r.pop("lines"))
    return out


def classify(record):
    for kind, tag, pattern in TAGS:
        if tag in record["text"]:
            m = pattern.search(record["text"])
            return kind, m
    return None, None


def endpoint_ok(endpoint, port):
    parts = endpoint.split(":")
    if len(parts) != 2 or not parts[0] or not re.fullmatch(r"[0-9]+", parts[1]):
        return False
    return int(parts[1]) < 2**31 and int(port) < 2**31


def import_tables(rows, since=None, until=None):
    events, rejects = [], []
    for r in records(rows):
        if since is not None and not r["ts"] > since:
            continue
        if until is not None and not r["ts"] <= until:
            continue
        kind, m = classify(r)
        if kind is None:
            continue
        if m is None:
            rejects.append((r, "pattern"))
            continue
        e = dict(r, type=kind)
        if kind == "CONNECTION":
            e.update(honeypot_port=m.group(1), endpoint=m.group(2), as_name=m.group(3), as_domain=m.group(4), country=m.group(5))
        else:
            e.update(endpoint=m.group(1), payload=m.group(2))
        events.append(e)
    events.sort(key=lambda e: (e["ts"], e["sensor"], e["file_name"], e["line_no"], e["piece"]))
    for i, e in enumerate(events, start=1):
        e["ord"] = i
    attackers, sessions = {}, []
    details = {"LOGIN": [], "PASSWORD": [], "SHELL": []}
    latest = {}
    for e in events:
        if e["type"] == "CONNECTION":
            if not endpoint_ok(e["endpoint"], e["honeypot_port"]):
                rejects.append((e, "endpoint"))
                continue
            ip, client = e["endpoint"].split(":")
            if ip not in attackers:
                attackers[ip] = (len(attackers) + 1, ip, e["country"], e["as_name"], e["as_domain"])
            sid = len(sessions) + 1
            sessions.append((sid, attackers[ip][0], int(e["honeypot_port"]), int(client), e["ts"]))
            latest[(e["sensor"], e["endpoint"])] = sid
        else:
            sid = latest.get((e["sensor"], e["endpoint"]))
            if sid is None:
                rejects.append((e, "orphan"))
                continue
            rows_ = details[e["type"]]
            rows_.append((len(rows_) + 1, sid, e["payload"], e["ts"]))
    return {
        "events": events,
        "attacker": sorted(attackers.values()),
        "session": sessions,
        "loginattempt": details["LOGIN"],
        "passwordattempt": details["PASSWORD"],
        "shellcommand": details["SHELL"],
        "rejects": rejects,
    }
