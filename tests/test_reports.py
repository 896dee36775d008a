"""Every report equals a plain Python count over the sequential import."""

import os
from collections import Counter, defaultdict

import model
import pytest
from lurelog.plans import report_jobs
from lurelog.sources import tables as S

DETAILS = ("loginattempt", "passwordattempt", "shellcommand")


class Imported:
    """The tables of the sequential import, with their rows by session."""

    def __init__(self, rows):
        self.tables = model.import_tables(rows)
        self.attackers = {a[0]: a for a in self.tables["attacker"]}  # id, ip, country, name, domain
        self.sessions = {s[0]: s for s in self.tables["session"]}  # id, attacker, port, client port, time
        self.details = {name: defaultdict(list) for name in DETAILS}
        for name in DETAILS:
            for row in self.tables[name]:
                self.details[name][row[1]].append(row)
        events = [e for e in self.tables["events"] if e["type"] == "CONNECTION"]
        self.connections = [e for e in events if model.endpoint_ok(e["endpoint"], e["honeypot_port"])]

    def counts(self, sessions):
        return tuple(sum(len(self.details[name][s]) for s in sessions) for name in DETAILS)

    def sessions_by(self, key):
        groups = defaultdict(list)
        for s in self.sessions.values():
            groups[key(s)].append(s[0])
        return groups

    def owner(self, session):
        return self.sessions[session][1]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def whole(spark, data_dir):
    return Imported([tuple(r) for r in S.log_lines(spark, data_dir).select("sensor", "file_name", "line_no", "line").collect()])


def ranked(groups):
    """The 100 largest groups, ties by key, with their rank."""
    order = sorted(groups.items(), key=lambda g: (-g[1][0], g[0]))[:100]
    return [(*(key if isinstance(key, tuple) else (key,)), *values, i) for i, (key, values) in enumerate(order, 1)]


def same(found, expected):
    rows = [tuple(r) for r in found.collect()]
    assert expected and sorted(rows, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("job, table", list(zip(("top_usernames", "top_passwords", "top_commands"), DETAILS)))
def test_top_texts(spark, data_dir, whole, job, table):
    groups = defaultdict(list)
    for _, session, text, _ in whole.tables[table]:
        groups[text].append(session)
    expected = {t: (len(s), len(set(s)), len({whole.owner(x) for x in s})) for t, s in groups.items()}
    same(getattr(report_jobs, job)(spark, data_dir), ranked(expected))


def test_credentials(spark, data_dir, whole):
    latest, login, pairs = {}, {}, defaultdict(list)
    ids = iter(whole.sessions)
    for e in whole.tables["events"]:
        end = e["sensor"], e["endpoint"]
        if e["type"] == "CONNECTION" and model.endpoint_ok(e["endpoint"], e["honeypot_port"]):
            latest[end] = next(ids)
        elif end in latest and e["type"] == "LOGIN":
            login[latest[end]] = e["payload"]
        elif end in latest and e["type"] == "PASSWORD" and latest[end] in login:
            pairs[login[latest[end]], e["payload"]].append(whole.owner(latest[end]))
    same(report_jobs.top_credentials(spark, data_dir), ranked({k: (len(a), len(set(a))) for k, a in pairs.items()}))


def test_shared_passwords(spark, data_dir, whole):
    groups = defaultdict(list)
    for _, session, text, _ in whole.tables["passwordattempt"]:
        groups[text].append(whole.owner(session))
    same(report_jobs.shared_passwords(spark, data_dir), [(t, len(set(a)), len(a)) for t, a in groups.items() if len(set(a)) > 1])


def test_by_country_port_and_owner(spark, data_dir, whole):
    country = whole.sessions_by(lambda s: whole.attackers[s[1]][2])
    attackers = Counter(a[2] for a in whole.attackers.values())
    same(report_jobs.attacks_by_country(spark, data_dir), [(c, attackers[c], len(s), *whole.counts(s)) for c, s in country.items()])
    shells = lambda sessions: sum(bool(whole.details["shellcommand"][s]) for s in sessions)
    ports = whole.sessions_by(lambda s: s[2])
    same(report_jobs.attacks_by_port(spark, data_dir), [(p, len(s), len({whole.owner(x) for x in s}), *whole.counts(s), shells(s)) for p, s in ports.items()])
    owners = whole.sessions_by(lambda s: whole.attackers[s[1]][3:])
    members = defaultdict(list)
    for a in whole.attackers.values():
        members[a[3:]].append(a[2])
    same(report_jobs.as_activity(spark, data_dir), [(*k, len(members[k]), len(s), len(set(members[k]))) for k, s in owners.items()])


def test_per_attacker(spark, data_dir, whole):
    profiles, several = [], []
    for attacker, sessions in whole.sessions_by(lambda s: s[1]).items():
        _, ip, country, *_ = whole.attackers[attacker]
        ports, times = sorted({whole.sessions[s][2] for s in sessions}), [whole.sessions[s][4] for s in sessions]
        profiles.append((attacker, ip, country, len(sessions), len(ports), min(times), max(times), *whole.counts(sessions)))
        if len(ports) > 1:
            several.append((attacker, ip, ports, len(sessions)))
    same(report_jobs.attacker_profiles(spark, data_dir), profiles)
    same(report_jobs.multi_port_attackers(spark, data_dir), several)


def test_per_session(spark, data_dir, whole):
    summaries, sequences = [], []
    for s, attacker, port, _, started in whole.sessions.values():
        last = max([started, *(row[3] for name in DETAILS for row in whole.details[name][s])])
        commands = [row[2] for row in sorted(whole.details["shellcommand"][s])]
        summaries.append((s, attacker, port, started, *whole.counts([s]), last, bool(commands)))
        if commands:
            sequences.append((s, attacker, commands, len(commands)))
    same(report_jobs.session_summaries(spark, data_dir), summaries)
    same(report_jobs.command_sequences(spark, data_dir), sequences)


def test_over_time(spark, data_dir, whole):
    hour = lambda t: t.replace(minute=0, second=0)
    tables = [Counter(hour(row[-1]) for row in whole.tables[name]) for name in ("session", *DETAILS)]
    attackers = defaultdict(set)
    for s in whole.sessions.values():
        attackers[hour(s[4])].add(s[1])
    same(report_jobs.hourly_activity(spark, data_dir), [(h, *(t[h] for t in tables), len(attackers[h])) for h in set().union(*tables)])
    first = Counter(min(whole.sessions[s][4] for s in own).date() for own in whole.sessions_by(lambda s: s[1]).values())
    same(report_jobs.daily_new_attackers(spark, data_dir), [(d, n, sum(m for e, m in first.items() if e <= d)) for d, n in first.items()])


def test_connection_reports(spark, data_dir, whole):
    countries, days = defaultdict(list), defaultdict(list)
    for e in whole.connections:
        ip = e["endpoint"].split(":")[0]
        countries[ip].append(e["country"])
        days[e["sensor"], e["ts"].date()].append((ip, int(e["honeypot_port"])))
    changed = [(ip, list(dict.fromkeys(c)), len(c)) for ip, c in countries.items() if len(set(c)) > 1]
    same(report_jobs.country_changes(spark, data_dir), changed)
    same(report_jobs.sensor_daily_activity(spark, data_dir), [(*k, len(c), *(len(set(v)) for v in zip(*c))) for k, c in days.items()])
