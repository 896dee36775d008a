import os

from lurelog.operators import campaigns
from lurelog.operators.campaigns import attacker_campaigns, connected_groups
from lurelog.plans.import_jobs import imported, table_frames
from lurelog.sources.work import stage


def test_groups_of_a_small_graph(spark):
    # Edges made up for the test: attackers 1-2-3 share commands, 4 is alone.
    e = spark.createDataFrame([(3, "c"), (2, "c"), (2, "b"), (1, "b"), (4, "d"), (5, "e"), (6, "e")], "attacker_id BIGINT, command STRING")
    assert sorted(map(tuple, connected_groups(e).collect())) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 5)]


def test_a_long_chain_settles_quickly(spark, monkeypatch):
    # Made-up attackers, each sharing one command with the next.
    rounds = []
    monkeypatch.setattr(campaigns, "stage", lambda df, name: rounds.append(name) or stage(df, name))
    chain = [(i, f"c{i + k}") for i in range(1, 3001) for k in (0, 1)]
    groups = connected_groups(spark.createDataFrame(chain, "attacker_id BIGINT, command STRING"))
    assert groups.count() == 3000 and groups.filter("campaign_id <> 1").count() == 0
    assert rounds.count("campaign-offers") < 36


def test_campaigns_match_union_find(spark, data_root):
    tables = table_frames(imported(spark, os.path.join(data_root, "sf0.001")))
    owner = {r["id"]: r["attacker_id"] for r in tables["session"].collect()}
    by_command = {}
    for r in tables["shellcommand"].collect():
        if "://" in r["command"]:
            by_command.setdefault(r["command"], set()).add(owner[r["session_id"]])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for attackers in by_command.values():
        first, *rest = sorted(attackers)
        for a in rest:
            ra, rb = find(a), find(first)
            parent[max(ra, rb)] = min(ra, rb)
    members = {a for s in by_command.values() for a in s}
    sizes = {}
    for a in members:
        sizes[find(a)] = sizes.get(find(a), 0) + 1
    want = sorted((a, find(a), sizes[find(a)]) for a in members)
    assert sorted(map(tuple, attacker_campaigns(tables).collect())) == want
