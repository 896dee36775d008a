"""Campaigns: attackers linked by sending the same download command.

Two attackers are linked when sessions of both sent exactly the same command
text containing ``://``; campaigns are the connected groups of that link.
They are found by label propagation on the bipartite graph of attackers and
commands: each attacker starts with its own id as label, every command takes
the smallest label of its attackers, every attacker the smallest label of its
commands, then the label of its label, until none changes. A command sent by very many attackers is
one group with map-side pre-aggregation, never a list of attacker pairs.
Each round's labels are written as an intermediate table, which keeps the
plan short however many rounds there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelog.sources.work import stage


def download_edges(tables) -> DataFrame:
    """Distinct (attacker_id, command) of commands holding ``://``."""
    cmds = tables["shellcommand"].filter(F.col("command").contains("://")).select("session_id", "command")
    owner = tables["session"].select(F.col("id").alias("session_id"), "attacker_id")
    return cmds.join(owner, "session_id").select("attacker_id", "command").distinct()


def connected_groups(edges: DataFrame) -> DataFrame:
    """``attacker_id, campaign_id`` (smallest attacker id of its group).

    Labels only fall, so the rounds end. Taking over the label of one's label
    about doubles the reach of each round, so long chains settle quickly."""
    edges = stage(edges, "campaign-edges")
    labels = stage(edges.select("attacker_id").distinct().withColumn("label", F.col("attacker_id")), "campaign-labels")
    changed = True
    while changed:
        per_command = edges.join(labels, "attacker_id").groupBy("command").agg(F.min("label").alias("label"))
        offered = edges.join(per_command, "command").groupBy("attacker_id").agg(F.min("label").alias("offered"))
        nearer = stage(labels.join(offered, "attacker_id"), "campaign-offers")
        further = nearer.select(F.col("attacker_id").alias("offered"), F.col("offered").alias("further"))
        updated = stage(
            nearer.join(further, "offered").select("attacker_id", "label", F.least("offered", "further").alias("updated")), "campaign-labels"
        )
        changed = bool(updated.filter("updated < label").take(1))
        labels = updated.select("attacker_id", F.col("updated").alias("label"))
    return labels.withColumnRenamed("label", "campaign_id")


def attacker_campaigns(tables) -> DataFrame:
    groups = connected_groups(download_edges(tables))
    sizes = groups.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("campaign_size"))
    return groups.join(sizes, "campaign_id").select(
        F.col("attacker_id").cast("bigint"), F.col("campaign_id").cast("bigint"), F.col("campaign_size").cast("bigint")
    )
