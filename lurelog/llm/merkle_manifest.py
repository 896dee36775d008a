"""A Merkle manifest: one hash for a whole dataset and a proof for each row.

Rows are leaves in the order of a key, one tree per group, and the groups'
roots form a last tree. A tree is cut into blocks of consecutive leaves, each
hashed by one task. Blocks then learn what lies above them by a butterfly
exchange: in each round, the blocks at the same place of up to ``FANOUT``
neighbouring subtrees swap the roots of these subtrees, and each of them hashes
the common parent itself. So every block has its proof up to the root when the
last round ends; nothing is passed down again, and no task sees a whole tree.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelog.sources.work import stage

FANOUT = 8
BLOCK_LEVELS = 4  # levels that one task hashes: 4,096 leaves

PROVED = "leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def row_hash(*values: Column) -> Column:
    """SHA-256 over the values' lengths and texts, so that neighbouring values can't run together."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in text)), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, each row's number from 0 within its ``tree`` by ``order``,
    and ``size``, the tree's rows. Sorted slices are numbered one by one."""
    slices = stage(
        rows.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumns({"_slice": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}),
        "leaves",
    )
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        slices.groupBy("tree", "_slice")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
        .select("tree", "_slice", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.sum("_rows").over(tree).alias("size"))
    )
    return slices.join(starts, ["tree", "_slice"]).withColumn("place", F.col("_before") + F.col("_at") - F.col("_first")).drop("_slice", "_at", "_first", "_before")


def _exchange(nodes: DataFrame) -> DataFrame:
    """Butterfly exchange over ``tree, place, size, node``: turns ``node`` into
    the tree's root and adds ``above``, for each level up to it the siblings'
    hashes before and after the node on the way."""
    done = nodes.withColumn("above", F.array().cast("array<struct<left:string,right:string>>"))
    most = nodes.agg(F.max("size")).first()[0] or 0
    width = 1  # places below a node
    while width < most:
        own = F.floor(F.col("place") / width)
        held = F.least(F.lit(width), F.col("size") - own * width)
        # The last subtree may have fewer blocks than its neighbours: each of them then serves several.
        reach = F.when(own % FANOUT == 0, held).otherwise(F.lit(width))
        offset = F.col("place") % width
        rising = done.filter(F.col("size") > width)
        sent = rising.select("*", own.alias("own"), offset.alias("offset"), F.explode(F.sequence(offset, reach - 1, held)).alias("to"))
        met = sent.groupBy("tree", F.floor(F.col("own") / FANOUT).alias("parent"), "to").agg(
            F.array_sort(F.collect_list(F.struct("own", "node", "place", "size", "above", (F.col("offset") == F.col("to")).alias("home")))).alias("run")
        )
        joined = lambda keep: F.array_join(F.transform(F.filter("run", keep), lambda x: x["node"]), "")
        raised = (
            met.withColumn("parent_node", F.sha2(joined(lambda x: F.lit(True)), 256))
            .select("tree", "parent_node", "run", F.explode(F.filter("run", lambda x: x["home"])).alias("me"))
            .select("*", F.col("me.own").alias("own"))
        )
        siblings = F.struct(joined(lambda x: x["own"] < F.col("own")).alias("left"), joined(lambda x: x["own"] > F.col("own")).alias("right"))
        raised = raised.select("tree", "me.place", "me.size", F.col("parent_node").alias("node"), F.concat("me.above", F.array(siblings)).alias("above"))
        done = stage(done.filter(F.col("size") <= width).select(raised.columns).unionByName(raised), "butterfly")
        width *= FANOUT
    return done


def _levels(block: pa.Table, height: int) -> list[list[str]]:
    """A sorted block's hashes by level, up to its root."""
    levels = [block["leaf"].to_pylist()]
    alone = block["size"][0].as_py() <= FANOUT**height
    while len(levels[-1]) > 1 if alone else len(levels) <= height:
        last = levels[-1]
        levels.append([_hash("".join(last[i : i + FANOUT])) for i in range(0, len(last), FANOUT)])
    return levels


def _block_root(block: pa.Table, height: int) -> pa.Table:
    levels = _levels(block.sort_by("place"), height)
    size = -(-block["size"][0].as_py() // FANOUT**height)
    return pa.table({"tree": block["tree"][:1], "place": block["block"][:1], "size": pa.array([size], pa.int64()), "node": levels[-1]})


def _prove(block: pa.Table, above: pa.Table, height: int) -> pa.Table:
    block = block.sort_by("place")
    levels = _levels(block, height)
    top = above.to_pylist()[0]
    higher = [(x["left"], x["right"]) for x in top["above"]]
    proofs, folded = [], []
    for i, claim in enumerate(block["claim"].to_pylist()):
        path = []
        for level in levels[:-1]:
            first = i - i % FANOUT
            path.append(("".join(level[first:i]), "".join(level[i + 1 : first + FANOUT])))
            i //= FANOUT
        path += higher
        proofs.append(_hash("".join(left + right for left, right in path)))
        for left, right in path:
            claim = _hash(left + claim + right)
        folded.append(claim)
    n = len(folded)
    columns = {"leaf": block["leaf"], "subroot": [top["subroot"]] * n, "root": [top["root"]] * n, "proof_sha256": proofs, "folded_root": folded}
    return pa.table({"key": block["key"], **columns})


def prove_rows(rows: DataFrame, key: str, group: str, leaf: Column, claim: Column, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row per row of ``rows``: its ``key``, ``leaf``, the ``subroot`` of its
    group, the ``root`` of all, ``proof_sha256`` over its siblings from the leaf
    up, and ``folded_root``, which is the root only if ``claim`` is the leaf.

    Leaves ascend by ``key`` within ``group``, groups by their UTF-8 bytes, nulls
    first in both. Rows repeated under one key are leaves of their own, in the
    order of their hashes. Keys are integers. Texts of any length are hashed
    once, and other columns are ignored. A table without rows gives none.
    Each task hashes ``block_levels`` levels of a tree.
    """
    # A mark before each name keeps null apart from '' and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    hashed = stage(rows.select(F.col(key).cast("long").alias("key"), tree.alias("tree"), leaf.alias("leaf"), claim.alias("claim")), "hashed")
    leaves = _numbered(hashed, ["key", "leaf", "claim"]).withColumn("block", F.floor(F.col("place") / FANOUT**block_levels))
    blocks = leaves.select("tree", "block", "place", "size", "leaf").groupBy("tree", "block").applyInArrow(lambda block: _block_root(block, block_levels), "tree string, place long, size long, node string")
    blocks = _exchange(stage(blocks, "blocks")).withColumnRenamed("node", "subroot")
    groups = blocks.filter("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("subroot").alias("node"))
    placed = stage(_numbered(groups, ["group"]), "groups")
    top = _exchange(placed.drop("group")).join(placed.select("place", "group"), "place")
    top = top.select(F.col("group").alias("tree"), F.col("node").alias("root"), F.col("above").alias("higher"))
    known = blocks.join(top, "tree").select("tree", F.col("place").alias("block"), "subroot", "root", F.concat("above", "higher").alias("above"))
    proved = leaves.groupBy("tree", "block").cogroup(known.groupBy("tree", "block")).applyInArrow(lambda block, above: _prove(block, above, block_levels), f"key long, {PROVED}")
    return proved.withColumnRenamed("key", key)
