"""Interleaves sources so that every stretch of the mix has its target weights.

Documents of a source are cut into blocks. The mix is a row of slots, one
block each, planned like fair-share scheduling: with weight w, the k-th block
of a source (from 0) may not start before slot k / w and must be out by slot
(k + 1) / w. Taking the due block with the earliest deadline meets every such
window, so at any slot a source has had its share to within one block.

Weights are whole parts of a cycle, and the plan repeats every cycle. Only one
cycle is worked out, which is as long as a parameter says; where each document
goes follows from its rank in its source.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CYCLE_SLOTS = 1000
BLOCK_ROWS = 16
RANK_BUCKET_ROWS = 50_000


def plan_cycle(parts: list[int]) -> list[tuple[int, int]]:
    """``(source, block)`` for each slot of one cycle of ``sum(parts)`` slots."""
    cycle = sum(parts)
    blocks = sorted((k * cycle // n, -(-(k + 1) * cycle // n), source, k) for source, n in enumerate(parts) for k in range(n))
    plan, due, at = [], [], 0
    for slot in range(cycle):
        while at < cycle and blocks[at][0] <= slot:
            heapq.heappush(due, blocks[at][1:])
            at += 1
        deadline, source, k = heapq.heappop(due)
        assert slot < deadline
        plan.append((source, k))
    return plan


def whole_parts(weights: list[float], cycle: int) -> list[int]:
    """Weights as whole parts of a cycle, at least one each, with the largest
    remainders rounded up."""
    if len(weights) > cycle:
        raise ValueError(f"a cycle of {cycle} slots can't hold {len(weights)} sources")
    total, spare = sum(weights), cycle - len(weights)
    exact = [max(w / total * cycle - 1, 0) for w in weights]
    scale = spare / sum(exact) if sum(exact) else 0
    parts = [1 + int(e * scale) for e in exact]
    order = sorted(range(len(weights)), key=lambda i: (int(exact[i] * scale) - exact[i] * scale, i))
    for i in range(cycle - sum(parts)):
        parts[order[i % len(order)]] += 1
    return parts


def tempered_weights(documents: DataFrame, cycle: int = CYCLE_SLOTS) -> dict[str | None, float]:
    """Target weights by the square root of each source's rows, which raises
    small sources against large ones. Sources under one slot a cycle share the
    weight of ``None``, so at most ``cycle`` rows reach the driver."""
    sizes = documents.groupBy("source").agg(F.sqrt(F.count(F.lit(1))).alias("w"))
    total = sizes.agg(F.sum("w")).first()[0] or 0.0
    own = (F.col("source").isNotNull()) & (F.col("w") * cycle >= total)
    rows = sizes.groupBy(F.when(own, F.col("source")).alias("source")).agg(F.sum("w").alias("w")).collect()
    return {row["source"]: row["w"] for row in rows}


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_rows: int = BLOCK_ROWS,
    cycle: int = CYCLE_SLOTS,
) -> DataFrame:
    """``(doc_id, source, weight, slot, position)`` for every row.

    Reading documents by ``position`` gives the mix; positions are unique and
    leave gaps where a source has run out, whose turns the others then share.
    Each row appears once. ``weights`` maps sources to positive numbers;
    ``None`` stands for all other sources together, null ones included, and
    gets one slot a cycle if it is not given. Without weights they are
    ``tempered_weights``. The order within a source is a fixed shuffle.
    """
    spark = documents.sparkSession
    docs = documents.select("doc_id", "source")
    weights = dict(weights if weights is not None else tempered_weights(docs, cycle))
    if any(not w > 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    weights.setdefault(None, 1e-9)
    names = sorted(weights, key=lambda s: (s is None, s))
    parts = whole_parts([weights[s] for s in names], cycle)

    # Both tables have at most one row per slot of a cycle.
    pools = spark.createDataFrame([(s, i) for i, s in enumerate(names) if s is not None], "source string, pool int")
    slots = spark.createDataFrame([(s, k, at, parts[s]) for at, (s, k) in enumerate(plan_cycle(parts))], "pool int, k long, at int, parts int")

    buckets = docs.count() // RANK_BUCKET_ROWS + 1
    mark = F.xxhash64("doc_id", "source")
    pooled = docs.join(F.broadcast(pools), "source", "left").select(
        "doc_id",
        "source",
        F.coalesce("pool", F.lit(len(names) - 1)).alias("pool"),
        mark.alias("mark"),
        F.pmod(mark, F.lit(buckets)).alias("bucket"),
    )
    sizes = pooled.groupBy("pool", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("pool").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("pool", "bucket", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("pool", "bucket").orderBy("mark", "doc_id")
    ranked = pooled.withColumn("n", F.row_number().over(within) - 1).join(starts, ["pool", "bucket"]).withColumn("n", F.col("n") + F.col("start"))
    block = F.floor(F.col("n") / block_rows)
    return (
        ranked.join(F.broadcast(slots.select("pool", "parts").distinct()), "pool")
        .select("*", F.pmod(block, F.col("parts").cast("long")).alias("k"), F.floor(block / F.col("parts")).alias("turn"))
        .join(F.broadcast(slots.drop("parts")), ["pool", "k"])
        .select("*", (F.col("turn") * cycle + F.col("at")).alias("slot"))
        .select(
            "doc_id",
            "source",
            (F.col("parts") / cycle).alias("weight"),
            "slot",
            (F.col("slot") * block_rows + F.pmod(F.col("n"), F.lit(block_rows))).alias("position"),
        )
    )
