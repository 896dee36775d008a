"""What each quality filter removes, whatever order the filters run in.

For every part of a corpus (a source, say) and every filter there is a sorted
list of the ids that fail it, cut into ranges of ids. Unions and differences of
these lists say how many documents a filter removes after any set of others;
the counts of all ranges add up. A range holds a bounded number of ids, so a
part of any size is spread over many tasks.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelog.sources.work import stage

RANGE_IDS = 1 << 16
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def absent(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The ids that ``others`` lacks, both sorted. The shorter list gallops
    through the longer one: each search starts where the last one ended."""
    if not len(ids) or not len(others):
        return ids
    if len(ids) <= len(others):
        at = np.minimum(np.searchsorted(others, ids), len(others) - 1)
        return ids[others[at] != ids]
    at = np.minimum(np.searchsorted(ids, others), len(ids) - 1)
    return np.delete(ids, at[ids[at] == others])


def union(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Merges two sorted lists of distinct ids."""
    longer, shorter = (ids, others) if len(ids) >= len(others) else (others, ids)
    new = absent(shorter, longer)
    return np.insert(longer, np.searchsorted(longer, new), new)


def count_range(everyone: np.ndarray, fails: list[np.ndarray], good: np.ndarray, toxic: np.ndarray) -> list[tuple]:
    """``(filter, before, *COUNTS)`` for each filter and each set ``before`` of
    other filters (as bits) that ran earlier, over one range of one part."""
    n = len(fails)
    gone = [np.empty(0, np.int64)]
    for chosen in range(1, 1 << n):
        last = chosen.bit_length() - 1
        gone.append(union(gone[chosen ^ (1 << last)], fails[last]))
    rows = []
    for i, failing in enumerate(fails):
        others = [s for s in range(1 << n) if not s >> i & 1]
        removed = {s: absent(failing, gone[s]) for s in others}
        # In how many orders exactly the filters of s come before this one.
        orders = {s: factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) for s in others}
        share = sum(orders[s] * len(removed[s]) for s in others)
        alone = len(removed[others[-1]])
        for s in others:
            out = removed[s]
            lost = [len(out) - len(absent(out, marked)) for marked in (good, toxic)]
            rows.append((i, s, len(everyone) - len(gone[s | 1 << i]), len(out), len(failing) - len(out), alone, *lost, share))
    return rows


def failing_lists(documents: DataFrame, rules: dict[str, Column], part: str) -> DataFrame:
    """The lists of failing ids: one row per part and range of ids, with
    ``everyone`` and a list for each rule. Null parts count as ''."""
    span = F.floor(F.col("doc_id") / RANGE_IDS).alias("range")
    lists = [F.collect_list(F.when(F.col(name), F.col("doc_id"))).alias(name) for name in rules]
    return documents.groupBy(span, F.coalesce(part, F.lit("")).alias("part")).agg(F.collect_list("doc_id").alias("everyone"), *lists)


def audit_filters(documents: DataFrame, rules: dict[str, Column], repeats: str, marks: DataFrame, part: str = "source") -> DataFrame:
    """Counts for every order of the filters, per part.

    ``rules`` has the failure condition of each filter, an expression over the
    columns of ``documents``; null counts as passed. One more filter, named by
    ``repeats``, fails texts that a smaller ``doc_id`` has too, in any part.
    ``marks`` has ``doc_id, good, toxic`` (booleans). Returns one row per part,
    ``filter_order`` (the names in order) and ``step`` (from 1), with:

    * ``kept`` after the step, ``removed`` by it, ``redundant`` (failing it, but
      removed before) and ``unique_fails`` (failing this filter only);
    * ``good_lost`` and ``toxic_lost``, the marked documents that it removes;
    * ``shapley``, what the filter removes in all orders together.

    A null text counts as empty; empty texts repeat each other. Rows repeated
    under one id and part are one document, which fails a filter if any of them
    does. Rows without an id are left out, since no list can name them. Other
    columns are ignored, and a table without rows gives none.
    """
    names = [*rules, repeats]
    read = documents.filter("doc_id is not null").withColumn("text", F.coalesce("text", F.lit("")))
    failed = {name: F.coalesce(rule, F.lit(False)).alias(f"fails_{i}") for i, (name, rule) in enumerate(rules.items())}
    measured = stage(
        read.select(F.col("doc_id").cast("long"), F.coalesce(part, F.lit("")).alias("part"), F.unhex(F.sha2("text", 256)).alias("digest"), *failed.values()),
        "filtered",
    )
    lists = failing_lists(measured, {f"fails_{i}": F.col(f"fails_{i}") for i in range(len(rules))}, "part")
    # The first document of each text passes; naming these avoids a join on texts with many copies.
    firsts = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(True).alias("first"), F.lit(False).alias("good"), F.lit(False).alias("toxic"))
    marked = marks.filter("doc_id is not null and (good or toxic)").select(F.col("doc_id").cast("long"), F.lit(False).alias("first"), "good", "toxic")
    kinds = [F.collect_list(F.when(F.col(c), F.col("doc_id"))).alias(c) for c in ("first", "good", "toxic")]
    shared = firsts.unionByName(marked).groupBy(F.floor(F.col("doc_id") / RANGE_IDS).alias("range")).agg(*kinds)

    ruled = [f"fails_{i}" for i in range(len(rules))]

    def count(parts: pa.Table, known: pa.Table) -> pa.Table:
        ids = lambda table, name, row: np.unique(table[name][row].values.to_numpy(zero_copy_only=False).astype(np.int64))
        first, good, toxic = (ids(known, c, 0) if known.num_rows else np.empty(0, np.int64) for c in ("first", "good", "toxic"))
        rows = []
        for row in range(parts.num_rows):
            everyone = ids(parts, "everyone", row)
            fails = [ids(parts, name, row) for name in ruled] + [absent(everyone, first)]
            rows += [(parts["part"][row].as_py(), *counts) for counts in count_range(everyone, fails, good, toxic)]
        columns = list(zip(*rows)) or [[]] * (3 + len(COUNTS))
        types = [pa.string(), pa.int32(), pa.int32(), *[pa.int64()] * len(COUNTS)]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["part", "filter", "before", *COUNTS])

    counted = lists.groupBy("range").cogroup(shared.groupBy("range")).applyInArrow(count, f"part string, filter int, before int, {', '.join(f'{c} long' for c in COUNTS)}")
    totals = counted.groupBy("part", "filter", "before").agg(*(F.sum(c).alias(c) for c in COUNTS))
    steps = [
        ("".join(names[i] for i in order), step + 1, i, sum(1 << j for j in order[:step]))
        for order in permutations(range(len(names)))
        for step, i in enumerate(order)
    ]
    # Its size depends on the number of filters alone.
    orders = F.broadcast(documents.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, before int"))
    return totals.join(orders, ["filter", "before"]).select("part", "filter_order", "step", *COUNTS)
