"""Near-duplicate embeddings by lattice hashing.

Vectors are projected at random to pairs of eight dimensions, where each half
is rounded to the nearest point of the E8 lattice, the densest packing there.
Two vectors meet when they share a pair of lattice points in one of several
tables. A vector also visits neighbouring cells: those of the nearest point in
the lattice's other half. Vectors that meet are compared by cosine.

Equal vectors are one vector for all of this. Inside a cell only the links of a
spanning forest leave the task. The links of a vector are then counted within
its component, since all its partners are there. Cells and components of any
size are cut into blocks, and pairs of blocks are worked on apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelog.llm.components import connected_components
from lurelog.sources.work import stage

TABLES = 8
#: Lattice units per unit of distance between normalized vectors.
SCALE = 0.6
BLOCK_ROWS = 1000


def nearest_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of eight numbers the nearest point of E8 and the nearest one
    of its other half, both doubled so that they are whole numbers.

    E8 is the whole numbers with an even sum, and the same moved by one half.
    """

    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        off = y - near
        worst = np.abs(off).argmax(axis=1)
        rows = np.flatnonzero(near.sum(axis=1) % 2)
        near[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    swap = (((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1))[:, None]
    return (2 * np.where(swap, half, whole)).astype(np.int64), (2 * np.where(swap, whole, half)).astype(np.int64)


def cell_keys(vectors: np.ndarray, tables: int = TABLES, scale: float = SCALE) -> np.ndarray:
    """Hashes of the cells that each normalized vector visits, one row per
    vector with three cells for each table."""
    n, size = vectors.shape
    rng = np.random.default_rng([7, size])
    keys = []
    for table in range(tables):
        halves = []
        for _ in range(2):
            turn = rng.normal(0, scale, (size, 8))
            factors = rng.integers(1, 1 << 62, 8) | 1
            halves.append([(points * factors).sum(axis=1) for points in nearest_points(vectors @ turn + rng.random(8))])
        (a, a2), (b, b2) = halves
        keys += [(x * 31 + y) * 1_000_003 + table * 2 + 1 for x, y in ((a, b), (a2, b), (a, b2))]
    return np.stack(keys, axis=1) if n else np.zeros((0, 3 * tables), np.int64)


def _unit(packed: pd.Series, kind: str) -> np.ndarray:
    x = np.stack([np.frombuffer(v, kind) for v in packed]).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _packed(kind: str):
    """Vectors as bytes; those that can have no cosine become null."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for v in frame["embedding"]:
                x = None if v is None else np.array([np.nan if i is None else i for i in v], kind) + 0.0
                usable = x is not None and np.isfinite(x).all() and x.any()
                out.append(x.tobytes() if usable else None)
            yield pd.DataFrame({"vec_id": frame["vec_id"], "v": out})

    return run


def _cells(kind: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, same in frame.groupby(frame["v"].map(len)):
                keys = [np.unique(k) for k in cell_keys(_unit(same["v"], kind))]
                yield pd.DataFrame({"id": same["id"], "v": same["v"], "cells": keys})

    return run


def _in_blocks(rows: DataFrame, key: str, members: Column) -> DataFrame:
    """Groups ``rows`` by ``key`` into one row per pair of blocks, with the
    ``members`` of each block as an array. Every two rows of a key meet in at
    least one pair, and no pair has more than about two blocks of rows."""
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    cut = rows.join(sizes, key).withColumn("blocks", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int"))
    cut = cut.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = [F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")]
    return met.select(key, *pair, members.alias("m")).groupBy(key, "i", "j").agg(F.collect_list("m").alias("members"))


def _forests(kind: str, cosine: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            links = []
            for members in frame["members"]:
                ids = np.array([m["id"] for m in members])
                x = _unit([m["v"] for m in members], kind)
                left = np.arange(len(ids))
                while len(left):  # breadth first from the next vector not reached yet
                    due, left = [left[0]], left[1:]
                    while due and len(left):
                        at = due.pop()
                        near = x[left] @ x[at] >= cosine
                        links += [(ids[at], ids[i]) for i in left[near]]
                        due += list(left[near])
                        left = left[~near]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _counts(kind: str, cosine: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for i, j, members in zip(frame["i"], frame["j"], frame["members"], strict=True):
                ids, own, copies = (np.array([m[k] for m in members]) for k in ("id", "own", "copies"))
                x = _unit([m["v"] for m in members], kind)
                sides = [(own == i, own == j), (own == j, own == i)] if i != j else [(own == i, own == i)]
                for mine, theirs in sides:
                    linked = (x[mine] @ x[theirs].T >= cosine) & (ids[mine][:, None] != ids[theirs])
                    found.append(pd.DataFrame({"id": ids[mine], "n": linked @ copies[theirs]}))
            yield pd.concat(found) if found else pd.DataFrame({"id": [], "n": []}, dtype="int64")

    return run


def near_duplicates(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row.

    ``n_links`` counts the other vectors at ``cosine`` or more, and
    ``component_id`` is the smallest ``vec_id`` reachable by links; ``kept``
    marks that vector. Vectors that are null, zero, or hold null or non-finite
    components link with nothing, nor do vectors of different lengths. Labels
    and other columns are ignored.
    """
    kind = "<f4" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "<f8"
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding").mapInPandas(_packed(kind), "vec_id long, v binary")
    rows = stage(rows, "vectors")
    valid = rows.filter("v is not null and vec_id is not null")
    distinct = stage(valid.groupBy("v").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct")

    cells = distinct.select("id", "v").mapInPandas(_cells(kind), "id long, v binary, cells array<long>")
    cells = cells.select("id", "v", F.explode("cells").alias("cell"))
    links = _in_blocks(cells, "cell", F.struct("id", "v")).select("members").mapInPandas(_forests(kind, cosine), "a long, b long")
    groups = stage(connected_components(links), "components")

    members = distinct.join(groups, distinct["id"] == groups["node"]).select("id", "v", "copies", "component")
    counts = _in_blocks(members, "component", F.struct("id", "v", "copies", "own")).mapInPandas(_counts(kind, cosine), "id long, n long")
    counts = counts.groupBy("id").agg(F.sum("n").alias("n"))
    known = (
        distinct.join(groups, distinct["id"] == groups["node"], "left")
        .join(counts, "id", "left")
        .select(
            "v",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "v", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
