"""Exact Jaccard join on word n-grams.

Documents link when their shingle sets have at least a given Jaccard
similarity. Comparing all pairs is out of the question, so documents first
meet in tiles:

* **Size bands.** Two sets can only be similar if their sizes are. Sizes are
  cut into bands; a set close to the top of its band also joins the next one.
* **Tiles.** Within a band similar sets differ in at most k shingles. The hash
  range is cut into k + 1 parts, so at least one part is the same in both. A
  tile holds the documents of a band that have the same shingles in one part.
  Sets with so many empty parts that only empty ones might agree also join
  tiles keyed by their smallest shingles (a prefix filter), so no pair is lost.
* **Bitmaps.** Each set has a bitmap in which every shingle flips one bit.
  Differing bits of two bitmaps each need a differing shingle, so the bit
  count bounds the overlap from above and drops most false pairs.
* **Exact test.** What is left is decided on the sorted hashes.

Links are wanted as groups, so large groups of copies need not be compared
pair by pair. Documents with equal sets are one document. Each document is
first compared with the first document of its tiles; only tiles that still
hold several groups then compare members of different groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelog.llm.components import connected_components
from lurelog.llm.shingles import mix, shingle_set
from lurelog.sources.work import free_shuffles, stage

BITMAP_WORDS = 16
#: Sets of this size and more fill a small bitmap; they also have a wide one.
LARGE_SET = 1500
WIDE_BITMAP_WORDS = 256
#: Partners that are compared with one copy of a hub's set.
PARTNERS = 500
KNOWN_SETS = 500_000
BAND_GROWTH = 1.7
#: Bytes kept of each hash for the exact test; 40 bits leave about one false
#: match in two billion for sets of 500 shingles, one in 3,000 for 20,000.
HASH_BYTES = 5


@dataclass(frozen=True)
class JaccardRule:
    """Sets of ``words``-word shingles link at ``percent`` % similarity."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if not (self.words >= 1 and 50 <= self.percent <= 100):
            raise ValueError("words must be positive and percent from 50 to 100")

    def most_differing(self, total: int) -> int:
        """Most shingles in which two similar sets of ``total`` shingles
        together can differ."""
        return (100 - self.percent) * total // (100 + self.percent)

    def bands(self, largest: int) -> list[int]:
        """Upper edges (exclusive) of the size bands up to ``largest``."""
        edges = [2]
        while edges[-1] <= largest:
            edges.append(max(edges[-1] + 1, math.ceil(edges[-1] * max(BAND_GROWTH, 100 / self.percent))))
        return edges


def _tile_keys(hashes: np.ndarray, rule: JaccardRule) -> np.ndarray:
    """Keys of the tiles that a set of sorted hashes joins."""
    n, keys = len(hashes), []
    edges = rule.bands(max(n * 100 // rule.percent + 1, 2))
    band = next(i for i, edge in enumerate(edges) if n < edge)
    for b in (band, band + 1):
        if b > band and (b >= len(edges) or 100 * n < rule.percent * edges[band]):
            break
        differing = rule.most_differing(2 * (edges[b] - 1))
        parts = differing + 1 + differing // 16
        part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        band_seed = mix(np.array([b + 1], np.uint64))
        keys.append(mix(np.add.reduceat(mix(hashes ^ band_seed), starts) + part[starts]))
        if parts - len(starts) >= parts - differing:
            prefix = n - (rule.percent * n + 99) // 100 + 1
            keys.append(mix(hashes[:prefix] + ~band_seed))
    return np.concatenate(keys).view(np.int64)


def _bitmap(hashes: np.ndarray, words: int = BITMAP_WORDS) -> np.ndarray:
    bits = np.bincount((hashes & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _profiles(rule: JaccardRule):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                hashes = shingle_set(text, rule.words)
                wide = _bitmap(hashes, WIDE_BITMAP_WORDS) if len(hashes) >= LARGE_SET else None
                rows.append((doc_id, len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), _bitmap(hashes), wide))
            if rows:
                columns = list(zip(*rows, strict=True))
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
                names = ["doc_id", "n_shingles", "same", "bits", "wide"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return run


def _tiles(rule: JaccardRule):
    """Tiles of each document. Of the documents with equal sets that a task
    meets, one is enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[bytes] = set()
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                hashes = shingle_set(text, rule.words)
                same = xxhash.xxh3_128_digest(hashes.tobytes())
                if len(hashes) and same not in known:
                    if len(known) >= KNOWN_SETS:
                        known.clear()
                    known.add(same)
                    ids.append(doc_id)
                    keys.append(_tile_keys(hashes, rule))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "tiles"])

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [
                np.ascontiguousarray(shingle_set(t, size).byteswap().view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]).tobytes()
                for t in batch.column(2).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())], ["doc_id", "hub", "hashes"])

    return run


def _unpacked(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // HASH_BYTES, 8), np.uint8)
    wide[:, 8 - HASH_BYTES :] = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
    return wide.view(">u8").ravel().astype(np.uint64)


def _linked(rule: JaccardRule):
    """Rows come sorted by hub and salt with the hub's own set first, so one
    set at a time is held beside the row under test."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hub, own = None, None
        for frame in frames:
            found = []
            for doc_id, h, hashes in zip(frame["doc_id"], frame["hub"], frame["hashes"], strict=True):
                other = _unpacked(hashes)
                if doc_id == h:
                    hub, own = h, other
                    continue
                assert h == hub, "a hub's set comes before its partners"
                merged = np.concatenate((own, other))
                merged.sort(kind="stable")
                common = int(np.count_nonzero(merged[1:] == merged[:-1]))
                if 100 * common >= rule.percent * (len(merged) - common):
                    found.append((doc_id, h))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def _verify(documents: DataFrame, pairs: DataFrame, rule: JaccardRule) -> DataFrame:
    """The pairs ``(a, hub)`` whose sets are similar, decided exactly.

    Every hub's set is sent once to each group of its partners; groups are
    split by salt, so a hub with very many partners is spread over tasks.
    """
    sizes = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / PARTNERS).alias("groups"))
    sent = pairs.join(sizes, "hub").select("a", "hub", F.pmod(F.xxhash64("a"), F.col("groups")).cast("int").alias("salt"))
    hubs = sent.select(F.col("hub").alias("a"), "hub", "salt").distinct()
    wanted = sent.unionByName(hubs).groupBy("a", "hub").agg(F.collect_set("salt").alias("salts"))
    texts = documents.select("doc_id", "text").join(wanted.withColumnRenamed("a", "doc_id"), "doc_id")
    sets = texts.select("doc_id", F.struct("hub", "salts").alias("hub"), "text").mapInArrow(
        _sets(rule.words), "doc_id long, hub struct<hub: long, salts: array<int>>, hashes binary"
    )
    rows = sets.select("doc_id", "hub.hub", F.explode("hub.salts").alias("salt"), "hashes")
    first = (F.col("doc_id") != F.col("hub")).alias("partner")
    return (
        rows.select("*", first)
        .repartition("hub", "salt")
        .sortWithinPartitions("hub", "salt", "partner")
        .select("doc_id", "hub", "hashes")
        .mapInPandas(_linked(rule), "a long, b long")
    )


def _may_link(differing: Column, percent: int) -> Column:
    """Whether ``differing`` bits between rows ``x`` and ``y`` allow a link."""
    return differing * (100 + percent) <= (100 - percent) * (F.col("x.n_shingles") + F.col("y.n_shingles"))


def _narrow_difference() -> Column:
    return sum((F.bit_count(F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])) for i in range(BITMAP_WORDS)), F.lit(0))


def _may_link_wide(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs that the wide bitmaps allow too, where both sets have one."""
    large = profiles.filter("wide is not null").select("doc_id", "n_shingles", "wide")
    x, y = large.alias("x"), large.alias("y")
    joined = pairs.join(x, F.col("x.doc_id") == F.col("hub"), "left").join(y, F.col("y.doc_id") == F.col("a"), "left")
    counts = F.zip_with("x.wide", "y.wide", lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    differing = F.aggregate(counts, F.lit(0), lambda total, n: total + n)
    return joined.filter(F.coalesce(_may_link(differing, percent), F.lit(True))).select("hub", "a")


def jaccard_groups(documents: DataFrame, rule: JaccardRule = JaccardRule()) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reachable by links. Null and
    empty texts have no shingles and link with nothing. ``doc_id`` is the key
    of a document; rows with a null one come back alone, with a null
    component. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stage(
        documents.mapInArrow(
            _profiles(rule), "doc_id long, n_shingles long, same binary, bits array<long>, wide array<long>"
        ),
        "profiles",
    )
    some = profiles.filter("n_shingles > 0 and doc_id is not null")
    # Written first, so that the join can split a very large group of copies.
    repeated = some.groupBy("same").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("_last")).filter("first < _last")
    firsts = stage(repeated.select("same", "first"), "firsts")
    copies = stage(
        some.select("doc_id", "same").join(firsts, "same", "left").select("doc_id", F.coalesce("first", "doc_id").alias("first")),
        "copies",
    )

    # Most tiles hold one document and end here, after their only shuffle.
    every = documents.filter("doc_id is not null").mapInArrow(_tiles(rule), "doc_id long, tiles array<long>")
    inside = Window.partitionBy("tile")
    met = every.select("doc_id", F.explode("tiles").alias("tile")).select(
        "*", F.min("doc_id").over(inside).alias("_first"), F.max("doc_id").over(inside).alias("_last")
    )
    met = met.filter("_first < _last").join(copies, "doc_id").select("tile", F.col("first").alias("doc_id")).distinct()
    met = stage(met, "met")
    free_shuffles(met.sparkSession)
    shared = met.groupBy("tile").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("_last")).filter("hub < _last")
    tiles = stage(met.join(shared.select("tile", "hub"), "tile"), "tiles")

    nearest = (
        tiles.filter("doc_id <> hub")
        .groupBy("doc_id", "hub")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("doc_id").alias("a"))
        .agg(F.max(F.struct("n", (-F.col("hub")).alias("hub"))).alias("best"))
        .select("a", (-F.col("best.hub")).alias("hub"))
    )
    near = stage(_verify(documents, nearest, rule), "near-links")
    groups = connected_components(near)

    # Tiles of one group have nothing left to compare.
    labelled = tiles.select("tile", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "tile", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = labelled.groupBy("tile").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).filter("_a < _b").select("tile")
    members = stage(
        labelled.join(mixed, "tile").join(some.select("doc_id", "n_shingles", "bits"), "doc_id").distinct(), "mixed-tiles"
    )
    x, y = members.alias("x"), members.alias("y")
    across = (
        x.join(y, (F.col("x.tile") == F.col("y.tile")) & (F.col("x.component") < F.col("y.component")) & _may_link(_narrow_difference(), rule.percent))
        .select(F.col("x.doc_id").alias("hub"), F.col("y.doc_id").alias("a"))
        .distinct()
    )
    across = stage(_may_link_wide(across, some, rule.percent), "across")
    free_shuffles(across.sparkSession)
    far = _verify(documents, across, rule) if across.take(1) else near.limit(0)

    same = copies.filter("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    links = near.unionByName(far).unionByName(same)
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    return (
        profiles.select("doc_id", "n_shingles")
        .join(groups, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )
