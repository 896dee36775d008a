"""Removes every stretch of bytes that an earlier text already has.

A byte goes if it lies in a run of ``SPAN`` bytes that also starts earlier: in
a document with a smaller id, or further left in the same one. Such runs are
found by sorting suffixes, but only where sorting can decide anything:

1. Each run has an anchor, its seed of ``SEED`` bytes with the least hash. Equal
   runs have equal anchors. Neighbouring runs with one anchor form a stretch.
2. Stretches are compared by seed and hash. Only the first of equal stretches
   can hold first occurrences, and if no other stretch has its seed, all its
   runs are first.
3. What is left differs around a common seed: the edges of copies. The suffixes
   at all its runs are sorted by mergesort. Prefix hashes and a binary search
   over lengths give the common extension of two suffixes, so a comparison
   takes logarithmic time. The order is then checked byte by byte.
4. A seed with very many different surroundings, such as the start of a common
   notice, is settled run by run, which spreads it over all tasks.

Each task drops repeats among its own rows before a shuffle, so a text with
many copies doesn't gather in one task.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelog.llm.shingles import mix
from lurelog.sources.work import stage

SPAN = 100
SEED = 32
PIECE = 1 << 18  # bytes hashed or sorted at a time
PART = 1 << 23  # bytes of text that a task works on at a time
CROWD = 4096  # different surroundings of a seed that one task sorts
BASE = 0x9E3779B97F4A7C15
_LAST = np.iinfo(np.int64).min

SCANNED = "seed long, check long, doc_id long, start int, runs int"
STRETCHES = "doc_id long, start int, runs int, seed long, fate int"
SNIPPETS = "seed long, doc_id long, start int, runs int, bytes binary, digest binary"
FIRSTS = "doc_id long, start int, runs int"
FIRST, COMPARE, CROWDED = range(3)


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n, b, np.uint64)], dtype=np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64)))


class PrefixHashes:
    """Polynomial hashes of all substrings of ``data`` (modulo 2**64, which is
    safe for strings this short)."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << len(data).bit_length()
        self.powers, inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * inverse[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.powers[start]

    def each(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.powers[:n]


def _buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column in a row, and the bounds of its values."""
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), bounds


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``PART`` bytes of text, or one row."""
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            _, bounds = _buffer(batch["text"])
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + PART, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def _stretches(data: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(row, start, runs, seed, check)`` of all stretches, piece by piece;
    ``start`` counts from the start of the text, ``check`` is the stretch's hash."""
    reach = SPAN - SEED + 1
    for at in range(int(bounds[0]), int(bounds[-1]) - SPAN + 1, size):
        piece = data[at : min(at + size + SPAN - 1, int(bounds[-1]))]
        hashes = PrefixHashes(piece)
        seeds = mix(hashes.each(SEED))
        # The place takes the low bits, so the leftmost of equal seeds is the least.
        low = np.uint64((1 << (size + SPAN).bit_length()) - 1)
        least, span = (seeds & ~low) | np.arange(len(seeds), dtype=np.uint64), 1
        while 2 * span <= reach:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        runs = len(piece) - SPAN + 1
        anchor = (np.minimum(least[:runs], least[reach - span : reach - span + runs]) & low).astype(np.int64)
        opened = bounds[np.searchsorted(bounds, at, side="right") : np.searchsorted(bounds, at + runs)]
        row = np.searchsorted(bounds, at, side="right") - 1 + np.cumsum(np.bincount(opened - at, minlength=runs))
        inside = np.flatnonzero(np.arange(at, at + runs) + SPAN <= bounds[row + 1])
        if not len(inside):
            continue
        anchor = anchor[inside]
        first = np.flatnonzero(np.r_[True, np.diff(anchor) != 0])
        start, end = inside[first], inside[np.r_[first[1:], len(inside)] - 1]
        shape = ((anchor[first] - start) * SPAN + end - start).astype(np.uint64)
        check = mix(hashes.of(start, end + SPAN) + mix(shape))
        yield row[start], at + start - bounds[row[start]], end - start + 1, seeds[anchor[first]], check


def _firsts(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by ``keys`` (most important first, the last two being document
    and start), and which rows of it are the first with their other keys."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys[:-2]:
        new[1:] |= np.diff(key[order]) != 0
    return order, new


def _types(schema: str) -> list[pa.DataType]:
    return [{"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[field.split()[1]] for field in schema.split(", ")]


def _table(schema: str, *columns) -> pa.RecordBatch:
    arrays = [c if isinstance(c, pa.Array) else pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, _types(schema), strict=True)]
    return pa.record_batch(arrays, [field.split()[0] for field in schema.split(", ")])


def _scan(batches: Iterator[pa.RecordBatch], piece: int) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        found = list(_stretches(*_buffer(batch["text"]), piece))
        if found:
            row, start, runs, seed, check = map(np.concatenate, zip(*found))
            doc = batch["doc_id"].to_numpy()[row]
            order, new = _firsts(seed, check, doc, start)
            keep = np.sort(order[new])  # neighbours compress well
            yield _table(SCANNED, *(c[keep] for c in (seed, check, doc, start, runs)))


def _columns(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray] | None:
    """All rows of a task as arrays, or None."""
    held = [[c.to_numpy() for c in batch.columns] for batch in batches if batch.num_rows]
    return [np.concatenate(c) for c in zip(*held)] if held else None


def _judge(batches: Iterator[pa.RecordBatch], crowd: int) -> Iterator[pa.RecordBatch]:
    """Says of the first of equal stretches whether its runs must be compared."""
    columns = _columns(batches)
    if columns is None:
        return
    seed, check, doc, start, runs = columns
    order, new = _firsts(seed, check, doc, start)
    keep = order[new]
    _, group, members = np.unique(seed[keep], return_inverse=True, return_counts=True)
    members = members[group]
    fate = np.where(members == 1, FIRST, np.where(members <= crowd, COMPARE, CROWDED))
    by_doc = np.lexsort((start[keep], doc[keep]))  # neighbours compress well
    keep, fate = keep[by_doc], fate[by_doc]
    for at in range(0, len(keep), 1 << 16):
        part, what = keep[at : at + (1 << 16)], fate[at : at + (1 << 16)]
        yield _table(STRETCHES, doc[part], start[part], runs[part], np.where(what == FIRST, 0, seed[part]), what)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of stretches to compare; of crowded ones, a digest of each run."""
    for batch in _parts(batches):
        out: list[tuple] = []
        earliest: dict[bytes, tuple[int, int]] = {}
        for doc, text, places in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "places"))):
            for place in places:
                start, runs = place["start"], place["runs"]
                if start + runs + SPAN - 1 > len(text):  # of another text under this id
                    continue
                if place["fate"] == COMPARE:
                    out.append((place["seed"], doc, start, runs, text[start : start + runs + SPAN - 1], None))
                    continue
                for at in range(start, start + runs):
                    digest = sha256(text[at : at + SPAN]).digest()[:16]
                    earliest[digest] = min(earliest.get(digest, (doc, at)), (doc, at))
        out += [(int.from_bytes(digest[:8], "little", signed=True), doc, at, 1, None, digest) for digest, (doc, at) in earliest.items()]
        if out:
            yield _table(SNIPPETS, *(pa.array(c, t) for c, t in zip(zip(*out), _types(SNIPPETS))))


def sort_suffixes(data: np.ndarray, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts the suffixes of ``data`` at the places ``at`` by their first
    ``SPAN`` bytes within each ``group`` (ascending), by a stable mergesort.

    Returns the order and whether each suffix of it differs from the one before.
    All groups are merged at the same time, each as often as its size asks.
    """
    n = len(at)
    padded = np.r_[data, np.zeros(2 * SPAN, np.uint8)]
    views = np.lib.stride_tricks.sliding_window_view(padded, SPAN)
    hashes = PrefixHashes(padded)
    steps = [1 << i for i in range(SPAN.bit_length() - 1, -1, -1)]
    tables = [hashes.each(step) for step in steps]

    def below(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the suffix at ``a`` comes before that at ``b``."""
        common = np.zeros(len(a), np.int64)
        for step, table in zip(steps, tables):
            common += step * (table[a + common] == table[b + common])
        return (common < SPAN) & (padded[a + common] < padded[b + common])

    bounds = np.r_[np.flatnonzero(np.r_[True, np.diff(group) != 0]), n] if n else np.zeros(1, np.int64)
    sizes = np.diff(bounds)
    order = np.arange(n)
    width = 1
    while width < sizes.max(initial=0):
        large = sizes > width
        low = np.repeat(bounds[:-1][large], sizes[large])
        high = np.repeat(bounds[1:][large], sizes[large])
        slot = np.arange(len(low)) + np.repeat(bounds[:-1][large] - np.r_[0, np.cumsum(sizes[large])][:-1], sizes[large])
        pair = low + (slot - low) // (2 * width) * 2 * width
        middle, end = np.minimum(pair + width, high), np.minimum(pair + 2 * width, high)
        left = slot < middle
        mine = at[order[slot[left]]]
        first, last = middle[left].copy(), end[left].copy()
        for _ in range(width.bit_length()):
            probe = np.minimum((first + last) // 2, n - 1)
            open_ = first < last
            lower = open_ & below(at[order[probe]], mine)
            first, last = np.where(lower, probe + 1, first), np.where(open_ & ~lower, probe, last)
        target = slot[left] + first - middle[left]
        free = np.ones(n, bool)
        free[target] = False
        if np.count_nonzero(free) != n - len(target):  # two texts with one hash
            return _sort_bytes(views, at, group)
        merged = order.copy()
        merged[target] = order[slot[left]]
        merged[slot[free[slot]]] = order[slot[~left]]
        order, width = merged, 2 * width
    if n < 2:
        return order, np.ones(n, bool)
    new = np.ones(n, bool)
    for i in range(0, n - 1, PIECE // SPAN):
        rows = order[i : i + PIECE // SPAN + 1]
        text = views[at[rows]]
        unequal = text[1:] != text[:-1]
        differ = unequal.any(axis=1)
        where = unequal.argmax(axis=1)
        row = np.arange(len(where))
        same_group = group[rows[1:]] == group[rows[:-1]]
        wrong = np.where(differ, text[1:][row, where] < text[:-1][row, where], rows[1:] < rows[:-1])
        if (same_group & wrong).any():  # two texts with one hash
            return _sort_bytes(views, at, group)
        new[i + 1 : i + 1 + len(where)] = differ | ~same_group
    return order, new


def _sort_bytes(views: np.ndarray, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same result without hashes."""
    keys = [(g, views[a].tobytes()) for g, a in zip(group.tolist(), at.tolist())]
    order = sorted(range(len(keys)), key=keys.__getitem__)
    return np.array(order), np.array([not i or keys[order[i - 1]] != keys[x] for i, x in enumerate(order)])


def _settle(batches: Iterator[pa.RecordBatch], piece: int) -> Iterator[pa.RecordBatch]:
    """Finds the first occurrences among the runs of compared stretches."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    seed, doc, start, runs = (rows[c].to_numpy() for c in ("seed", "doc_id", "start", "runs"))
    alone = rows["bytes"].is_null().to_numpy()
    single, whole = np.flatnonzero(alone), np.flatnonzero(~alone)
    if len(single):
        halves = np.frombuffer(b"".join(rows["digest"].take(pa.array(single)).to_pylist()), np.int64).reshape(-1, 2)
        order, new = _firsts(halves[:, 0], halves[:, 1], doc[single], start[single])
        keep = single[order[new]]
        yield _table(FIRSTS, doc[keep], start[keep], runs[keep])
    whole = whole[np.lexsort((start[whole], doc[whole], seed[whole]))]
    ends = np.cumsum(runs[whole].astype(np.int64) + SPAN - 1)
    groups = np.flatnonzero(np.diff(seed[whole], append=0) != 0) + 1 if len(whole) else whole
    groups = np.union1d(groups, [len(whole)])
    at = 0
    while at < len(whole):
        # As many whole groups as fit a piece, or one.
        full = np.searchsorted(ends[groups - 1], (ends[at - 1] if at else 0) + piece, side="right")
        to = int(groups[max(full - 1, np.searchsorted(groups, at, side="right"))])
        part = whole[at:to]
        data = np.frombuffer(b"".join(rows["bytes"].take(pa.array(part)).to_pylist()), np.uint8)
        width = runs[part].astype(np.int64)
        owner = np.repeat(np.arange(len(part)), width)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(width) - width, width)
        offset = np.cumsum(width + SPAN - 1) - width - SPAN + 1
        order, new = sort_suffixes(data, offset[owner] + step, seed[part][owner])
        first = np.zeros(len(owner), bool)
        first[order[new]] = True
        hits = np.flatnonzero(first)
        # Neighbouring first runs of one stretch make one row.
        opened = np.flatnonzero(np.r_[True, (np.diff(hits) != 1) | (np.diff(owner[hits]) != 0)])
        head, length = hits[opened], np.diff(np.r_[opened, len(hits)])
        yield _table(FIRSTS, doc[part][owner[head]], start[part][owner[head]] + step[head], length)
        at = to


def removed_runs(n: int, starts: np.ndarray, runs: np.ndarray) -> list[tuple[int, int]]:
    """The bytes to remove from a text of ``n`` bytes, given its runs that are
    first occurrences; the bounds of maximal stretches."""
    if n < SPAN:
        return []
    change = np.zeros(n - SPAN + 2, np.int64)
    inside = starts <= n - SPAN
    np.add.at(change, starts[inside], 1)
    np.add.at(change, np.minimum(starts[inside] + runs[inside], n - SPAN + 1), -1)
    repeated = np.r_[False, np.cumsum(change[:-1]) == 0, False]
    edges = np.flatnonzero(np.diff(repeated.astype(np.int8)))
    found: list[tuple[int, int]] = []
    for low, high in zip(edges[::2].tolist(), (edges[1::2] + SPAN - 1).tolist()):
        if found and low <= found[-1][1]:
            found[-1] = (found[-1][0], high)
        else:
            found.append((low, high))
    return found


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        firsts = batch["firsts"]
        bounds = np.r_[0, np.cumsum(firsts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))].astype(np.int64)
        flat = firsts.flatten()
        starts, runs = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2))
        kept, spans = [], []
        for i, text in enumerate(batch["text"].to_pylist()):
            own = slice(bounds[i], bounds[i + 1])
            gone = removed_runs(len(text), starts[own], runs[own])
            edges = [0, *(x for pair in gone for x in pair), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "end": b} for a, b in gone])
        columns = [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
        yield pa.record_batch([*columns, batch["no_id"]], ["doc_id", "kept", "removed", "no_id"])


def remove_repeats(documents: DataFrame, crowd: int = CROWD, piece: int = PIECE) -> DataFrame:
    """``doc_id``, ``kept`` (the UTF-8 bytes that stay) and ``removed`` (the
    bounds of the maximal stretches taken out, in bytes) for each document.

    Texts are judged as they came in, not by what is left of them. Null texts
    count as empty, and texts under ``SPAN`` bytes stay whole. Documents without
    an id come before all others. Ids should be unique: rows with one id and
    one text are one document with one result, and rows with one id and
    different texts may keep more than they must. Other columns are ignored; a
    table without rows gives none. ``crowd`` and ``piece`` bound what a task
    sorts and hashes at a time, not the result.
    """
    least = F.lit(int(_LAST))
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), least).alias("doc_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.col("doc_id").isNull().alias("no_id"),
    )
    scanned = texts.select("doc_id", "text").mapInArrow(lambda rows: _scan(rows, piece), SCANNED)
    judged = stage(scanned.repartition("seed").mapInArrow(lambda rows: _judge(rows, crowd), STRETCHES), "stretches")
    open_ = judged.filter(F.col("fate") != FIRST).groupBy("doc_id").agg(F.collect_list(F.struct("start", "runs", "seed", "fate")).alias("places"))
    # With all columns of the last join, both share one shuffle of the texts.
    snippets = texts.join(open_, "doc_id").mapInArrow(_cut, SNIPPETS)
    settled = snippets.repartition("seed").mapInArrow(lambda rows: _settle(rows, piece), FIRSTS)
    firsts = judged.filter(F.col("fate") == FIRST).select("doc_id", "start", "runs").unionByName(settled)
    firsts = firsts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "runs")).alias("firsts"))
    out = texts.join(firsts, "doc_id", "left").mapInArrow(_remove, "doc_id long, kept binary, removed array<struct<start:int,end:int>>, no_id boolean")
    return out.select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "kept", "removed")
