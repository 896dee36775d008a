"""Training rows of token ids, packed so that little is padding.

Each task tokenizes its documents and packs them into rows of a fixed length.
Documents longer than a row are split into parts, none of which is lost. Parts
are placed by best fit decreasing: the longest first, each into the row where
it leaves the least room. A segment tree over the possible amounts of room
finds that row. Nothing is shuffled, and a task holds one batch of tokens.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_TOKENS = 2048
BATCH_TOKENS = 4_000_000
#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PACKED = "ids binary, n_tokens int, cu_seqlens array<int>, positions binary, doc_ids array<long>, parts array<int>"


class RoomTree:
    """Rows by the room they have left; ``take(n)`` finds the fullest row with
    room for ``n`` tokens."""

    def __init__(self, most: int) -> None:
        self.size = 1 << most.bit_length()
        self.counts = [0] * (2 * self.size)
        self.rows: dict[int, list[int]] = {}

    def _change(self, room: int, by: int) -> None:
        at = room + self.size
        while at:
            self.counts[at] += by
            at >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows.setdefault(room, []).append(row)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """``(row, room)``, taken out of the tree, or None."""
        at = need + self.size
        while not self.counts[at]:  # up to the first subtree on the right that has rows
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.counts[2 * at] else 2 * at + 1
        room = at - self.size
        self._change(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` by row; each row's lengths sum to at most
    ``capacity``."""
    tree, rows = RoomTree(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        row, room = tree.take(lengths[i]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if room > lengths[i]:
            tree.put(row, room - lengths[i])
    return rows


@functools.lru_cache(maxsize=1)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file; the id after the last rank ends a text."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def _pack(parts: list[tuple[int, int, np.ndarray]], row_tokens: int, end: int) -> pd.DataFrame:
    out = []
    for row in best_fit([len(p[2]) for p in parts], row_tokens):
        own = [parts[i] for i in row]
        starts = np.cumsum([0, *(len(p[2]) for p in own)])
        ids = np.full(row_tokens, end, "<u4")
        ids[: starts[-1]] = np.concatenate([p[2] for p in own])
        positions = np.zeros(row_tokens, "<u4")
        positions[: starts[-1]] = np.arange(starts[-1]) - np.repeat(starts[:-1], np.diff(starts))
        out.append((ids.tobytes(), int(starts[-1]), starts.tolist(), positions.tobytes(), [p[0] for p in own], [p[1] for p in own]))
    return pd.DataFrame(out, columns=["ids", "n_tokens", "cu_seqlens", "positions", "doc_ids", "parts"])


def pack_documents(documents: DataFrame, ranks_file: str, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """One row for each ``row_tokens`` token ids.

    ``ids`` and ``positions`` are rows of id matrices, little-endian 32-bit
    integers of full length: positions start again at 0 with each segment, and
    the end id fills up the rest. ``cu_seqlens`` has the segments' bounds,
    ``doc_ids`` and ``parts`` say which part of which document each segment
    is. Every text ends with the end id; a null or empty text is that id alone.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if row_tokens < 1:
        raise ValueError("a row needs at least one token")
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    # The vocabulary file has a fixed size.
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tokenizer(shared.value)
        end, waiting, tokens = encoding.n_vocab, [], 0
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"].astype(object), frame["text"], strict=True):
                ids = np.append(np.array(encoding.encode_ordinary(text or ""), "<u4"), np.uint32(end))
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                waiting += [(doc_id, n, ids[at : at + row_tokens]) for n, at in enumerate(range(0, len(ids), row_tokens))]
                tokens += len(ids)
                if tokens >= BATCH_TOKENS:
                    yield _pack(waiting, row_tokens, end)
                    waiting, tokens = [], 0
        if waiting:
            yield _pack(waiting, row_tokens, end)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, PACKED)


def id_matrix(column: pd.Series) -> np.ndarray:
    """Packed ``ids`` or ``positions`` of collected rows as a matrix."""
    return np.stack([np.frombuffer(row, "<u4") for row in column])
