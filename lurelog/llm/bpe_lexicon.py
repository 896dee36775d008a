"""Byte-pair encoding with a compiled lexicon of frequent words.

Spark counts the words of the whole corpus. The most frequent ones and their
token ids are compiled into a minimal acyclic transducer: words share their
beginnings and endings, and the numbers along a word's path add up to the
place of its ids. The file is written to shared storage, fetched once by each
executor and memory-mapped, so all its Python workers share one copy. A word
that is not in it is merged by the vocabulary's rules, with the same result.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import mmap
import re
import struct
import unicodedata
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelog.sources.work import new_path, stage

LEXICON_WORDS = 50_000
LEXICON_WORD_BYTES = 64
REMEMBERED_WORDS = 500_000
LOOP_SYMBOLS = 40
_NEVER = (1 << 62, -1)

#: Controls that Python takes for white space and the vocabulary does not.
_CONTROLS = re.compile("[\x1c-\x1f]")
_GAPS = regex.compile(r"[\s--\x1c-\x1f]+", regex.V1)
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|(?:[^\s\p{L}\p{N}]|[\x1c-\x1f])+")


class Vocabulary:
    """A lower-casing BPE vocabulary with word-end symbols, as its JSON file
    states it."""

    def __init__(self, content: str) -> None:
        model = json.loads(content)
        ids, self.special = model["model"]["vocab"], {t["content"]: t["id"] for t in model["added_tokens"]}
        end = model["model"]["end_of_word_suffix"]
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        # Bytes that don't print get characters from U+0100 on.
        plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        odd = iter(range(0x100, 0x200))
        letters = [chr(b if b in plain else next(odd)) for b in range(256)]
        self.inner = [ids[c] for c in letters]
        self.final = [ids[c + end] for c in letters]
        self.special_strings = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: the pair of lowest rank is joined first,
        the leftmost of equals, until no pair can be."""
        symbols = [self.inner[b] for b in piece[:-1]] + [self.final[piece[-1]]]
        return self._merge_long(symbols) if len(symbols) > LOOP_SYMBOLS else self._merge_short(symbols)

    def _merge_short(self, symbols: list[int]) -> list[int]:
        rule, never = self.merges.get, _NEVER
        pairs = [rule(pair, never) for pair in zip(symbols, symbols[1:])]
        while pairs and (best := min(pairs)) is not never:
            i = pairs.index(best)
            symbols[i : i + 2] = [best[1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rule((symbols[i - 1], symbols[i]), never)
            if i < len(pairs):
                pairs[i] = rule((symbols[i], symbols[i + 1]), never)
        return symbols

    def _merge_long(self, symbols: list[int]) -> list[int]:
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        due: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0 and (r := self.merges.get((symbols[i], symbols[after[i]]))):
                heapq.heappush(due, (r[0], i, symbols[i], symbols[after[i]], r[1]))

        for i in range(len(symbols)):
            offer(i)
        while due:
            _, i, left, right, joined = heapq.heappop(due)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = joined, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s >= 0]

    def word_ids(self, word: str) -> bytes:
        """Ids of a normalized word without white space, as 32-bit integers."""
        return array("I", [i for piece in _PIECES.findall(word) for i in self.merge(piece.encode("utf-8", "surrogatepass"))]).tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of the ids: their tokens, one space apart."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


def normalized_words(text: str) -> list[str]:
    text = unicodedata.normalize("NFC", text)
    if _CONTROLS.search(text):
        return [w for w in _GAPS.split(text.replace("Σ", "σ").lower()) if w]
    # A capital sigma becomes the plain small one, also at the end of a word.
    return text.replace("Σ", "σ").lower().split()


def compile_lexicon(entries: dict[str, bytes]) -> bytes:
    """The minimal acyclic transducer that maps each word to its ids.

    Words are added in order. Once no later word can pass through a state, it
    is replaced by an equal one if there is any (same finality, same labelled
    edges), which is what shares endings.
    """
    words = sorted((w.encode("utf-8", "surrogatepass"), ids) for w, ids in entries.items())
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    reach: list[int] = []  # words from each state on
    path: list[list] = [[False, []]]  # states still open: finality, edges

    def close(depth: int) -> None:
        while len(path) > depth:
            final, edges = path.pop()
            key = (final, tuple(edges))
            if (state := known.get(key)) is None:
                state = known[key] = len(states)
                states.append(key)
                reach.append(final + sum(reach[t] for _, t in edges))
            if path:
                path[-1][1][-1] = (path[-1][1][-1][0], state)

    last = b""
    for word, _ in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(shared + 1)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)

    first, finals, labels, targets, skips = array("I"), bytearray(), bytearray(), array("I"), array("I")
    for final, edges in states:
        first.append(len(labels))
        finals.append(final)
        passed = int(final)
        for byte, target in edges:
            labels.append(byte)
            targets.append(target)
            skips.append(passed)
            passed += reach[target]
    first.append(len(labels))
    places, ids = array("I", [0]), bytearray()
    for _, own in words:
        ids += own
        places.append(len(ids))
    sections = [x.tobytes() if isinstance(x, array) else bytes(x) for x in (first, targets, skips, places, finals, labels, ids)]
    return struct.pack("<8I", len(states) - 1, *map(len, sections)) + b"".join(sections)


class Lexicon:
    """A compiled lexicon in a memory-mapped file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self._root, *sizes = struct.unpack_from("<8I", self._map)
        starts = [32]
        for size in sizes:
            starts.append(starts[-1] + size)
        view = memoryview(self._map)
        self._first, self._targets, self._skips, self._places = (view[a:b].cast("I") for a, b in zip(starts[:4], starts[1:5]))
        self._finals, self._labels, self._ids = starts[4:7]

    def get(self, word: str) -> bytes | None:
        state, place = self._root, 0
        for byte in word.encode("utf-8", "surrogatepass"):
            edge = self._map.find(byte.to_bytes(), self._labels + self._first[state], self._labels + self._first[state + 1]) - self._labels
            if edge < 0:
                return None
            place += self._skips[edge]
            state = self._targets[edge]
        if not self._map[self._finals + state]:
            return None
        return self._map[self._ids + self._places[place] : self._ids + self._places[place + 1]]


class Codec(dict):
    """Encodes and decodes texts; remembers the ids of recent words."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon) -> None:
        self.vocabulary, self.lexicon = vocabulary, lexicon

    def __missing__(self, word: str) -> bytes:
        ids = self.lexicon.get(word)
        if ids is None:
            pieces = _PIECES.findall(word)
            ids = b"".join(map(self.__getitem__, pieces)) if len(pieces) > 1 else self.vocabulary.word_ids(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= LEXICON_WORD_BYTES:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian 32-bit integers; special tokens' strings in a
        text stand for those tokens."""
        text = text or ""
        if not any(s in text for s in self.vocabulary.special):
            return b"".join(map(self.__getitem__, normalized_words(text)))
        parts = []
        for part in self.vocabulary.special_strings.split(text):
            own = self.vocabulary.special.get(part)
            parts.append(self.encode(part) if own is None else struct.pack("<I", own))
        return b"".join(parts)


def frequent_words(documents: DataFrame, n: int = LEXICON_WORDS) -> list[str]:
    """Up to ``n`` of the most frequent words of all texts.

    Words are ranked by steps of about one percent in their count. The driver
    gets the sizes of the steps, a few thousand numbers at most, and then the
    words of the steps that fit whole.
    """
    words = documents.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
    counts = words.filter((F.col("word") != "") & (F.octet_length("word") <= LEXICON_WORD_BYTES)).groupBy("word").count()
    steps = stage(counts.filter("count > 1").select("word", F.floor(64 * F.log2("count")).alias("step")), "word-counts")
    room, least = n, None
    for row in sorted(steps.groupBy("step").count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["step"]
    return [] if least is None else [row["word"] for row in steps.filter(F.col("step") >= least).collect()]


def _publish(spark: SparkSession, content: bytes) -> str:
    """Writes a file to shared storage and has executors fetch it; returns the
    name under which they find it."""
    path = new_path(spark, "lexicon")
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(conf).create(target)
    out.write(content)
    out.close()
    spark.sparkContext.addFile(target.getFileSystem(conf).makeQualified(target).toString())
    return path.rsplit("/", 1)[1]


@functools.lru_cache(maxsize=1)
def _codec(content: str, lexicon: str) -> Codec:
    return Codec(Vocabulary(content), Lexicon(SparkFiles.get(lexicon)))


def encode_documents(documents: DataFrame, vocabulary_file: str, decode: bool = False, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` for every row, ids as little-endian 32-bit
    integers in one binary value; with ``decode`` also ``decoded_sha256``, the
    hash of the text that the ids decode to.

    Whole texts are encoded; null and empty ones have no tokens. Rows may
    repeat, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    with open(vocabulary_file, encoding="utf-8") as file:
        content = file.read()
    vocabulary = Vocabulary(content)
    entries = {}
    for word in frequent_words(documents, lexicon_words):
        for part in normalized_words(word):
            entries[part] = vocabulary.word_ids(part)
    lexicon = _publish(spark, compile_lexicon(entries))
    # The vocabulary file has a fixed size.
    shared = spark.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value, lexicon)
        for batch in batches:
            ids = [codec.encode(text) for text in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]
            names = ["doc_id", "n_tokens", "ids"]
            if decode:
                hashes = [hashlib.sha256(codec.vocabulary.decode(i).encode("utf-8")).hexdigest() for i in ids]
                columns.append(pa.array(hashes, pa.string()))
                names.append("decoded_sha256")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids binary" + (", decoded_sha256 string" if decode else "")
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
