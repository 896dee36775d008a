"""Manifest, byte dedup and filter audit against plain Python on small tables."""

import random
from hashlib import sha256
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest

from lurelog.llm import jobs, suffix_dedup

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, run int, tree string, part int"


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


def document_rows(texts, rng):
    langs, sources = ["en", "de", "", None, "é"], ["a", "b", "", None]
    return [(i, t, rng.choice(langs), rng.choice(sources), None if t is None else len(t), 1, "x", 2) for i, t in texts]


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree_proofs(leaves):
    """The root, and per leaf the siblings before and after it, level by level."""
    level, at, paths = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for path, i in zip(paths, at):
            low = i - i % 8
            path.append(("".join(level[low:i]), "".join(level[i + 1 : low + 8])))
        level = [digest("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
        at = [i // 8 for i in at]
    return level[0], paths


@pytest.mark.parametrize("rows, block_levels", [(700, 1), (90, 4), (1, 4)])
def test_manifest_equals_one_tree(spark, scratch, rows, block_levels):
    rng = random.Random(rows)
    docs = document_rows([(i * 7 - 50, rng.choice([None, "", "lower", "Üpper Case", f"Text {i}"])) for i in range(rows)], rng)
    table(spark, scratch, "documents", docs, COLUMNS)
    found = {r.doc_id: r for r in jobs.manifest_proofs(spark, scratch, block_levels=block_levels).collect()}

    def leaf(i, text, lang, source, n):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)))

    by_lang = {}
    for d in sorted(docs):
        by_lang.setdefault(d[2], []).append(d)
    order = sorted(by_lang, key=lambda k: (k is not None, (k or "").encode()))
    trees = {k: tree_proofs([leaf(*d[:5]) for d in by_lang[k]]) for k in order}
    root, tops = tree_proofs([trees[k][0] for k in order])
    assert len(found) == rows
    for k, top in zip(order, tops):
        for d, path in zip(by_lang[k], trees[k][1]):
            r, path = found[d[0]], path + top
            assert (r.leaf, r.subroot, r.root) == (leaf(*d[:5]), trees[k][0], root)
            assert r.proof_sha256 == digest("".join(a + b for a, b in path))
            text = d[1]
            if text and crc32(str(d[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            folded = leaf(d[0], text, *d[2:5])
            for a, b in path:
                folded = digest(a + folded + b)
            assert r.folded_root == folded and r.verified == (text == d[1])


def removed_by_hand(texts):
    seen, out = set(), {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            run = data[at : at + 100]
            if run in seen:
                gone[at : at + 100] = True
            seen.add(run)
        spans = int(np.sum(np.diff(np.r_[0, gone.astype(int)]) == 1))
        out[i] = (len(data), int(gone.sum()), spans, sha256(bytes(np.frombuffer(data, np.uint8)[~gone])).hexdigest())
    return out


@pytest.mark.parametrize("crowd, piece", [(4096, 1 << 18), (2, 1 << 18), (4096, 700)])
def test_removed_bytes_equal_a_search_of_all_runs(spark, scratch, crowd, piece):
    rng = random.Random(crowd + piece)
    words = ["and", "the", "über", "stone", "river", "a", "日本", "of", "light"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    notice, base = prose(40), prose(300)
    texts = [None, "", "short", "x" * 99, "x" * 100, "x" * 101, "ab" * 400, "ab" * 60 + notice, notice, notice, base, base, prose(4000)]
    texts += [prose(rng.randrange(60)) + "\n" + notice + rng.choice(["", "\n"]) + prose(rng.randrange(60)) for _ in range(25)]
    for _ in range(25):
        copy = base.split(" ")
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy[rng.randrange(40) :]))
    ids = rng.sample(range(-500, 500), len(texts))
    table(spark, scratch, "documents", document_rows(list(zip(ids, texts)), rng), COLUMNS)
    found = {r.doc_id: tuple(r)[1:] for r in jobs.unrepeated_bytes(spark, scratch, crowd=crowd, piece=piece).collect()}
    assert found == removed_by_hand(list(zip(ids, texts)))


def test_suffix_order_with_broken_hashes(monkeypatch):
    """Hashes that call different strings equal change nothing."""
    rng = np.random.default_rng(5)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    data[1500:] = data[:1500]
    at, group = np.arange(2800), np.arange(2800) // 700
    order, new = suffix_dedup.sort_suffixes(data, at, group)
    each = suffix_dedup.PrefixHashes.each
    monkeypatch.setattr(suffix_dedup.PrefixHashes, "each", lambda self, n: each(self, n) & np.uint64(3))
    broken = suffix_dedup.sort_suffixes(data, at, group)
    assert (order == broken[0]).all() and (new == broken[1]).all()
    text = data.tobytes()
    keys = [(g, text[a : a + 100]) for a, g in zip(at.tolist(), group.tolist())]
    assert order.tolist() == sorted(range(2800), key=keys.__getitem__)


def test_audit_equals_running_every_order(spark, scratch, monkeypatch):
    from lurelog.llm import filter_audit

    monkeypatch.setattr(filter_audit, "RANGE_IDS", 16)
    rng = random.Random(3)
    make = [lambda: None, lambda: "", lambda: "few words", lambda: "word " * 300, lambda: " ".join(f"w{i}" for i in range(250))]
    make += [lambda: " ".join(f"W{rng.randrange(10**6)}" for _ in range(250)), lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(250)) + " #"]
    docs = document_rows([(i * 3, rng.choice(make)()) for i in range(120)], rng)
    table(spark, scratch, "documents", docs, COLUMNS)
    marks = [(i * 3, rng.randrange(2), rng.randrange(2)) for i in range(0, 150, 2)]
    table(spark, scratch, "labels", marks, "doc_id long, quality int, toxic int")
    good, toxic = ({m[0] for m in marks if m[k]} for k in (1, 2))
    fails, seen, parts = {}, set(), {}
    for i, text, _, source, *_ in docs:
        text = text or ""
        words = text.split()
        rules = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "D": any(c in "#$%&*|" for c in text), "E": text in seen}
        rules["C"] = 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text)
        seen.add(text)
        fails[i] = {name for name, failed in rules.items() if failed}
        parts.setdefault(source or "", set()).add(i)
    expected = {}
    for part, ids in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                failing = {i for i in ids if f in fails[i]}
                out = left & failing
                left -= out
                total[f] += len(out)
                alone = sum(fails[i] == {f} for i in ids)
                expected[part, "".join(order), step] = [len(left), len(out), len(failing) - len(out), alone, len(out & good), len(out & toxic), f]
        for key, row in expected.items():
            if key[0] == part:
                row[-1] = total[row[-1]]
    found = {(r.part, r.filter_order, r.step): list(r)[3:] for r in jobs.filter_audit(spark, scratch).collect()}
    assert found == expected


def test_empty_and_odd_tables(spark, scratch):
    table(spark, scratch, "documents", [], COLUMNS)
    table(spark, scratch, "labels", [], "doc_id long, quality int, toxic int")
    for job in (jobs.manifest_proofs, jobs.unrepeated_bytes, jobs.filter_audit):
        assert job(spark, scratch).count() == 0
    odd = f"{scratch}/odd"
    long = "A very long line. " * 20_000
    rows = [(1, long, "en", "a", 5, 0, "", 0), (1, long, "en", "a", 5, 0, "", 0), (None, long, None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    table(spark, odd, "documents", rows, COLUMNS)
    table(spark, odd, "labels", [(None, 1, 1), (1, 1, 0)], "doc_id long, quality int, toxic int")
    assert jobs.manifest_proofs(spark, odd).count() == 4
    # Documents without an id come first; the copies under one id are one document.
    assert {(r.doc_id, r.n_removed) for r in jobs.unrepeated_bytes(spark, odd).collect()} == {(None, 0), (None, len(long) - 18), (1, len(long))}
    assert {r.kept for r in jobs.filter_audit(spark, odd).filter("step = 1 and filter_order like 'E%'").collect()} == {1}
