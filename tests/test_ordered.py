import random

from pyspark.sql import functions as F

from lurelog.operators.ordered import fill_forward, global_rank, rank_within


def rows(n=300, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One key holds about a third of the rows.
        key = "hot" if rnd.random() < 0.35 else f"k{rnd.randrange(20)}"
        value = rnd.choice([None, None, rnd.randrange(100)])
        out.append((key, i * 3 + rnd.randrange(3), value))
    return out


def test_global_rank_matches_sort(spark):
    data = rows()
    df = spark.createDataFrame(data, "k STRING, pos LONG, v INT")
    got = {(r["k"], r["pos"]): r["r"] for r in global_rank(df, ["k", "pos"], "r", slices=5).collect()}
    want = {key: i + 1 for i, key in enumerate(sorted((k, p) for k, p, _ in data))}
    assert got == want


def test_rank_within_matches_sort(spark):
    data = rows()
    df = spark.createDataFrame(data, "k STRING, pos LONG, v INT")
    got = {(r["k"], r["pos"]): r["r"] for r in rank_within(df, ["k"], "pos", "r", bucket_rows=7).collect()}
    want = {}
    for k in {k for k, _, _ in data}:
        for i, p in enumerate(sorted(p for kk, p, _ in data if kk == k)):
            want[(k, p)] = i + 1
    assert got == want


def test_fill_forward_matches_scan(spark):
    data = rows()
    df = spark.createDataFrame(data, "k STRING, pos LONG, v INT")
    for include in (True, False):
        out = fill_forward(df, ["k"], ["pos"], F.floor(F.col("pos") / 5), F.col("v"), "f", include_current=include)
        got = {(r["k"], r["pos"]): r["f"] for r in out.collect()}
        want = {}
        for k in {k for k, _, _ in data}:
            last = None
            for _, p, v in sorted(x for x in data if x[0] == k):
                if include and v is not None:
                    last = v
                want[(k, p)] = last
                if not include and v is not None:
                    last = v
        assert got == want
