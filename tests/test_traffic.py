import os
import random

from lurelog.functions import text as T
from lurelog.sources import tables as S


def test_lenient_decode_matches_python(spark):
    rnd = random.Random(3)
    samples = [bytes(rnd.randrange(256) for _ in range(rnd.randrange(12))) for _ in range(400)]
    samples += [b"\xff\xfb\x01root", b"\xe2\x82\xe2\x82\xac", b"\xed\xa0\x80x", b"\xf0\x9f\x98", "  ok　 ".encode(), b"\x1c\x1dx\x1f"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i INT, b BINARY")
    got = {r["i"]: r["t"] for r in df.select("i", T.received_text("b").alias("t")).collect()}
    assert got == {i: s.decode("utf-8", "ignore").strip() for i, s in enumerate(samples)}
