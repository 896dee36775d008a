"""Intermediate tables and the files behind them."""

import time

from lurelog.sources.work import free_shuffles, stage


def _shuffle_files(spark) -> int:
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return sum(blocks.apply(i).name().startswith("shuffle_") for i in range(blocks.size()))


def test_shuffle_files_of_written_steps_are_deleted(spark):
    free_shuffles(spark)
    time.sleep(2)
    before = _shuffle_files(spark)
    table = stage(spark.range(100_000).repartition(4, "id"), "dealt")
    assert _shuffle_files(spark) > before
    free_shuffles(spark)
    until = time.monotonic() + 30
    while _shuffle_files(spark) > before and time.monotonic() < until:
        time.sleep(0.2)
    assert _shuffle_files(spark) <= before
    assert table.count() == 100_000
