"""Order-dependent operations that stay balanced when one key is hot.

A window partitioned only by a key puts that key's rows in one task, and a
window with no partition puts everything in one task. The helpers here never
do either over unbounded data:

* ``global_rank`` numbers rows 1..n in a total order. Range partitioning
  splits the data into balanced slices; each slice is numbered locally and
  shifted by the row counts of the slices before it (one row per slice).
* ``rank_within`` numbers rows per key by an integer position. Rows are cut
  into buckets of at most ``bucket_rows`` positions, numbered per bucket and
  shifted by the counts of earlier buckets of the same key.
* ``fill_forward`` gives each row the latest non-null value at or before it
  per key. It fills within buckets first, then carries each bucket's last
  value forward over the small table of buckets.

Every window below is partitioned by a bucket (at most ``bucket_rows``
positions) or runs over a table of one row per bucket or slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelog.sources.work import LOG_CODEC, stage

DEFAULT_BUCKET_ROWS = 1 << 20


def _names(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _slices(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_rank(
    df: DataFrame, order_cols: Sequence[str], out_col: str, slices: int | None = None
) -> DataFrame:
    """Adds ``out_col``, the 1-based rank of each row by ``order_cols``.

    The order columns must be unique per row. The sorted slices are written
    as an intermediate table, so that the slice counts and the numbering come
    from the same rows even if a task is run again.
    """
    order_cols = _names(order_cols)
    n = _slices(df, slices)
    sliced = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
    )
    sliced = stage(sliced, "ranked", LOG_CODEC)
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy("_slice")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_local").alias("_first"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .select("_slice", "_first", "_before")
    )
    # One row per slice: the slice count bounds the broadcast.
    return (
        sliced.join(F.broadcast(starts), "_slice")
        .withColumn(out_col, F.col("_before") + F.col("_local") - F.col("_first") + 1)
        .drop("_slice", "_local", "_first", "_before")
    )


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    pos_col: str,
    out_col: str,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    few_keys: bool = False,
) -> DataFrame:
    """Adds ``out_col``, the 1-based rank of each row by the integer
    ``pos_col`` among the rows of its ``keys`` (all rows when ``keys`` is
    empty). ``pos_col`` must be unique within a key. With ``few_keys``, a fixed
    handful, the buckets' counts are sent to every task instead of joined in a
    shuffle."""
    keys = _names(keys)
    d = df.withColumn("_bucket", F.floor(F.col(pos_col) / F.lit(bucket_rows)).cast("long"))
    counts = d.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    if keys:
        before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    if few_keys or not keys:
        offsets = F.broadcast(offsets)
    local = Window.partitionBy(*keys, "_bucket").orderBy(pos_col)
    return (
        d.withColumn("_in_bucket", F.row_number().over(local))
        .join(offsets, [*keys, "_bucket"])
        .withColumn(out_col, F.col("_before") + F.col("_in_bucket"))
        .drop("_bucket", "_in_bucket", "_before")
    )


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    value: Column,
    out_col: str,
    include_current: bool = True,
) -> DataFrame:
    """Adds ``out_col``: per ``keys``, the last non-null ``value`` in the
    ascending order of ``order_cols`` at or before each row (strictly before
    when ``include_current`` is false).

    ``bucket`` must be non-decreasing in that order and put a bounded number
    of rows in each bucket of a key; keys must not be null.
    """
    keys, order_cols = _names(keys), _names(order_cols)
    d = df.withColumn("_bucket", bucket).withColumn("_val", value)
    end = Window.currentRow if include_current else -1
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    filled = d.withColumn("_local", F.last("_val", ignorenulls=True).over(local))
    last_in_bucket = d.groupBy(*keys, "_bucket").agg(
        F.max(F.when(F.col("_val").isNotNull(), F.struct(*order_cols, F.col("_val").alias("_v")))).alias("_last")
    )
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_in_bucket.withColumn(
        "_carry", F.last(F.col("_last")["_v"], ignorenulls=True).over(earlier)
    ).select(*keys, "_bucket", "_carry")
    return (
        filled.join(carried, [*keys, "_bucket"], "left")
        .withColumn(out_col, F.coalesce("_local", "_carry"))
        .drop("_bucket", "_val", "_local", "_carry")
    )
