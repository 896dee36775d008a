"""Cheap estimates for fleet-scale data.

* ``distinct_estimate`` - a HyperLogLog++ estimate per group. Where small
  numbers must be right, groups with a small estimate can be counted exactly.
* ``heavy_hitters`` - values holding at least a share of all rows. Counts are
  pre-aggregated on the map side, so only one row per value and partition is
  shuffled; the counts are then exact, which meets any error bound.
* ``duration_quantiles`` - Greenwald-Khanna quantiles (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELATIVE_SD = 0.01
EXACT_BELOW = 1000


def distinct_estimate(
    df: DataFrame, keys: list[str], value: str, out_col: str, rsd: float = RELATIVE_SD, exact_below: int | None = None
) -> DataFrame:
    """Per ``keys``, an estimate of the number of distinct ``value``s as a
    double: HyperLogLog++ with relative standard deviation ``rsd``, replaced
    by the exact count for groups whose estimate is under ``exact_below``, if given."""
    est = df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    if exact_below is None:
        return est.select(*keys, F.col("_est").cast("double").alias(out_col))
    small = est.filter(F.col("_est") < exact_below).select(*keys)
    exact = (
        df.join(small, keys, "left_semi")
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*keys)
        .agg(F.count(F.col(value)).alias("_exact"))
    )
    return est.join(exact, keys, "left").select(
        *keys, F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias(out_col)
    )


def heavy_hitters(df: DataFrame, value: str, share: float, out_col: str) -> DataFrame:
    """Values with at least ``share`` of all rows, with their counts."""
    total = df.count()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") >= F.lit(total * share)).select(value, F.col("_n").cast("double").alias(out_col))


def duration_quantiles(df: DataFrame, keys: list[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of ``value`` per ``keys``; the rank error is at most
    1/accuracy of the group's rows."""
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return df.groupBy(*keys).agg(q.alias("_q")).select(
        *keys, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )
