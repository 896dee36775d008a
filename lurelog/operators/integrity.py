"""Integrity rules of the five tables, counted per rule.

Rules: ``pk_<table>`` (id null or shared with another row), ``ip_unique``
(attacker.ip_address null or shared), ``fk_session_attacker`` and
``fk_<detail>_session`` (reference null or absent), ``time_<table>``
(timestamp null). Every rule gives one row, zero included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REFERENCES = {
    "session": ("attacker_id", "attacker"),
    "loginattempt": ("session_id", "session"),
    "passwordattempt": ("session_id", "session"),
    "shellcommand": ("session_id", "session"),
}


def _shared_or_null(df: DataFrame, col: str, rule: str) -> DataFrame:
    per_value = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.coalesce(F.sum(F.when(F.col(col).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("violations")
    ).select(F.lit(rule).alias("rule"), F.col("violations").cast("bigint"))


def _dangling(child: DataFrame, fk: str, parent: DataFrame, rule: str) -> DataFrame:
    keys = parent.select(F.col("id").alias(fk)).distinct()
    absent = child.select(fk).filter(F.col(fk).isNotNull()).join(keys, fk, "left_anti")
    nulls = child.select(fk).filter(F.col(fk).isNull())
    return (
        absent.unionByName(nulls)
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit(rule).alias("rule"), F.col("violations").cast("bigint"))
    )


def _null_count(df: DataFrame, col: str, rule: str) -> DataFrame:
    return df.agg(F.count(F.when(F.col(col).isNull(), 1)).alias("violations")).select(
        F.lit(rule).alias("rule"), F.col("violations").cast("bigint")
    )


def check_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Fourteen rows ``(rule, violations)`` over the five tables."""
    parts = [_shared_or_null(tables[t], "id", f"pk_{t}") for t in ["attacker", "session", "loginattempt", "passwordattempt", "shellcommand"]]
    parts.append(_shared_or_null(tables["attacker"], "ip_address", "ip_unique"))
    parts.append(_dangling(tables["session"], "attacker_id", tables["attacker"], "fk_session_attacker"))
    for t in ["loginattempt", "passwordattempt", "shellcommand"]:
        parts.append(_dangling(tables[t], "session_id", tables["session"], f"fk_{t}_session"))
    for t in ["session", "loginattempt", "passwordattempt", "shellcommand"]:
        parts.append(_null_count(tables[t], "timestamp", f"time_{t}"))
    return reduce(DataFrame.unionByName, parts)


def _keys(tables: dict[str, DataFrame]) -> DataFrame:
    """The values that must be unique: each table's ids and the addresses."""
    keys = [tables[name].select(F.lit(name).alias("owner"), F.col("id").cast("string").alias("key")) for name in ["attacker", *REFERENCES]]
    keys.append(tables["attacker"].select(F.lit("ip_address"), "ip_address"))
    return reduce(DataFrame.union, keys).select("owner", "key", F.lit(1).alias("owners"), F.lit(0).alias("uses"))


def added_violations(stored: dict[str, DataFrame], offered: dict[str, DataFrame]) -> DataFrame:
    """One row with the ``violations`` that ``check_integrity`` would count, over
    all its rules, if the ``offered`` rows joined the ``stored`` ones, which
    break no rule themselves.

    Only stored keys that the offered rows share or refer to are compared, so a
    small batch costs one scan of the stored ids and no shuffle of them.
    """
    uses = [offered[name].select(F.lit(owner).alias("owner"), F.col(column).cast("string").alias("key")) for name, (column, owner) in REFERENCES.items()]
    # A missing time counts like a reference to nothing.
    uses += [offered[name].filter("timestamp is null").select(F.lit("time"), F.lit(None).cast("string")) for name in REFERENCES]
    new = _keys(offered).union(reduce(DataFrame.union, uses).select("owner", "key", F.lit(0), F.lit(1)))
    known = _keys(stored).join(new.select("owner", "key").distinct(), ["owner", "key"], "left_semi")
    groups = new.unionByName(known).groupBy("owner", "key").agg(F.sum("owners").alias("owners"), F.sum("uses").alias("uses"))
    shared = F.when(F.col("key").isNull() | (F.col("owners") > 1), F.col("owners")).otherwise(0)
    dangling = F.when(F.col("key").isNull() | (F.col("owners") == 0), F.col("uses")).otherwise(0)
    return groups.agg(F.coalesce(F.sum(shared + dangling), F.lit(0)).cast("bigint").alias("violations"))
