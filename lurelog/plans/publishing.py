"""Adding rows to a store only if they fit it, and merging whole stores.

Rows are written first, then checked as they were written, and only then made
visible by the batch's manifest. Readers never see a faulty batch, and what was
checked is what is published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelog.functions import patterns as P
from lurelog.operators.integrity import added_violations
from lurelog.operators.ordered import global_rank
from lurelog.operators.tables import REJECT_COLUMNS, SESSION_KEY_COLUMNS, TABLE_COLUMNS, build_attackers, ddl
from lurelog.plans.import_jobs import stored_tables
from lurelog.sources.store import TableStore
from lurelog.sources.work import stage


def publish(store: TableStore, tables: dict[str, DataFrame], checkpoint=None, events: int = 0) -> int:
    """Commits ``tables``, rows of the five tables and of any others, if these
    and the stored rows together break no integrity rule. Returns the number of
    violations; unless it is zero, the store stays as it was."""
    found = 0

    def fits(offered: dict[str, DataFrame]) -> bool:
        nonlocal found
        found = added_violations(stored_tables(store), offered).first()["violations"]
        return not found

    store.commit(tables, checkpoint, events, fits)
    return found


def _together(stores: dict[str, TableStore], name: str, columns: list[tuple[str, str]]) -> DataFrame:
    """The rows of one table in all stores, with their ``sensor``."""
    return reduce(DataFrame.unionByName, [store.read(name, ddl(columns)).withColumn("sensor", F.lit(sensor)) for sensor, store in stores.items()])


def merge_stores(stores: dict[str, TableStore], target: TableStore) -> DataFrame:
    """Merges stores that each hold the import of one sensor, given by its name,
    into the empty store ``target``, as if all logs had been imported together.

    Attackers with one address become one, with the location of its first
    session. Sessions and details are numbered anew by time, sensor and old id,
    whatever the order of ``stores``. The checkpoint is the latest of theirs, so
    all of them should have been imported up to the same time.

    Returns the translation of ids: ``sensor``, ``table_name``, ``old_id``,
    ``new_id``. Raises ValueError, and leaves ``target`` empty, if a reference
    doesn't resolve or ``target`` isn't empty.
    """
    if target.latest():
        raise ValueError(f"{target.root} already holds tables")
    order = ["timestamp", "sensor", "id"]
    ranked = {name: global_rank(_together(stores, name, TABLE_COLUMNS[name]), order, "new_id") for name in P.TABLE_NAMES if name != "attacker"}
    attackers = _together(stores, "attacker", TABLE_COLUMNS["attacker"])
    first = ranked["session"].groupBy("sensor", F.col("attacker_id").alias("id")).agg(F.min("new_id").alias("ord"))
    merged = stage(build_attackers(attackers.join(first, ["sensor", "id"]).withColumnRenamed("ip_address", "ip")), "attacker")
    ids = {name: df.select("sensor", F.col("id").alias("old_id"), "new_id") for name, df in ranked.items()}
    known = merged.select("ip_address", F.col("id").alias("new_id"))
    ids["attacker"] = stage(attackers.join(known, "ip_address").select("sensor", F.col("id").alias("old_id"), "new_id"), "attacker-ids")

    def renumbered(df: DataFrame, column: str, owner: str) -> DataFrame:
        """``df`` with the new ids of ``owner`` in ``column``; null where there is none."""
        new = ids[owner].select("sensor", F.col("old_id").alias(column), F.col("new_id").alias("_new"))
        return df.join(new, ["sensor", column], "left").withColumn(column, F.col("_new")).drop("_new")

    tables = {"attacker": merged}
    for name, df in ranked.items():
        column, owner = ("attacker_id", "attacker") if name == "session" else ("session_id", "session")
        tables[name] = renumbered(df, column, owner).withColumn("id", F.col("new_id")).select(*[c for c, _ in TABLE_COLUMNS[name]])
    keys = _together(stores, "session_keys", SESSION_KEY_COLUMNS)
    tables["session_keys"] = renumbered(keys, "id", "session").select(*[c for c, _ in SESSION_KEY_COLUMNS])
    tables["rejects"] = _together(stores, "rejects", REJECT_COLUMNS).select(*[c for c, _ in REJECT_COLUMNS])
    batches = [batch for store in stores.values() for batch in store.manifests()]
    checkpoint = max((b["checkpoint"] for b in batches if b["checkpoint"]), default=None)
    if violations := publish(target, tables, checkpoint, sum(b["events"] for b in batches)):
        raise ValueError(f"the stores break {violations} integrity rules when merged")
    return reduce(DataFrame.unionByName, [df.select("sensor", F.lit(name).alias("table_name"), "old_id", "new_id") for name, df in ids.items()])
