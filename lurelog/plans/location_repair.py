"""Locations for attackers whose lookup failed when they first connected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelog.operators import geo, logs
from lurelog.operators.tables import SESSION_KEY_COLUMNS, TABLE_COLUMNS, ddl
from lurelog.plans.import_jobs import imported, run_import
from lurelog.sources import tables as S
from lurelog.sources.store import TableStore
from lurelog.sources.work import new_path, stage


def repair_store(store: TableStore, connections: DataFrame, answers: DataFrame) -> DataFrame:
    """Repairs the stored attackers and commits them in place of the old ones.

    ``connections`` are connection events with their place in the logs and
    location fields, ``answers`` rows of ``geo``. Returns every attacker with the
    ``source`` of its location. Repairing again changes no location.
    """
    sessions = store.read("session", ddl(TABLE_COLUMNS["session"])).select(F.col("id").alias("session_id"), "attacker_id")
    places = store.read("session_keys", ddl(SESSION_KEY_COLUMNS)).select(F.col("id").alias("session_id"), *logs.POSITION)
    seen = connections.select(*logs.POSITION, *geo.LOCATION).join(places, logs.POSITION).join(sessions, "session_id")
    lookups = geo.latest_geo(geo.merge_geo_cache(None, answers))
    attackers = store.read("attacker", ddl(TABLE_COLUMNS["attacker"]))
    repaired = stage(geo.repair_locations(attackers, seen, lookups), "repaired")
    last = store.latest()
    if last:
        table = repaired.withColumnRenamed("attacker_id", "id").select(*[c for c, _ in TABLE_COLUMNS["attacker"]])
        store.commit({"attacker": table}, last["checkpoint"], 0, whole=["attacker"])
    return repaired


def repair_locations(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Imports the logs with their parsing accidents fixed, then fills in missing
    locations from later connections or the lookup cache."""
    store = TableStore(spark, store_dir or new_path(spark, "store"))
    run_import(store, S.log_lines(spark, data_dir), clean=True, full_import=lambda: imported(spark, data_dir, clean=True))
    connections = imported(spark, data_dir, clean=True).events.filter("type = 'CONNECTION'")
    return repair_store(store, connections, S.geo(spark, data_dir))
