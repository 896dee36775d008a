"""Jobs of the log import, each a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that store
tables write to a new folder under the session's work folder unless a
``store_dir`` is given.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from time import perf_counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelog.functions import patterns as P
from lurelog.functions import text as T
from lurelog.operators import endings, logs
from lurelog.operators.integrity import check_integrity as integrity_counts
from lurelog.operators.tables import (
    LATEST_COLUMNS,
    REJECT_COLUMNS,
    SESSION_KEY_COLUMNS,
    TABLE_COLUMNS,
    Imported,
    Stored,
    accepted_connections,
    ddl,
)
from lurelog.operators.tables import latest_sessions as latest_by_endpoint
from lurelog.plans.importer import classified_records, event_summary, import_logs, import_records
from lurelog.sources import tables as S
from lurelog.sources.export import export_tables
from lurelog.sources.store import TableStore
from lurelog.sources.work import LOG_CODEC, new_path

_IMPORTS: dict = {}


def imported(spark: SparkSession, data_dir: str, clean: bool = False) -> Imported:
    """The full import of a folder's ``log_lines`` (no checkpoint). Its
    intermediate tables are written once per session and folder and then
    shared by every job that reads the import, until ``log_lines`` changes."""
    key = (id(spark), data_dir.rstrip("/"), clean)
    version = S.version(spark, data_dir, "log_lines")
    if key not in _IMPORTS or _IMPORTS[key][0] != version:
        _IMPORTS[key] = (version, import_logs(S.log_lines(spark, data_dir), clean=clean))
    return _IMPORTS[key][1]


def forget_imports() -> None:
    """Drops the shared imports, so that the next job reads its input again."""
    _IMPORTS.clear()


def table_frames(imp: Imported) -> dict[str, DataFrame]:
    return {name: imp.table(name) for name in P.TABLE_NAMES}


# ---------------------------------------------------------------- store runs


def stored_latest(store: TableStore) -> DataFrame:
    """Each endpoint's latest stored session, as the last commit left it. Where
    that commit didn't keep this table, it is made from all stored sessions."""
    last = store.latest()
    if last and "latest_sessions" in last["row_counts"]:
        return store.read_last("latest_sessions", ddl(LATEST_COLUMNS))
    return latest_by_endpoint(store.read("session_keys", ddl(SESSION_KEY_COLUMNS)))


def stored_state(store: TableStore, last: dict) -> Stored:
    return Stored(
        attackers=store.read("attacker", ddl(TABLE_COLUMNS["attacker"])),
        session_keys=stored_latest(store),
        max_ids=last["max_ids"],
    )


def run_import(
    store: TableStore,
    log_lines: DataFrame | None,
    until=None,
    clean: bool = False,
    carry_sessions: bool = True,
    full_import: Callable[[], Imported] | None = None,
    records: DataFrame | None = None,
) -> dict | None:
    """One import run into ``store``: reads the stored checkpoint, imports the
    newer records and commits the five tables, the rejects and the
    checkpoint as one batch. Returns the manifest, or None when no event is
    new (then nothing is written). ``full_import`` gives an import of
    all records; it is called only when the store is still empty. ``records``
    are ``classified_records`` to import instead of ``log_lines``."""
    last = store.latest()
    since = last["checkpoint"] if last else None
    stored = stored_state(store, last) if last else None
    if stored is not None and not carry_sessions:
        stored.session_keys = stored.session_keys.limit(0)
    if last is None and until is None and full_import is not None:
        imp = full_import()
    elif records is not None:
        imp = import_records(records, since=since, until=until, clean=clean, stored=stored)
    else:
        imp = import_logs(log_lines, since=since, until=until, clean=clean, stored=stored)
    summary = event_summary(imp.events).collect()[0]
    if summary["events"] == 0:
        return None
    tables = table_frames(imp)
    rejects = imp.rejects.select(*[c for c, _ in REJECT_COLUMNS])
    if last:  # a run with an upper bound may have read records beyond its checkpoint
        known = store.read("rejects", ddl(REJECT_COLUMNS)).filter(F.col("ts") > F.lit(since).cast("timestamp_ntz"))
        rejects = rejects.join(known.select(*logs.POSITION), logs.POSITION, "left_anti")
    tables["rejects"] = rejects.select(*[c for c, _ in REJECT_COLUMNS])
    tables["session_keys"] = imp.session_keys
    tables["latest_sessions"] = latest_by_endpoint(imp.session_keys, stored_latest(store)).select(*[c for c, _ in LATEST_COLUMNS])
    return store.commit(tables, summary["checkpoint"], summary["events"])


def stored_tables(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read(name, ddl(TABLE_COLUMNS[name])) for name in P.TABLE_NAMES}


def table_summary(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count``, ``max_id``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.max("id").alias("max_id")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"), F.col("max_id").cast("bigint")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _store(spark: SparkSession, store_dir: str | None) -> TableStore:
    return TableStore(spark, store_dir or new_path(spark, "store"))


# ---------------------------------------------------------------- jobs


def scan_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of every port log in file order."""
    return logs.scan_lines(S.log_lines(spark, data_dir))


def assemble_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-line log records: each header with its continuation lines."""
    return logs.records_of(S.log_lines(spark, data_dir))


def log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection, login, password and shell events in total event order."""
    return imported(spark, data_dir).events.select(*logs.EVENT_COLUMNS)


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the import cannot use, with the reason."""
    return imported(spark, data_dir).rejects.select(*[c for c, _ in REJECT_COLUMNS])


def build_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per client address, with the location of its first connection."""
    return imported(spark, data_dir).attacker


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One session per accepted connection event, tied to its attacker."""
    return imported(spark, data_dir).session


def login_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login events tied to their sessions."""
    return imported(spark, data_dir).loginattempt


def password_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Password events tied to their sessions."""
    return imported(spark, data_dir).passwordattempt


def shell_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shell commands tied to their sessions."""
    return imported(spark, data_dir).shellcommand


def attach_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every login, password and shell event with its session, null for orphans."""
    return imported(spark, data_dir).attached.select(
        "sensor", "file_name", "line_no", "piece", "type", "endpoint", F.col("session_id").cast("bigint")
    )


def attacker_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which usernames each attacker tried, on which port, from which country."""
    imp = imported(spark, data_dir)
    sessions = imp.session.select(F.col("id").alias("session_id"), "attacker_id", "honeypot_port")
    attackers = imp.attacker.select(F.col("id").alias("attacker_id"), "ip_address", "country")
    return (
        imp.loginattempt.join(sessions, "session_id")
        .join(attackers, "attacker_id")
        .select(F.col("id").alias("login_id"), "ip_address", "country", "honeypot_port", "username", "timestamp")
    )


def import_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and checkpoint of one full import, in one aggregation over the
    events, the rejects and the five tables."""
    imp = imported(spark, data_dir)
    kinds = [imp.events.select(F.lit("events").alias("kind"), "ts")]
    kinds.append(imp.rejects.select(F.col("reason").alias("kind"), F.lit(None).cast("timestamp_ntz").alias("ts")))
    names = dict(zip(P.TABLE_NAMES, ["attackers", "sessions", "logins", "passwords", "commands"]))
    for table, name in names.items():
        kinds.append(imp.table(table).select(F.lit(name).alias("kind"), F.lit(None).cast("timestamp_ntz").alias("ts")))
    union = kinds[0]
    for k in kinds[1:]:
        union = union.unionByName(k)
    outputs = [("events", "events"), ("orphan", "orphans"), ("endpoint", "endpoint_rejects"), ("pattern", "pattern_rejects")]
    outputs += [(n, n) for n in names.values()]
    counts = {name: F.count(F.when(F.col("kind") == kind, 1)).cast("bigint").alias(name) for kind, name in outputs}
    return union.agg(
        counts["events"],
        F.max(F.when(F.col("kind") == "events", F.col("ts"))).alias("checkpoint"),
        *[counts[name] for _, name in outputs[1:]],
    )


def run_etl(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, export_dir: str | None = None, clean: bool = False
) -> DataFrame:
    """Imports all port logs into the store, with checkpoint and rejects, and
    exports the five tables as CSV after a non-empty import."""
    store = _store(spark, store_dir)
    manifest = run_import(store, S.log_lines(spark, data_dir), clean=clean, full_import=lambda: imported(spark, data_dir, clean))
    tables = stored_tables(store)
    if manifest is not None:
        export_tables(spark, tables, export_dir or f"{store.root}/exports")
    return table_summary(spark, tables)


def import_clean(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """As ``run_etl``, with the parsing accidents of the log format fixed."""
    return run_etl(spark, data_dir, store_dir=store_dir, clean=True)


INCREMENTAL_SPLIT = "2026-03-15 00:00:00"


def import_incremental(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, split: str = INCREMENTAL_SPLIT
) -> DataFrame:
    """Two runs into one store, the first stopping at ``split``, the second
    resuming from the stored checkpoint; returns the stored tables' counts.
    The lines are joined to records once, for both runs."""
    store = _store(spark, store_dir)
    records = classified_records(logs.records_of(S.log_lines(spark, data_dir)))
    run_import(store, None, until=split, records=records)
    run_import(store, None, records=records)
    return table_summary(spark, stored_tables(store))


def latest_sessions(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Each endpoint's latest session after importing the logs date by date.

    Every commit keeps this table, and each run attaches its details by it,
    without reading the stored sessions. Records are assembled once and dealt
    out by date; a run reads those from the checkpoint's date on."""
    store, path = _store(spark, store_dir), new_path(spark, "records")
    records = logs.classify_records(logs.records_of(S.log_lines(spark, data_dir))).drop("payload")
    records = records.withColumn("day", F.col("ts").cast("date").cast("string"))
    records.write.partitionBy("day").option("compression", LOG_CODEC).parquet(path)
    dealt = spark.read.schema(records.schema).parquet(path)
    for day in [r["day"] for r in dealt.select("day").distinct().orderBy("day").collect()]:
        since = ((store.latest() or {}).get("checkpoint") or "")[:10]
        run_import(store, None, until=f"{day} 23:59:59.999999", records=dealt.filter(F.col("day").between(since, day)).drop("day"))
    latest = latest_by_endpoint(stored_latest(store), keys=("sensor", "endpoint"))
    return latest.select("sensor", "endpoint", F.col("id").alias("session_id"), F.col("ts").alias("timestamp"), "sessions")


def append_tables(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Commits one import's rows to the store as one batch; returns per table
    the committed batch and its rows."""
    store = _store(spark, store_dir)
    manifest = run_import(store, S.log_lines(spark, data_dir), full_import=lambda: imported(spark, data_dir))
    if manifest is None:
        return spark.createDataFrame([], "batch INT, table_name STRING, row_count BIGINT")
    counts = json.loads(manifest["row_counts"])
    return spark.createDataFrame(
        [(manifest["batch"], name, int(n)) for name, n in counts.items()], "batch INT, table_name STRING, row_count BIGINT"
    )


def export_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exports the five tables of a full import as one CSV each."""
    return export_tables(spark, table_frames(imported(spark, data_dir)), out_dir or new_path(spark, "exports"))


def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per integrity rule over the five tables of a full import."""
    return integrity_counts(table_frames(imported(spark, data_dir)))


def new_attackers(spark: SparkSession, data_dir: str, split: str = INCREMENTAL_SPLIT) -> DataFrame:
    """Attackers a run after ``split`` must add: addresses not stored by the
    import up to ``split``, ids continuing from the stored maximum."""
    records = classified_records(logs.records_of(S.log_lines(spark, data_dir)))
    first = import_records(records, until=split)
    max_id = first.attacker.agg(F.max("id")).collect()[0][0] or 0
    stored = Stored(attackers=first.attacker, session_keys=first.session_keys, max_ids={"attacker": max_id})
    return import_records(records, since=split, stored=stored).attacker


def geo_lookup_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections whose geolocation failed, with token values hidden."""
    records = logs.classify_records(logs.records_of(S.log_lines(spark, data_dir)))
    failed = records.filter((F.col("tag") == "CONNECTION") & F.col("text").rlike(P.GEO_FAILURE_PATTERN))
    return failed.select(
        "sensor",
        "file_name",
        "line_no",
        "piece",
        "ts",
        F.regexp_extract("text", P.GEO_FAILURE_PATTERN, 1).try_cast("int").alias("honeypot_port"),
        F.regexp_extract("text", P.GEO_FAILURE_PATTERN, 2).alias("endpoint"),
        T.redact_tokens(F.regexp_extract("text", P.GEO_FAILURE_PATTERN, 3)).alias("error"),
    )


def import_throughput(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Lines, records and events per second of one full import into an empty
    store, from the first read to the commit."""
    lines, store = S.log_lines(spark, data_dir), _store(spark, store_dir)
    started = perf_counter()
    imp = import_logs(lines)
    run_import(store, lines, full_import=lambda: imp)
    seconds = perf_counter() - started
    counts = {"lines": logs.count_lines(lines), "records": imp.records.count(), "events": imp.events.count()}
    row = [*counts.values(), seconds, *(n / seconds for n in counts.values())]
    return spark.createDataFrame(
        [row], "lines BIGINT, records BIGINT, events BIGINT, seconds DOUBLE, lines_per_s DOUBLE, records_per_s DOUBLE, events_per_s DOUBLE"
    )


def session_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How and when each imported session ended, by the end records of its log."""
    imp = imported(spark, data_dir)
    return endings.session_ends(imp.records, imp.session_keys)


def accepted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_connections(imported(spark, data_dir).events)
