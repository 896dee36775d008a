"""Importing log files that grow, one delivery of new lines at a time.

Log files only grow at their end. Each run takes the lines that a collector
has brought since the run before and commits, together with the five tables,
what the next run needs to go on:

* ``positions`` - how many lines of each file have been taken;
* ``open_lines`` - the lines of each file's last record, which later lines may
  still continue. It is imported once the file's next header is there, or by a
  closing run.

So no line is read from the logs twice, and a run that fails before its commit
can be repeated. Stored rows never change: a file that arrives late adds rows
with new ids, and its details find the sessions that came before them in time,
whichever run stored these.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurelog.functions import patterns as P
from lurelog.operators import logs
from lurelog.operators.ordered import DEFAULT_BUCKET_ROWS, global_rank
from lurelog.operators.tables import REJECT_COLUMNS, SESSION_KEY_COLUMNS, TABLE_COLUMNS, Stored, build_tables, ddl
from lurelog.sources import tables as S
from lurelog.sources.store import TableStore
from lurelog.sources.work import new_path, stage

FILE = ["sensor", "file_name"]
POSITIONS = "sensor STRING, file_name STRING, line_count BIGINT"
OPEN_LINES = "sensor STRING, file_name STRING, line_no BIGINT, piece INT, text STRING"
RUNS = (
    "run_no INT, run_date DATE, lines BIGINT, events BIGINT, attackers BIGINT, sessions BIGINT, "
    "logins BIGINT, passwords BIGINT, commands BIGINT, orphans BIGINT"
)


def _place_sessions(events: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbers new events and the stored sessions of their endpoints in one
    event order; returns both with ``ord``."""
    met = events.select("sensor", "endpoint").distinct()
    known = stored.join(met, ["sensor", "endpoint"], "left_semi")
    both = global_rank(events.unionByName(known, allowMissingColumns=True), logs.EVENT_ORDER, "ord")
    keys = [c for c, _ in SESSION_KEY_COLUMNS]
    return both.filter("id is null").drop("id", "file_port"), both.filter("id is not null").select(*keys, "ord")


def import_delivery(store: TableStore, lines: DataFrame, closing: bool = False, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> dict:
    """Imports the lines that the store hasn't taken yet and commits them.

    ``lines`` are rows of ``log_lines``; those at or before a file's stored
    position are skipped. ``closing`` also imports every file's last record.
    Returns the run's counts, named as in ``RUNS``.
    """
    last = store.latest()
    taken, waiting = store.read_last("positions", POSITIONS), store.read_last("open_lines", OPEN_LINES)
    fresh = logs.scan_lines(lines).join(taken, FILE, "left").filter(F.col("line_no") > F.coalesce("line_count", F.lit(0)))
    new = stage(fresh.drop("line_count"), "new-lines")
    n_lines = new.filter("piece = 0").count()
    counts = dict.fromkeys([c.split()[0] for c in RUNS.split(", ")][2:], 0) | {"lines": n_lines}
    if not n_lines and not closing:
        return counts
    scanned = new.unionByName(waiting)
    records = stage(logs.classify_records(logs.assemble_records(scanned, bucket_rows=bucket_rows)), "records")
    header = F.struct("line_no", "piece")
    newest = records.groupBy(*FILE).agg(F.max(header).alias("newest"))
    if closing:
        newest = newest.limit(0)
    closed = records.join(newest, FILE, "left").filter(F.col("newest").isNull() | (header < F.col("newest"))).drop("newest")
    still_open = scanned.join(newest, FILE).filter(header >= F.col("newest")).drop("newest")
    positions = taken.unionByName(new.groupBy(*FILE).agg(F.max("line_no").alias("line_count"))).groupBy(*FILE).agg(F.max("line_count").alias("line_count"))
    events = logs.slim_events(closed.filter("is_event").withColumnRenamed("tag", "type").drop("is_event"))
    events, sessions = _place_sessions(events, store.read("session_keys", ddl(SESSION_KEY_COLUMNS)))
    stored = Stored(store.read("attacker", ddl(TABLE_COLUMNS["attacker"])), sessions, last["max_ids"] if last else {})
    imp = build_tables(events, closed, stored, bucket_rows=bucket_rows)
    seen = events.agg(F.count(F.lit(1)).alias("events"), F.max("ts").alias("latest")).first()
    orphans = imp.attached.filter("session_id is null").count()
    checkpoint = max(filter(None, (last and last["checkpoint"], seen["latest"] and str(seen["latest"]))), default=None)
    tables = {name: imp.table(name) for name in P.TABLE_NAMES}
    tables |= {"rejects": imp.rejects.select(*[c for c, _ in REJECT_COLUMNS]), "session_keys": imp.session_keys}
    manifest = store.commit(tables | {"positions": positions, "open_lines": still_open}, checkpoint, seen["events"])
    added = json.loads(manifest["row_counts"])
    names = dict(zip(["attackers", "sessions", "logins", "passwords", "commands"], P.TABLE_NAMES))
    return counts | {"events": seen["events"], "orphans": orphans} | {name: added[table] for name, table in names.items()}


def deliveries(lines: DataFrame, growth: DataFrame) -> Iterator[tuple[date | None, DataFrame]]:
    """The lines by the date on which they were collected, then the rest with
    no date. ``growth`` has each file's ``line_count`` at times ``collected_at``.

    The lines are dealt out once into a folder per date, so that no run looks
    at the lines of another. The dates of the calendar come to the driver.
    """
    spark = lines.sparkSession
    daily = growth.groupBy(*FILE, F.col("collected_at").cast("date").alias("day")).agg(F.max("line_count").alias("reach"))
    days = [r["day"] for r in daily.select("day").distinct().orderBy("day").collect()]
    so_far = Window.partitionBy(*FILE).orderBy("day")
    steps = daily.withColumn("reach", F.max("reach").over(so_far)).groupBy(*FILE).agg(F.array_sort(F.collect_list(F.struct("day", "reach"))).alias("steps"))
    first = F.get(F.filter("steps", lambda s: s["reach"] >= F.col("line_no")), F.lit(0))["day"]
    path = new_path(spark, "deliveries")
    lines.join(steps, FILE, "left").withColumn("day", F.coalesce(first.cast("string"), F.lit("later"))).drop("steps").write.partitionBy("day").parquet(path)
    dealt = spark.read.schema(f"{S.ddl('log_lines')}, day STRING").parquet(path)
    for day in [*days, None]:
        yield day, dealt.filter(F.col("day") == (str(day) if day else "later")).drop("day")


def import_new_lines(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Imports the logs as they were collected, one run per date and a closing
    one; returns what each run added."""
    store = TableStore(spark, store_dir or new_path(spark, "store"))
    runs = []
    for number, (day, lines) in enumerate(deliveries(S.log_lines(spark, data_dir), S.log_growth(spark, data_dir)), 1):
        runs.append({"run_no": number, "run_date": day} | import_delivery(store, lines, closing=day is None))
    return spark.createDataFrame(runs, RUNS)
