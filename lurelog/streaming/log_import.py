"""Importing port-log lines that arrive as a stream.

Lines may arrive in any order, in any number of micro-batches and more than
once, and the tables always equal a full import of the lines received so far.
Ids follow event time. So a micro-batch can only change rows from the time of
the earliest record that it adds or alters; it imports the records from that
time on again and commits them in place of the old ones. When logs arrive as
they are written, that is little more than the batch itself. A line that comes
days late costs an import of these days.

Besides the five tables each commit keeps

* ``lines`` - the physical lines, each with the time of its record. Lines
  before the first header that has arrived of their file have none, and wait;
* ``reach`` - the last line received of each file.

A repeated micro-batch brings no new lines and changes nothing, so a restart
imports no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelog.functions import patterns as P
from lurelog.functions import text as T
from lurelog.operators import logs
from lurelog.operators.ordered import DEFAULT_BUCKET_ROWS, fill_forward
from lurelog.operators.tables import REJECT_COLUMNS, SESSION_KEY_COLUMNS, TABLE_COLUMNS, Stored, build_tables, ddl
from lurelog.sources.store import TableStore
from lurelog.sources.work import LOG_CODEC, stage

FILE = ["sensor", "file_name"]
LINES = "sensor STRING, file_name STRING, line_no BIGINT, piece INT, text STRING"
TIED = "sensor STRING, file_name STRING, line_no BIGINT, piece INT, at TIMESTAMP_NTZ"
REACH = "sensor STRING, file_name STRING, last_line BIGINT, last_piece INT, last_at TIMESTAMP_NTZ"
#: Replaces nothing but waiting lines.
NEVER = "9999-12-31 23:59:59"


def _new_lines(store: TableStore, lines: DataFrame, bucket_rows: int) -> DataFrame:
    """The lines that the store doesn't hold, each with ``alters``: the time of
    the stored record that it extends or cuts, if any."""
    came = stage(logs.scan_lines(lines).join(store.read_last("reach", REACH), FILE, "left"), "arrived", LOG_CODEC)
    behind = F.col("line_no") <= F.col("last_line")
    # Past the end of what is stored, only a file's first line can continue a stored record.
    ahead = came.filter(F.col("last_line").isNull() | ~behind)
    first = ahead.groupBy(*FILE).agg(F.min("line_no").alias("first"))
    continues = (F.col("line_no") == F.col("first")) & (F.col("piece") == 0) & T.header_time("text").isNull()
    names = [c.split()[0] for c in LINES.split(", ")]
    # One row per file: the number of files bounds the broadcast.
    ahead = ahead.join(F.broadcast(first), FILE).select(*names, F.when(continues, F.col("last_at")).alias("alters"))
    late = came.filter(behind)
    if late.isEmpty():
        return ahead
    stored = store.read_span("lines", TIED).join(late.select(*FILE).distinct(), FILE, "left_semi")
    late = late.select(*names).join(stored.select(*FILE, "line_no"), [*FILE, "line_no"], "left_anti")
    both = stored.withColumn("text", F.lit(None).cast("string")).unionByName(late.withColumn("at", F.lit(None).cast("timestamp_ntz")))
    bucket = F.floor(F.col("line_no") / F.lit(bucket_rows))
    placed = fill_forward(both, FILE, ["line_no", "piece"], bucket, F.col("at"), "alters").filter("text is not null")
    return stage(ahead.unionByName(placed.select(*names, "alters")), "new-lines", LOG_CODEC)


def import_arrivals(store: TableStore, lines: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> dict | None:
    """Imports newly arrived rows of ``log_lines``; afterwards the store's tables
    equal a full import of all lines it was ever given. Returns the manifest,
    or None when no line is new."""
    new = _new_lines(store, lines, bucket_rows)
    seen = new.agg(F.count(F.lit(1)).alias("lines"), F.least(F.min("alters"), F.min(T.header_time("text"))).alias("since")).first()
    if not seen["lines"]:
        return None
    since = str(seen["since"] or NEVER)
    again = store.read_span("lines", LINES, start=since).unionByName(new.drop("alters"))
    tied = stage(logs.tie_lines(again, bucket_rows=bucket_rows), "tied-lines", LOG_CODEC)
    records = stage(logs.classify_records(logs.join_lines(tied)), "records", LOG_CODEC)
    events = logs.number_events(records)
    met = events.select("sensor", "endpoint").distinct()
    stored = Stored(
        attackers=store.read_span("attacker", ddl(TABLE_COLUMNS["attacker"]), end=since),
        session_keys=store.read_span("session_keys", ddl(SESSION_KEY_COLUMNS), end=since).join(met, ["sensor", "endpoint"], "left_semi"),
        max_ids=store.ids_before(since),
    )
    imp = build_tables(events, records, stored, bucket_rows=bucket_rows)

    tables = {name: imp.table(name).withColumn("at", F.col("timestamp")) for name in P.TABLE_NAMES if name != "attacker"}
    first_seen = imp.session.groupBy(F.col("attacker_id").alias("id")).agg(F.min("timestamp").alias("at"))
    tables["attacker"] = imp.attacker.join(first_seen, "id")
    tables["session_keys"] = imp.session_keys.withColumn("at", F.col("ts"))
    tables["rejects"] = imp.rejects.select(*[c for c, _ in REJECT_COLUMNS], F.col("ts").alias("at"))
    tables["lines"] = tied.select(*FILE, "line_no", "piece", "text", F.col("_header.h_ts").alias("at"))
    ends = tables["lines"].select(*FILE, F.struct(F.col("line_no").alias("last_line"), F.col("piece").alias("last_piece"), F.lit(1).alias("now"), F.col("at").alias("last_at")).alias("end"))
    before = store.read_last("reach", REACH).select(*FILE, F.struct("last_line", "last_piece", F.lit(0).alias("now"), "last_at").alias("end"))
    reach = before.unionByName(ends).groupBy(*FILE).agg(F.max("end").alias("end"))
    tables["reach"] = reach.select(*FILE, "end.last_line", "end.last_piece", "end.last_at")
    found = events.agg(F.count(F.lit(1)).alias("events"), F.max("ts").alias("latest")).first()
    return store.commit(tables, found["latest"], found["events"], since=since)


def run_log_import(spark: SparkSession, lines: DataFrame, root: str, available_now: bool = True) -> TableStore:
    """Runs the streaming import of ``lines`` (a stream of ``log_lines`` rows)
    into the store ``<root>/store`` and returns it."""

    def write(batch: DataFrame, _: int) -> None:
        import_arrivals(TableStore(batch.sparkSession, f"{root}/store"), batch)

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    writer.start().awaitTermination()
    return TableStore(spark, f"{root}/store")
