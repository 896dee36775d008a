"""The log import: port-log lines in, five tables, rejects and a checkpoint out.

``import_logs`` is the plan of one run; ``lurelog.sources.store`` commits its
output. Options:

* ``since`` / ``until`` - import only records with ``since < ts <= until``;
  ``since`` is the stored checkpoint of earlier runs.
* ``clean`` - fix the format's parsing accidents: headers and tags only at the
  start of a line, trimmed location fields, whole payloads, failed lookups
  kept with null location, and sessions keyed by the port log as well.
* ``stored`` - the attackers, session keys and maximum ids of earlier runs,
  so that ids continue and details can attach to earlier sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelog.operators import logs
from lurelog.operators.ordered import DEFAULT_BUCKET_ROWS
from lurelog.operators.tables import Imported, Stored, build_tables
from lurelog.sources.work import LOG_CODEC, stage


def import_logs(
    log_lines: DataFrame,
    since=None,
    until=None,
    clean: bool = False,
    stored: Stored | None = None,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> Imported:
    records = logs.filter_since(logs.records_of(log_lines, clean, bucket_rows), since, until)
    return import_records(classified_records(records, clean), None, None, clean, stored, bucket_rows)


def classified_records(records: DataFrame, clean: bool = False) -> DataFrame:
    """The records with their event columns, as a table that several runs can read."""
    return stage(logs.classify_records(records, clean).drop("payload"), "records", LOG_CODEC)


def import_records(
    records: DataFrame, since=None, until=None, clean: bool = False, stored: Stored | None = None, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> Imported:
    """As ``import_logs``, from a table that ``classified_records`` has made."""
    classified = logs.with_payload(logs.filter_since(records, since, until), clean)
    events = logs.number_events(classified)
    return build_tables(events, classified, stored, clean=clean, bucket_rows=bucket_rows)


def event_summary(events: DataFrame) -> DataFrame:
    """One row: the number of events and the latest event time (the
    checkpoint a run stores)."""
    return events.agg(F.count(F.lit(1)).alias("events"), F.max("ts").alias("checkpoint"))
