"""Rules of the honeypot's dialogue, applied to recorded traffic.

Inputs are ``connections`` (one row per accepted connection, possibly
repeated) and ``messages`` (chunks received on a connection, numbered by
``seq``, possibly repeated). The honeypot's per-connection rules become jobs
over these tables:

* a connection reads at most N messages (its sensor's ``max_messages``, 20 by
  default) - ``cap_messages``;
* it ends at the first silence over 30 s since the open or the previous
  message - ``cut_idle``;
* a chunk is read as lenient UTF-8 and trimmed; blank chunks count towards the
  limit but are otherwise ignored - ``decode_payloads``;
* non-blank messages are login input up to the first accepted username
  (``root``, ``admin``, ``user``, ``test``, ``oracle``, any case), the next one
  is the password, the rest are shell commands - ``label_phases``;
* the connection ends by message limit, idle timeout, close or error -
  ``end_reasons``.

Per-connection ranks and gaps use the bucketed helpers of
``lurelog.operators.ordered``, so one very busy connection is spread over
several tasks. After the cap a connection has at most N messages, so the
windows over capped messages are bounded by the configured limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurelog.functions import patterns as P
from lurelog.functions import text as T
from lurelog.operators.ordered import fill_forward, rank_within

SEQ_BUCKET = 1 << 16
IDLE_MICROS = P.IDLE_TIMEOUT_SECONDS * 1_000_000


def dedupe_connections(connections: DataFrame) -> DataFrame:
    """One row per ``conn_id`` (rows sharing a conn_id are identical copies)."""
    return connections.dropDuplicates(["conn_id"])


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(conn_id, seq)`` (repeats are identical copies)."""
    return messages.dropDuplicates(["conn_id", "seq"])


def quarantine_messages(messages: DataFrame, connections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits messages into ``clean`` (one row per ``(conn_id, seq)`` of a
    known connection) and ``quarantined`` keys with ``copies`` and
    ``orphan``."""
    known = dedupe_connections(connections).select("conn_id", F.lit(True).alias("_known"))
    keyed = messages.groupBy("conn_id", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("ts").alias("ts"),
        F.first("payload").alias("payload"),
    ).join(known, "conn_id", "left")
    orphan = F.col("_known").isNull()
    quarantined = keyed.filter((F.col("copies") > 1) | orphan).select(
        "conn_id", "seq", F.col("copies").cast("bigint"), orphan.alias("orphan")
    )
    clean = keyed.filter(~orphan).select("conn_id", "seq", "ts", "payload")
    return clean, quarantined


def decode_payloads(messages: DataFrame) -> DataFrame:
    """``conn_id, seq, ts, text`` of every distinct message whose text is not
    blank."""
    return (
        distinct_messages(messages)
        .select("conn_id", "seq", "ts", T.received_text("payload").alias("text"))
        .filter(F.col("text") != "")
    )


def connection_limits(connections: DataFrame, sensor_configs: DataFrame) -> DataFrame:
    """``conn_id, opened_at, limit`` per distinct connection."""
    limits = sensor_configs.select("sensor", "max_messages")
    return (
        dedupe_connections(connections)
        .join(limits, "sensor", "left")
        .select("conn_id", "opened_at", F.coalesce("max_messages", F.lit(P.DEFAULT_MAX_MESSAGES)).alias("limit"))
    )


def message_flow(messages: DataFrame, connections: DataFrame, sensor_configs: DataFrame) -> DataFrame:
    """Every distinct message with ``rank`` (position by seq in its
    connection), ``limit``, ``gap_us`` (micros since the previous message or,
    for the first, since the open; 0 for an unknown connection) and
    ``cut_seq`` (seq of the connection's first gap over 30 s, null if none).

    All this follows from the times alone, so payloads are joined last and moved
    only once."""
    texts = distinct_messages(messages).select("conn_id", "seq", "payload")
    msgs = distinct_messages(messages.select("conn_id", "seq", "ts"))
    limits = connection_limits(connections, sensor_configs)
    bucket = F.floor(F.col("seq") / F.lit(SEQ_BUCKET))
    ranked = rank_within(msgs, ["conn_id"], "seq", "rank", SEQ_BUCKET)
    with_prev = fill_forward(ranked, ["conn_id"], ["seq"], bucket, F.col("ts"), "prev_ts", include_current=False)
    flow = with_prev.join(limits, "conn_id", "left").select(
        "conn_id",
        "seq",
        "ts",
        "rank",
        F.coalesce("limit", F.lit(P.DEFAULT_MAX_MESSAGES)).alias("limit"),
        F.coalesce(
            T.micros_between("ts", F.coalesce("prev_ts", "opened_at")), F.lit(0)
        ).alias("gap_us"),
        F.col("opened_at").isNotNull().alias("known"),
    )
    cuts = flow.filter(F.col("gap_us") > IDLE_MICROS).groupBy("conn_id").agg(F.min("seq").alias("cut_seq"))
    columns = ["conn_id", "seq", "ts", "payload", "rank", "limit", "gap_us", "known", "cut_seq"]
    return flow.join(cuts, "conn_id", "left").join(texts, ["conn_id", "seq"]).select(*columns)


def cap_messages(flow: DataFrame) -> DataFrame:
    return flow.filter(F.col("rank") <= F.col("limit")).select("conn_id", "seq", "ts", "payload")


def cut_idle(flow: DataFrame) -> DataFrame:
    kept = F.col("cut_seq").isNull() | (F.col("seq") < F.col("cut_seq"))
    return flow.filter(kept).select("conn_id", "seq", "ts", "payload")


def kept_messages(flow: DataFrame) -> DataFrame:
    """Messages kept by both the cap and the idle cut, with their text."""
    kept = (F.col("rank") <= F.col("limit")) & (F.col("cut_seq").isNull() | (F.col("seq") < F.col("cut_seq")))
    return flow.filter(kept).withColumn("text", T.received_text("payload"))


def label_phases(kept: DataFrame, known_only: bool = True) -> DataFrame:
    """``conn_id, seq, ts, text, phase`` of every non-blank kept message. A
    connection has at most its limit of kept messages, so the window per
    connection is bounded."""
    msgs = kept.filter(F.col("text") != "")
    if known_only:
        msgs = msgs.filter("known")
    w = Window.partitionBy("conn_id").orderBy("seq")
    numbered = msgs.withColumn("_n", F.row_number().over(w))
    hit = F.min(F.when(F.lower("text").isin(*P.ACCEPTED_USERNAMES), F.col("_n"))).over(Window.partitionBy("conn_id"))
    return numbered.withColumn("_hit", hit).select(
        "conn_id",
        "seq",
        "ts",
        "text",
        F.when(F.col("_hit").isNull() | (F.col("_n") <= F.col("_hit")), F.lit(P.PHASE_LOGIN))
        .when(F.col("_n") == F.col("_hit") + 1, F.lit(P.PHASE_PASSWORD))
        .otherwise(F.lit(P.PHASE_SHELL))
        .alias("phase"),
    )


def end_reasons(flow: DataFrame, connections: DataFrame, sensor_configs: DataFrame) -> DataFrame:
    """``conn_id, messages, end_at, reason`` per distinct connection."""
    kept = kept_messages(flow)
    per_conn = kept.groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max(F.struct("seq", "ts"))["ts"].alias("last_ts"),
    )
    cut = flow.filter(F.col("cut_seq").isNotNull()).select("conn_id").distinct().withColumn("_cut", F.lit(True))
    limits = connection_limits(connections, sensor_configs)
    conns = dedupe_connections(connections).select("conn_id", "opened_at", "ended_at", "end_signal")
    d = (
        conns.join(limits.select("conn_id", "limit"), "conn_id", "left")
        .join(per_conn, "conn_id", "left")
        .join(cut, "conn_id", "left")
    )
    messages = F.coalesce("messages", F.lit(0))
    last = F.coalesce("last_ts", "opened_at")
    timeout_end = last + F.expr(f"INTERVAL {P.IDLE_TIMEOUT_SECONDS} SECONDS")
    timed_out = (
        F.col("_cut").isNotNull()
        | F.col("end_signal").isNull()
        | (T.micros_between("ended_at", last) > IDLE_MICROS)
    )
    reason = (
        F.when(messages >= F.col("limit"), F.lit(P.END_LIMIT))
        .when(timed_out, F.lit(P.END_TIMEOUT))
        .when(F.col("end_signal") == "eof", F.lit(P.END_CLOSED))
        .otherwise(F.lit(P.END_ERROR))
    )
    end_at = (
        F.when(messages >= F.col("limit"), F.coalesce("last_ts", "opened_at"))
        .when(timed_out, timeout_end)
        .otherwise(F.col("ended_at"))
    )
    return d.select("conn_id", messages.cast("bigint").alias("messages"), end_at.alias("end_at"), reason.alias("reason"))
