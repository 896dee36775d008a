"""Jobs over recorded traffic, each a function of ``(spark, data_dir)``.

They read ``connections``, ``messages``, ``geo``, ``sensor_configs`` and
``service_profiles`` from ``data_dir``. The message flow (ranks, gaps and
cut points) is written once per session and folder as an intermediate table
and shared by the jobs that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelog.functions import patterns as P
from lurelog.functions import text as T
from lurelog.operators import approx, geo, profiles, traffic
from lurelog.sources import tables as S
from lurelog.sources.port_logs import render_records, write_port_logs
from lurelog.sources.work import LOG_CODEC, new_path, read_if_present, stage

_SHARED: dict = {}

# Reference SQL (DuckDB, over the input tables as views) for the jobs whose
# result it states directly; the tests compare the jobs with it.
DEDUPED_CONNECTIONS_SQL = """
SELECT DISTINCT conn_id, sensor, ip, client_port, honeypot_port, opened_at, ended_at, end_signal
FROM connections
"""

QUARANTINED_MESSAGES_SQL = """
WITH k AS (SELECT conn_id, seq, count(*) AS copies FROM messages GROUP BY conn_id, seq),
     c AS (SELECT DISTINCT conn_id FROM connections)
SELECT k.conn_id, k.seq, CAST(k.copies AS BIGINT) AS copies, c.conn_id IS NULL AS orphan
FROM k LEFT JOIN c ON k.conn_id = c.conn_id
WHERE k.copies > 1 OR c.conn_id IS NULL
"""

CAPPED_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT conn_id, seq, ts, payload FROM messages),
     c AS (SELECT DISTINCT conn_id, sensor FROM connections),
     l AS (SELECT m.*, coalesce(s.max_messages, 20) AS lim
           FROM m LEFT JOIN c ON m.conn_id = c.conn_id LEFT JOIN sensor_configs s ON c.sensor = s.sensor),
     r AS (SELECT *, row_number() OVER (PARTITION BY conn_id ORDER BY seq) AS rn FROM l)
SELECT conn_id, seq, ts, payload FROM r WHERE rn <= lim
"""

IDLE_CUT_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT conn_id, seq, ts, payload FROM messages),
     c AS (SELECT DISTINCT conn_id, opened_at FROM connections),
     g AS (SELECT m.conn_id, m.seq, m.ts, m.payload,
                  coalesce(lag(m.ts) OVER (PARTITION BY m.conn_id ORDER BY m.seq), c.opened_at) AS prev
           FROM m LEFT JOIN c ON m.conn_id = c.conn_id),
     f AS (SELECT conn_id, min(seq) AS cut FROM g
           WHERE prev IS NOT NULL AND ts - prev > INTERVAL 30 SECOND GROUP BY conn_id)
SELECT g.conn_id, g.seq, g.ts, g.payload FROM g LEFT JOIN f ON g.conn_id = f.conn_id
WHERE f.cut IS NULL OR g.seq < f.cut
"""


def _shared(spark: SparkSession, data_dir: str, name: str, build):
    """A result kept for the session until one of its input tables changes."""
    key = (id(spark), data_dir.rstrip("/"), name)
    version = S.version(spark, data_dir, "connections", "messages", "sensor_configs")
    if key not in _SHARED or _SHARED[key][0] != version:
        _SHARED[key] = (version, build())
    return _SHARED[key][1]


def forget_shared() -> None:
    _SHARED.clear()


def distinct_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shared(spark, data_dir, "connections", lambda: stage(traffic.dedupe_connections(S.connections(spark, data_dir)), "connections"))


def flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shared(
        spark,
        data_dir,
        "flow",
        lambda: stage(
            traffic.message_flow(S.messages(spark, data_dir), distinct_connections(spark, data_dir), S.sensor_configs(spark, data_dir)),
            "flow",
            LOG_CODEC,
        ),
    )


def phases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shared(spark, data_dir, "phases", lambda: stage(traffic.label_phases(traffic.kept_messages(flow(spark, data_dir)), known_only=False), "phases", LOG_CODEC))


def reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shared(
        spark,
        data_dir,
        "reasons",
        lambda: stage(
            traffic.end_reasons(flow(spark, data_dir), distinct_connections(spark, data_dir), S.sensor_configs(spark, data_dir)),
            "reasons",
        ),
    )


def port_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.parse_port_specs(S.sensor_configs(spark, data_dir), S.service_profiles(spark, data_dir))


def connection_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.resolve_profiles(distinct_connections(spark, data_dir), port_specs(spark, data_dir), S.service_profiles(spark, data_dir))


def connection_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shared(spark, data_dir, "geo", lambda: stage(geo.enrich_geo(distinct_connections(spark, data_dir), S.geo(spark, data_dir)), "enriched"))


# ---------------------------------------------------------------- jobs


def dedupe_connections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes one row per connection and returns the written table."""
    path = out_dir or new_path(spark, "connections")
    traffic.dedupe_connections(S.connections(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes clean messages and quarantined keys; returns the quarantined keys."""
    root = out_dir or new_path(spark, "messages")
    clean, quarantined = traffic.quarantine_messages(S.messages(spark, data_dir), S.connections(spark, data_dir))
    clean.write.mode("overwrite").parquet(f"{root}/clean")
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantined")
    return spark.read.parquet(f"{root}/quarantined")


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message bytes as the honeypot reads them, blanks removed."""
    return traffic.decode_payloads(S.messages(spark, data_dir))


def cap_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first messages of each connection up to its sensor's limit."""
    return traffic.cap_messages(flow(spark, data_dir))


def cut_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages before each connection's first silence over 30 s."""
    return traffic.cut_idle(flow(spark, data_dir))


def label_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept message labelled login, password or shell input."""
    return phases(spark, data_dir)


def end_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each connection's end time and why it ended."""
    return reasons(spark, data_dir)


def geo_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four location fields of each geolocation answer."""
    return geo.geo_fields(S.geo(spark, data_dir))


def latest_geo(spark: SparkSession, data_dir: str, cache_dir: str | None = None) -> DataFrame:
    """Merges all geo rows into the stored cache (newer wins) and returns it.

    The cache only grows by the answers that change it, so a run that fails
    loses nothing and can be repeated.
    """
    path, ddl = f"{cache_dir or new_path(spark, 'geo-cache')}/current", "ip STRING, looked_up_at TIMESTAMP_NTZ, body STRING"
    cache = read_if_present(spark, path, ddl)
    merged = geo.merge_geo_cache(cache, S.geo(spark, data_dir))
    changed = merged if cache is None else merged.subtract(cache)
    changed.write.mode("append").parquet(path)
    return geo.latest_geo(geo.merge_geo_cache(None, spark.read.schema(ddl).parquet(path)))


def enrich_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each connection with the location its lookup gave at connection time."""
    return connection_geo(spark, data_dir)


def parse_port_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's listening spec as ports and service profiles."""
    return port_specs(spark, data_dir)


def resolve_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service profile each connection met."""
    return connection_profiles(spark, data_dir)


def end_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections per service profile and end reason."""
    return (
        reasons(spark, data_dir)
        .join(connection_profiles(spark, data_dir).select("conn_id", "profile"), "conn_id")
        .groupBy("profile", "reason")
        .agg(F.count(F.lit(1)).alias("connections"))
    )


def _phase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return phases(spark, data_dir).groupBy("conn_id").agg(
        *[F.count(F.when(F.col("phase") == p, 1)).alias(n) for p, n in [(P.PHASE_LOGIN, "logins"), (P.PHASE_PASSWORD, "passwords"), (P.PHASE_SHELL, "commands")]],
        F.min(F.when(F.col("phase") == P.PHASE_LOGIN, F.struct("seq", "text")))["text"].alias("first_user"),
    )


def phase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far connections got in the dialogue, per service profile."""
    per_conn = connection_profiles(spark, data_dir).select("conn_id", "profile").join(_phase_counts(spark, data_dir), "conn_id", "left")
    return per_conn.groupBy("profile").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count(F.when(F.col("logins") > 0, 1)).alias("with_login"),
        F.count(F.when(F.col("passwords") > 0, 1)).alias("with_password"),
        F.count(F.when(F.col("commands") > 0, 1)).alias("with_shell"),
    ).withColumn("shell_rate", F.col("with_shell") / F.col("connections"))


def _durations(spark: SparkSession, data_dir: str) -> DataFrame:
    conns = distinct_connections(spark, data_dir).select("conn_id", "honeypot_port", "opened_at")
    return reasons(spark, data_dir).join(conns, "conn_id").withColumn("duration_s", T.seconds_between("end_at", "opened_at"))


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection durations per listening port."""
    return _durations(spark, data_dir).groupBy("honeypot_port").agg(
        F.count(F.lit(1)).alias("connections"),
        F.avg("duration_s").alias("mean_s"),
        F.min("duration_s").alias("min_s"),
        F.max("duration_s").alias("max_s"),
    )


def capture_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per client address of recorded traffic, located at its first connection."""
    conns = distinct_connections(spark, data_dir).join(connection_geo(spark, data_dir).drop("ip"), "conn_id")
    first = F.min(F.struct("opened_at", "conn_id", "geo_ok", *P.GEO_KEYS)).alias("f")
    return conns.groupBy("ip").agg(
        first, F.count(F.lit(1)).alias("connections"), F.countDistinct("sensor").alias("sensors")
    ).select(
        "ip",
        F.col("f.conn_id").alias("first_conn_id"),
        F.col("f.opened_at").alias("first_opened_at"),
        F.col("f.geo_ok").alias("geo_ok"),
        *[F.col(f"f.{k}").alias(k) for k in P.GEO_KEYS],
        "connections",
        "sensors",
    )


def capture_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Username and password pairs the dialogue accepted."""
    per_conn = phases(spark, data_dir).groupBy("conn_id").agg(
        F.max(F.when(F.col("phase") == P.PHASE_LOGIN, F.struct("seq", "text")))["text"].alias("username"),
        F.max(F.when(F.col("phase") == P.PHASE_PASSWORD, F.struct("seq", "text")))["text"].alias("password"),
    ).filter(F.col("password").isNotNull())
    ips = distinct_connections(spark, data_dir).select("conn_id", "ip")
    return per_conn.join(ips, "conn_id").groupBy("username", "password").agg(
        F.count(F.lit(1)).alias("connections"), F.countDistinct("ip").alias("attackers")
    )


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of connections with a usable geolocation, per sensor."""
    conns = distinct_connections(spark, data_dir).select("conn_id", "sensor").join(connection_geo(spark, data_dir).select("conn_id", "geo_ok"), "conn_id")
    return conns.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("connections"), F.count(F.when(F.col("geo_ok"), 1)).alias("located")
    ).withColumn("coverage", F.col("located") / F.col("connections"))


def connection_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection: origin, service, progress and end."""
    conns = distinct_connections(spark, data_dir).select("conn_id", "sensor", "ip", "honeypot_port")
    return (
        conns.join(connection_profiles(spark, data_dir).select("conn_id", "profile"), "conn_id", "left")
        .join(connection_geo(spark, data_dir).select("conn_id", "country"), "conn_id", "left")
        .join(_phase_counts(spark, data_dir), "conn_id", "left")
        .join(reasons(spark, data_dir).select("conn_id", "reason"), "conn_id", "left")
        .select(
            "conn_id",
            "sensor",
            "ip",
            "honeypot_port",
            "profile",
            "country",
            *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in ["logins", "passwords", "commands"]],
            "first_user",
            (F.coalesce(F.col("commands"), F.lit(0)) > 0).alias("reached_shell"),
            "reason",
        )
    )


EVENT_COLUMNS = [
    "conn_id", "type", "seq", "ts", "text", "ip", "honeypot_port", "profile", "as_name", "as_domain", "country", "continent",
]


def capture_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The honeypot's event stream from recorded traffic: per connection one
    CONNECTION row, its labelled messages and one END row."""
    conns = distinct_connections(spark, data_dir).select("conn_id", "ip", "honeypot_port", "opened_at")
    opens = (
        conns.join(connection_geo(spark, data_dir).drop("ip", "geo_ok"), "conn_id", "left")
        .join(connection_profiles(spark, data_dir).select("conn_id", "profile"), "conn_id", "left")
        .select(
            "conn_id", F.lit("CONNECTION").alias("type"), F.lit(0).alias("seq"), F.col("opened_at").alias("ts"),
            F.lit(None).cast("string").alias("text"), "ip", "honeypot_port", "profile", *P.GEO_KEYS,
        )
    )
    nulls = [F.lit(None).cast("string").alias(c) for c in ["profile", *P.GEO_KEYS]]
    ids = conns.select("conn_id", "ip", "honeypot_port")
    msgs = phases(spark, data_dir).join(ids, "conn_id").select(
        "conn_id", F.col("phase").alias("type"), "seq", "ts", "text", "ip", "honeypot_port", *nulls
    )
    ends = reasons(spark, data_dir).join(ids, "conn_id").select(
        "conn_id", F.lit("END").alias("type"), F.lit(0).alias("seq"), F.col("end_at").alias("ts"),
        F.col("reason").alias("text"), "ip", "honeypot_port", *nulls,
    )
    return opens.unionByName(msgs).unionByName(ends).select(*EVENT_COLUMNS)


def capture_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the event table and returns it."""
    path = out_dir or new_path(spark, "capture-events")
    capture_event_rows(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def approx_daily_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client addresses per day."""
    conns = S.connections(spark, data_dir).select(T.day_of("opened_at").alias("day_date"), "ip")
    return approx.distinct_estimate(conns, ["day_date"], "ip", "attackers_est", exact_below=approx.EXACT_BELOW)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and tail connection durations per listening port."""
    return approx.duration_quantiles(_durations(spark, data_dir), ["honeypot_port"], "duration_s")


def port_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded traffic as the records of port logs."""
    limits = traffic.connection_limits(distinct_connections(spark, data_dir), S.sensor_configs(spark, data_dir))
    return stage(render_records(capture_event_rows(spark, data_dir), distinct_connections(spark, data_dir), limits), "port-log-records", LOG_CODEC)


def render_port_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes recorded traffic as per-port text logs; returns the records."""
    records = port_log_records(spark, data_dir)
    write_port_logs(records, out_dir or new_path(spark, "port-logs"))
    return records.select("sensor", "file_name", "conn_id", "type", "seq", "record")
