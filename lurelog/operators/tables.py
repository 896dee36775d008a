"""The five import tables built from numbered events.

Tables and their keys:

* ``attacker(id, ip_address, country, as_name, as_domain)`` - one row per
  client address, with the location of its first connection;
* ``session(id, attacker_id, honeypot_port, client_port, timestamp)`` - one
  row per accepted connection event;
* ``loginattempt``, ``passwordattempt``, ``shellcommand`` - ``(id,
  session_id, <payload>, timestamp)``, each login, password or shell event
  tied to the latest earlier session of the same sensor and endpoint.

Ids are dense, 1-based and follow event order, continuing from what is
already stored. Unusable records are returned as ``rejects`` with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelog.functions import text as T
from lurelog.operators.logs import whole_text
from lurelog.operators.ordered import DEFAULT_BUCKET_ROWS, fill_forward, rank_within
from lurelog.sources.work import LOG_CODEC, stage

DETAIL_TABLES = {
    "LOGIN": ("loginattempt", "username"),
    "PASSWORD": ("passwordattempt", "password"),
    "SHELL": ("shellcommand", "command"),
}

TABLE_COLUMNS = {
    "attacker": [("id", "bigint"), ("ip_address", "string"), ("country", "string"), ("as_name", "string"), ("as_domain", "string")],
    "session": [("id", "bigint"), ("attacker_id", "bigint"), ("honeypot_port", "int"), ("client_port", "int"), ("timestamp", "timestamp_ntz")],
    "loginattempt": [("id", "bigint"), ("session_id", "bigint"), ("username", "string"), ("timestamp", "timestamp_ntz")],
    "passwordattempt": [("id", "bigint"), ("session_id", "bigint"), ("password", "string"), ("timestamp", "timestamp_ntz")],
    "shellcommand": [("id", "bigint"), ("session_id", "bigint"), ("command", "string"), ("timestamp", "timestamp_ntz")],
}

# Internal table kept beside the five: which sensor and endpoint each session
# was opened from and where its record stands, so that a later import can
# attach details to it.
SESSION_KEY_COLUMNS = [
    ("id", "bigint"),
    ("sensor", "string"),
    ("endpoint", "string"),
    ("file_port", "string"),
    ("ts", "timestamp_ntz"),
    ("file_name", "string"),
    ("line_no", "bigint"),
    ("piece", "int"),
]

# The latest session of each endpoint, by which a later import attaches details.
LATEST_COLUMNS = [
    ("sensor", "string"),
    ("endpoint", "string"),
    ("file_port", "string"),
    ("id", "bigint"),
    ("ts", "timestamp_ntz"),
    ("sessions", "bigint"),
]

REJECT_COLUMNS = [
    ("sensor", "string"),
    ("file_name", "string"),
    ("line_no", "bigint"),
    ("piece", "int"),
    ("ts", "timestamp_ntz"),
    ("reason", "string"),
    ("text", "string"),
]


def ddl(columns) -> str:
    return ", ".join(f"{c} {t}" for c, t in columns)


@dataclass
class Stored:
    """What earlier imports stored: attackers by address, sessions by endpoint
    and the largest id of each table."""

    attackers: DataFrame  # ip_address, id
    session_keys: DataFrame  # id, sensor, endpoint, file_port, at least each endpoint's latest; ord if they stand among the new events
    max_ids: dict


@dataclass
class Imported:
    records: DataFrame
    events: DataFrame
    attacker: DataFrame
    session: DataFrame
    loginattempt: DataFrame
    passwordattempt: DataFrame
    shellcommand: DataFrame
    attached: DataFrame
    rejects: DataFrame
    session_keys: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def accepted_connections(events: DataFrame) -> DataFrame:
    """Connection events whose endpoint is one ip and one client port, with
    both ports as INT."""
    return (
        events.filter(F.col("type") == "CONNECTION")
        .filter(T.endpoint_ok("endpoint", "honeypot_port"))
        .withColumn("ip", T.endpoint_ip("endpoint"))
        .withColumn("client_port", T.endpoint_port("endpoint").try_cast("int"))
        .withColumn("port", F.col("honeypot_port").try_cast("int"))
    )


def build_attackers(
    accepted: DataFrame, stored_ips: DataFrame | None = None, max_id: int = 0, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """One row per ip not yet stored, with the location of its earliest
    connection event; ids continue from ``max_id`` in the order of those
    earliest events."""
    first = accepted.groupBy("ip").agg(
        F.min(F.struct("ord", "country", "as_name", "as_domain")).alias("f")
    )
    if stored_ips is not None:
        first = first.join(stored_ips.select(F.col("ip_address").alias("ip")), "ip", "left_anti")
    first = first.select("ip", F.col("f.ord").alias("first_ord"), "f.country", "f.as_name", "f.as_domain")
    ranked = rank_within(first, [], "first_ord", "_rank", bucket_rows)
    return ranked.select(
        (F.col("_rank") + F.lit(max_id)).cast("bigint").alias("id"),
        F.col("ip").alias("ip_address"),
        "country",
        "as_name",
        "as_domain",
    )


def build_sessions(
    accepted: DataFrame, attacker_ids: DataFrame, max_id: int = 0, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """One session per accepted connection event, numbered in event order
    from ``max_id``, with the attacker id of its ip. Keeps ``ord``,
    ``sensor``, ``endpoint`` and ``file_port`` for attaching details."""
    ids = attacker_ids.select(F.col("ip_address").alias("ip"), F.col("id").alias("attacker_id"))
    ranked = rank_within(accepted, [], "ord", "_rank", bucket_rows)
    return ranked.join(ids, "ip").select(
        (F.col("_rank") + F.lit(max_id)).cast("bigint").alias("id"),
        "attacker_id",
        F.col("port").alias("honeypot_port"),
        "client_port",
        F.col("ts").alias("timestamp"),
        "ord",
        "sensor",
        "endpoint",
        T.port_of_file("file_name").cast("string").alias("file_port"),
        "ts",
        "file_name",
        "line_no",
        "piece",
    )


def latest_sessions(session_keys: DataFrame, earlier: DataFrame | None = None, keys: tuple = ("sensor", "endpoint", "file_port")) -> DataFrame:
    """The session with the greatest id for each of ``keys``, and how many there
    were. ``earlier`` is the result for the sessions before ``session_keys``."""
    columns = [*keys, "id", "ts", "sessions"]
    rows = session_keys if "sessions" in session_keys.columns else session_keys.withColumn("sessions", F.lit(1).cast("bigint"))
    rows = rows.select(*columns)
    if earlier is not None:
        rows = rows.unionByName(earlier.select(*columns))
    return rows.groupBy(*keys).agg(F.max(F.struct("id", "ts")).alias("last"), F.sum("sessions").alias("sessions")).select(*keys, "last.*", "sessions")


def attach_sessions(
    events: DataFrame,
    sessions: DataFrame,
    seed_keys: DataFrame | None = None,
    by_file_port: bool = False,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Ties each login, password and shell event to the latest earlier
    session with the same sensor and endpoint (and, with ``by_file_port``,
    the same port log). Unmatched events get a null ``session_id``.

    This is a backward as-of join done as a forward fill over the union of
    sessions and details, ordered by ``ord``. ``seed_keys`` are sessions of
    earlier imports; without an ``ord`` they come before every new event.
    """
    keys = ["sensor", "endpoint"] + (["file_port"] if by_file_port else [])
    details = events.filter(F.col("type").isin(*DETAIL_TABLES)).withColumn(
        "file_port", T.port_of_file("file_name").cast("string")
    )
    detail_cols = [c for c in details.columns if c not in keys and c != "ord"]
    no_detail = F.lit(None).cast(details.select(F.struct(*detail_cols)).schema[0].dataType)
    side = [*keys, "ord", no_detail.alias("_detail"), F.col("id").alias("_sid")]
    parts = [sessions.select(*side)]
    if seed_keys is not None and "ord" in seed_keys.columns:
        parts.append(seed_keys.select(*side))
    elif seed_keys is not None:
        latest = seed_keys.groupBy(*keys).agg(F.max("id").alias("id")).withColumn("ord", F.lit(0).cast("long"))
        parts.append(latest.select(*side))
    parts.append(details.select(*keys, "ord", F.struct(*detail_cols).alias("_detail"), F.lit(None).cast("bigint").alias("_sid")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    filled = fill_forward(
        union,
        keys=keys,
        order_cols=["ord"],
        bucket=F.floor(F.col("ord") / F.lit(bucket_rows)),
        value=F.col("_sid"),
        out_col="session_id",
    ).filter(F.col("_detail").isNotNull())
    return filled.select(*keys, "ord", "_detail.*", "session_id").select(*details.columns, "session_id")


def build_details(attached: DataFrame, max_ids: dict | None = None, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> dict:
    """The three detail tables: attached events numbered per type in event
    order, continuing from the stored maximum of each table."""
    max_ids = max_ids or {}
    ranked = rank_within(attached.filter(F.col("session_id").isNotNull()), ["type"], "ord", "_rank", bucket_rows, few_keys=True)
    out = {}
    for kind, (table, column) in DETAIL_TABLES.items():
        base = int(max_ids.get(table, 0) or 0)
        out[table] = ranked.filter(F.col("type") == kind).select(
            (F.col("_rank") + F.lit(base)).cast("bigint").alias("id"),
            F.col("session_id").cast("bigint"),
            F.col("payload").alias(column),
            F.col("ts").alias("timestamp"),
        )
    return out


def reject_rows(classified: DataFrame, events: DataFrame, attached: DataFrame) -> DataFrame:
    """Records the import cannot use: a tag whose pattern fails
    (``pattern``), a connection whose endpoint is malformed (``endpoint``),
    a detail with no session (``orphan``). Token values are hidden."""
    pos = ["sensor", "file_name", "line_no", "piece", "ts"]
    pattern = classified.filter(F.col("tag").isNotNull() & ~F.col("is_event")).select(*pos, F.lit("pattern").alias("reason"), "text")
    endpoint = events.filter(
        (F.col("type") == "CONNECTION") & ~T.endpoint_ok("endpoint", "honeypot_port")
    ).select(*pos, F.lit("endpoint").alias("reason"), "text")
    orphan = attached.filter(F.col("session_id").isNull()).select(*pos, F.lit("orphan").alias("reason"), whole_text().alias("text"))
    return pattern.unionByName(endpoint).unionByName(orphan).withColumn("text", T.redact_tokens("text"))


def build_tables(
    events: DataFrame,
    classified: DataFrame,
    stored: Stored | None = None,
    clean: bool = False,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> Imported:
    """All tables of one import from its numbered events. With ``clean``, as the
    records were classified, sessions are keyed by the port log as well."""
    max_ids = stored.max_ids if stored else {}
    accepted = accepted_connections(events)
    new_attackers = build_attackers(
        accepted,
        stored.attackers if stored else None,
        int(max_ids.get("attacker", 0) or 0),
        bucket_rows,
    )
    new_attackers = stage(new_attackers, "attacker")
    known = new_attackers.select("ip_address", "id")
    if stored is not None:
        known = stored.attackers.select("ip_address", "id").unionByName(known)
    sessions = stage(build_sessions(accepted, known, int(max_ids.get("session", 0) or 0), bucket_rows), "session", LOG_CODEC)
    attached = stage(
        attach_sessions(events, sessions, stored.session_keys if stored else None, clean, bucket_rows),
        "attached",
        LOG_CODEC,
    )
    details = build_details(attached, max_ids, bucket_rows)
    return Imported(
        records=classified,
        events=events,
        attacker=new_attackers,
        session=sessions.select(*[c for c, _ in TABLE_COLUMNS["session"]]),
        attached=attached,
        rejects=reject_rows(classified, events, attached),
        session_keys=sessions.select(*[c for c, _ in SESSION_KEY_COLUMNS]),
        **details,
    )
