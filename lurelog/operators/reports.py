"""Reports over the five import tables.

Every function takes the tables as DataFrames (``attacker``, ``session``,
``loginattempt``, ``passwordattempt``, ``shellcommand``). Texts are compared
exactly: case, white space and Unicode matter. Distinct counts use Spark's
two-level distinct aggregation, so a hot value is pre-aggregated on the map
side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurelog.functions import patterns as P
from lurelog.functions import text as T
from lurelog.operators.ordered import DEFAULT_BUCKET_ROWS, fill_forward

TOP_N = 100


def _session_owner(tables) -> DataFrame:
    return tables["session"].select(F.col("id").alias("session_id"), "attacker_id", "honeypot_port")


def _ranked_top(df: DataFrame, order, n: int = TOP_N) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based ``rank``. The
    limit is taken per partition first, so only ``n`` rows per partition
    reach the final sort."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _top_texts(detail: DataFrame, tables, column: str, count_name: str) -> DataFrame:
    """The most frequent texts. Only their ranks are joined with the sessions."""
    counts = detail.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    top = _ranked_top(counts, [F.col(count_name).desc(), F.col(column).asc()])
    # At most TOP_N rows.
    met = detail.join(F.broadcast(top), column).select("rank", "session_id").distinct()
    seen = met.join(_session_owner(tables), "session_id").groupBy("rank").agg(
        F.count(F.lit(1)).alias("sessions"), F.countDistinct("attacker_id").alias("attackers")
    )
    return top.join(F.broadcast(seen), "rank").select(column, count_name, "sessions", "attackers", "rank")


def top_usernames(tables) -> DataFrame:
    return _top_texts(tables["loginattempt"], tables, "username", "attempts")


def top_passwords(tables) -> DataFrame:
    return _top_texts(tables["passwordattempt"], tables, "password", "attempts")


def top_commands(tables) -> DataFrame:
    return _top_texts(tables["shellcommand"], tables, "command", "runs")


def credential_pairs(attached: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Each password event with the last login event before it in its session,
    from events in their total order ``ord`` with their ``session_id``."""
    tried = attached.filter(F.col("session_id").isNotNull() & F.col("type").isin("LOGIN", "PASSWORD"))
    filled = fill_forward(
        tried.select("session_id", "ord", "type", "payload"),
        keys=["session_id"],
        order_cols=["ord"],
        bucket=F.floor(F.col("ord") / F.lit(bucket_rows)),
        value=F.when(F.col("type") == "LOGIN", F.col("payload")),
        out_col="username",
    )
    return filled.filter((F.col("type") == "PASSWORD") & F.col("username").isNotNull()).select(
        "session_id", "username", F.col("payload").alias("password")
    )


def top_credentials(tables, attached: DataFrame) -> DataFrame:
    pairs = credential_pairs(attached).join(_session_owner(tables), "session_id")
    agg = pairs.groupBy("username", "password").agg(
        F.count(F.lit(1)).alias("attempts"), F.countDistinct("attacker_id").alias("attackers")
    )
    return _ranked_top(agg, [F.col("attempts").desc(), F.col("username").asc(), F.col("password").asc()]).select(
        "username", "password", "attempts", "attackers", "rank"
    )


def session_activity(tables) -> DataFrame:
    """Per session: its columns, its detail counts and its last activity."""
    details = None
    for table, kind in [("loginattempt", "login"), ("passwordattempt", "password"), ("shellcommand", "command")]:
        part = tables[table].select("session_id", F.lit(kind).alias("kind"), "timestamp")
        details = part if details is None else details.unionByName(part)
    per_session = details.groupBy("session_id").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(n) for k, n in [("login", "logins"), ("password", "passwords"), ("command", "commands")]],
        F.max("timestamp").alias("last_detail"),
    )
    s = tables["session"].withColumnRenamed("id", "session_id")
    return (
        s.join(per_session, "session_id", "left")
        .select(
            "session_id",
            "attacker_id",
            "honeypot_port",
            "client_port",
            F.col("timestamp").alias("started"),
            *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in ["logins", "passwords", "commands"]],
            F.greatest("timestamp", "last_detail").alias("last_activity"),
        )
    )


def session_summaries(tables) -> DataFrame:
    return session_activity(tables).select(
        "session_id", "attacker_id", "honeypot_port", "started", "logins", "passwords", "commands", "last_activity",
        (F.col("commands") > 0).alias("reached_shell"),
    )


def attacks_by_country(tables) -> DataFrame:
    per_attacker = session_activity(tables).groupBy("attacker_id").agg(
        F.count(F.lit(1)).alias("sessions"), *[F.sum(n).alias(n) for n in ["logins", "passwords", "commands"]]
    )
    a = tables["attacker"].select(F.col("id").alias("attacker_id"), "country")
    return (
        a.join(per_attacker, "attacker_id", "left")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("attackers"),
            *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in ["sessions", "logins", "passwords", "commands"]],
        )
    )


def attacks_by_port(tables) -> DataFrame:
    return session_activity(tables).groupBy("honeypot_port").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("attacker_id").alias("attackers"),
        *[F.sum(n).cast("bigint").alias(n) for n in ["logins", "passwords", "commands"]],
        F.count(F.when(F.col("commands") > 0, 1)).alias("shell_sessions"),
    )


def attacker_profiles(tables) -> DataFrame:
    per_attacker = session_activity(tables).groupBy("attacker_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("honeypot_port").alias("ports"),
        F.min("started").alias("first_seen"),
        F.max("started").alias("last_seen"),
        *[F.sum(n).cast("bigint").alias(n) for n in ["logins", "passwords", "commands"]],
    )
    a = tables["attacker"].select(F.col("id").alias("attacker_id"), "ip_address", "country")
    return a.join(per_attacker, "attacker_id", "left").select(
        "attacker_id",
        "ip_address",
        "country",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in ["sessions", "ports"]],
        "first_seen",
        "last_seen",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in ["logins", "passwords", "commands"]],
    )


def hourly_activity(tables) -> DataFrame:
    rows = tables["session"].select(F.lit("session").alias("kind"), "timestamp", "attacker_id")
    for table, kind in [("loginattempt", "login"), ("passwordattempt", "password"), ("shellcommand", "command")]:
        rows = rows.unionByName(tables[table].select(F.lit(kind).alias("kind"), "timestamp", F.lit(None).cast("bigint").alias("attacker_id")))
    return (
        rows.withColumn("hour_start", T.hour_start("timestamp"))
        .groupBy("hour_start")
        .agg(
            *[F.count(F.when(F.col("kind") == k, 1)).alias(n) for k, n in [("session", "sessions"), ("login", "logins"), ("password", "passwords"), ("command", "commands")]],
            F.countDistinct("attacker_id").alias("attackers"),
        )
    )


def daily_new_attackers(tables) -> DataFrame:
    first = tables["session"].groupBy("attacker_id").agg(F.min("timestamp").alias("first"))
    per_day = first.groupBy(T.day_of("first").alias("day_date")).agg(F.count(F.lit(1)).alias("new_attackers"))
    # One row per day: the running total is a window over the days.
    running = Window.orderBy("day_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("total_attackers", F.sum("new_attackers").over(running).cast("bigint"))


def command_sequences(tables) -> DataFrame:
    seq = tables["shellcommand"].groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.struct("id", "command"))).alias("_cmds")
    )
    owner = _session_owner(tables).select("session_id", "attacker_id")
    return seq.join(owner, "session_id").select(
        "session_id",
        "attacker_id",
        F.transform("_cmds", lambda x: x["command"]).alias("commands"),
        F.size("_cmds").cast("int").alias("n"),
    )


def shared_passwords(tables) -> DataFrame:
    j = tables["passwordattempt"].join(_session_owner(tables), "session_id")
    return (
        j.groupBy("password")
        .agg(F.countDistinct("attacker_id").alias("attackers"), F.count(F.lit(1)).alias("attempts"))
        .filter(F.col("attackers") >= 2)
    )


def multi_port_attackers(tables) -> DataFrame:
    per_port = tables["session"].groupBy("attacker_id", "honeypot_port").agg(F.count(F.lit(1)).alias("n"))
    per_attacker = per_port.groupBy("attacker_id").agg(
        F.array_sort(F.collect_list("honeypot_port")).alias("ports"), F.sum("n").cast("bigint").alias("sessions")
    ).filter(F.size("ports") >= 2)
    a = tables["attacker"].select(F.col("id").alias("attacker_id"), "ip_address")
    return per_attacker.join(a, "attacker_id").select("attacker_id", "ip_address", "ports", "sessions")


def as_activity(tables) -> DataFrame:
    per_attacker = tables["session"].groupBy("attacker_id").agg(F.count(F.lit(1)).alias("sessions"))
    a = tables["attacker"].select(F.col("id").alias("attacker_id"), "as_name", "as_domain", "country")
    return (
        a.join(per_attacker, "attacker_id", "left")
        .groupBy("as_name", "as_domain")
        .agg(
            F.count(F.lit(1)).alias("attackers"),
            F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
            F.countDistinct("country").alias("countries"),
        )
    )


def country_changes(accepted: DataFrame) -> DataFrame:
    """Addresses whose connection events carry two or more country texts."""
    per_country = accepted.groupBy("ip", "country").agg(F.min("ord").alias("first"), F.count(F.lit(1)).alias("n"))
    return (
        per_country.groupBy("ip")
        .agg(F.array_sort(F.collect_list(F.struct("first", "country"))).alias("_c"), F.sum("n").cast("bigint").alias("connections"))
        .filter(F.size("_c") >= 2)
        .select("ip", F.transform("_c", lambda x: x["country"]).alias("countries"), "connections")
    )


def sensor_daily_activity(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("sensor", T.day_of("ts").alias("day_date")).agg(
        F.count(F.lit(1)).alias("connections"),
        F.countDistinct("ip").alias("attackers"),
        F.countDistinct("port").alias("ports"),
    )


def download_urls(tables) -> DataFrame:
    """Web addresses in shell commands, each with the commands, sessions and
    attackers that sent it. A command counts once, however often it repeats one."""
    found = F.array_distinct(F.regexp_extract_all("command", F.lit(P.URL), F.lit(0)))
    sent = tables["shellcommand"].select("session_id", "timestamp", F.explode(found).alias("url"))
    return sent.join(_session_owner(tables), "session_id").groupBy("url").agg(
        F.count(F.lit(1)).alias("commands"),
        F.countDistinct("session_id").alias("sessions"),
        F.countDistinct("attacker_id").alias("attackers"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
