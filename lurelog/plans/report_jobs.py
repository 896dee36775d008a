"""Reports over the five tables of a full import, each a function of
``(spark, data_dir)``; the import is shared by all reports of a session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelog.operators import approx, campaigns, reports
from lurelog.plans.import_jobs import accepted_events, imported, table_frames


def _tables(spark: SparkSession, data_dir: str) -> dict:
    return table_frames(imported(spark, data_dir))


def top_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 usernames tried most often."""
    return reports.top_usernames(_tables(spark, data_dir))


def top_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 passwords tried most often."""
    return reports.top_passwords(_tables(spark, data_dir))


def top_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 username and password pairs tried most often."""
    return reports.top_credentials(_tables(spark, data_dir), imported(spark, data_dir).attached)


def top_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 shell commands sent most often."""
    return reports.top_commands(_tables(spark, data_dir))


def attacks_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attackers, sessions and their activity per attacker country."""
    return reports.attacks_by_country(_tables(spark, data_dir))


def attacks_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, attackers and their activity per listening port."""
    return reports.attacks_by_port(_tables(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, details and attackers per clock hour."""
    return reports.hourly_activity(_tables(spark, data_dir))


def daily_new_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attackers seen for the first time per day, with the running total."""
    return reports.daily_new_attackers(_tables(spark, data_dir))


def attacker_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attacker: sessions, ports, first and last seen, activity."""
    return reports.attacker_profiles(_tables(spark, data_dir))


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: its credentials, commands and last activity."""
    return reports.session_summaries(_tables(spark, data_dir))


def command_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's shell commands in the order they were sent."""
    return reports.command_sequences(_tables(spark, data_dir))


def shared_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords tried by more than one attacker."""
    return reports.shared_passwords(_tables(spark, data_dir))


def multi_port_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attackers that came in on more than one listening port."""
    return reports.multi_port_attackers(_tables(spark, data_dir))


def as_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attackers and sessions per network owner."""
    return reports.as_activity(_tables(spark, data_dir))


def country_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses whose reported country changed between connections."""
    return reports.country_changes(accepted_events(spark, data_dir))


def sensor_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections, attackers and ports per sensor and day."""
    return reports.sensor_daily_activity(accepted_events(spark, data_dir))


def approx_distinct_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct passwords per listening port."""
    t = _tables(spark, data_dir)
    ports = t["session"].select(F.col("id").alias("session_id"), "honeypot_port")
    tried = t["passwordattempt"].join(ports, "session_id")
    return approx.distinct_estimate(tried, ["honeypot_port"], "password", "passwords_est", exact_below=approx.EXACT_BELOW)


def approx_top_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shell commands holding at least one percent of all commands."""
    return approx.heavy_hitters(_tables(spark, data_dir)["shellcommand"], "command", 0.01, "runs_est")


def attacker_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attackers grouped by shared download commands."""
    return campaigns.attacker_campaigns(_tables(spark, data_dir))


def download_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web addresses in attackers' commands, as a threat feed."""
    return reports.download_urls(_tables(spark, data_dir))
