"""Readers of the input tables, one Parquet dataset per table in a folder.

Each reader selects the documented columns with their documented types, so
that Parquet column pruning and filter pushdown apply to what the jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "log_lines": [("sensor", "string"), ("file_name", "string"), ("line_no", "bigint"), ("line", "string")],
    "log_growth": [
        ("sensor", "string"),
        ("file_name", "string"),
        ("collected_at", "timestamp_ntz"),
        ("line_count", "bigint"),
        ("byte_count", "bigint"),
    ],
    "connections": [
        ("conn_id", "bigint"),
        ("sensor", "string"),
        ("ip", "string"),
        ("client_port", "int"),
        ("honeypot_port", "int"),
        ("opened_at", "timestamp_ntz"),
        ("ended_at", "timestamp_ntz"),
        ("end_signal", "string"),
    ],
    "messages": [("conn_id", "bigint"), ("seq", "int"), ("ts", "timestamp_ntz"), ("payload", "binary")],
    "geo": [("ip", "string"), ("looked_up_at", "timestamp_ntz"), ("body", "string")],
    "sensor_configs": [
        ("sensor", "string"),
        ("ports_spec", "string"),
        ("max_messages", "int"),
        ("deployed_at", "timestamp_ntz"),
    ],
    "service_profiles": [("profile", "string"), ("service", "string"), ("banner", "string"), ("prompt", "string")],
}


def ddl(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def version(spark: SparkSession, data_dir: str, *names: str) -> tuple:
    """Size, file count and time of change of each table's files: it differs
    once a table has grown or was written anew."""
    found = []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(path):
            summary = files.getContentSummary(path)
            found.append((name, summary.getLength(), summary.getFileCount(), files.getFileStatus(path).getModificationTime()))
    return tuple(found)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Selects a table's documented columns, cast to their documented types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(data_dir, name)), name)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def log_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_growth")


def connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "connections")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo")


def sensor_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_configs")


def service_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_profiles")
