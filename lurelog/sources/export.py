"""CSV export of the five tables for a reporting tool.

Each table becomes one file ``<table>.csv``: the header line, then every row by
id. The executors write it in parts, which the file system joins.
Values read back unchanged: surrounding spaces, commas,
quotes and newlines are kept, such fields are quoted with ``"`` and inner
quotes doubled, null is an empty field and times read
``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lurelog.sources.files import join_parts
from lurelog.sources.work import new_path

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}

READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "emptyValue": ""}


def csv_path(out_dir: str, table: str) -> str:
    return f"{out_dir.rstrip('/')}/{table}.csv"


def write_csv(df: DataFrame, path: str) -> int:
    """Writes ``df``, whose ``id`` is at least 0 and never null, as the file
    ``path``; returns its number of rows."""
    spark, seen, parts = df.sparkSession, Observation(), new_path(df.sparkSession, "csv-parts")
    header = spark.createDataFrame([(-1, ",".join(df.columns))], "id BIGINT, line STRING")
    lines = df.select(F.col("id").cast("long").alias("id"), F.to_csv(F.struct(*df.columns), CSV_OPTIONS).alias("line"))
    ordered = header.unionByName(lines).orderBy("id").observe(seen, F.count(F.lit(1)).alias("lines"))
    ordered.select("line").write.text(parts)
    join_parts(spark, parts, path)
    return seen.get["lines"] - 1


def read_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The rows of an exported table. The header line is the one without a number as id."""
    return spark.read.schema(ddl).options(**READ_OPTIONS).csv(path).filter("id is not null")


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Writes one CSV file per table, replacing earlier exports. Returns one row
    per file: ``file_name``, ``header`` and ``row_count`` (data rows)."""
    with ThreadPoolExecutor(len(tables)) as pool:
        counts = list(pool.map(lambda item: write_csv(item[1], csv_path(out_dir, item[0])), tables.items()))
    rows = [(f"{name}.csv", ",".join(df.columns), count) for (name, df), count in zip(tables.items(), counts)]
    return spark.createDataFrame(rows, "file_name STRING, header STRING, row_count BIGINT")
