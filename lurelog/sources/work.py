"""Intermediate tables of a job, written to the cluster's shared work folder.

Long plans are cut into stages by writing each stage's result as Parquet and
reading it back: the plan after a stage is a plain scan, every later use
reads the same rows, and a lost executor costs a re-read instead of a
recomputation of the whole lineage. The folder is the session's checkpoint
folder (``spark.checkpoint.dir``), which a cluster points at shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: For tables with the texts of logs, which repeat themselves: far fewer bytes than the session's usual codec.
LOG_CODEC = "zstd"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    It is the session's checkpoint folder. Only a local session without one
    gets a fresh folder on the local disk, which in local mode is the
    cluster's only disk.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lurelog-work-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def new_path(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return f"{work_dir(spark)}/lurelog/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str, codec: str | None = None) -> DataFrame:
    """Writes ``df`` as an intermediate table, compressed with ``codec`` or as
    the session has it, and returns a scan of it."""
    spark = df.sparkSession
    path = new_path(spark, name)
    (df.write.option("compression", codec) if codec else df.write).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of steps that are written by now.

    It keeps them until the driver's garbage collector has found their plans
    unused. With a large heap that can take longer than the whole job, so the
    files of all its steps would fill the disks together.
    """
    spark.sql("SELECT 1").collect()  # the session remembers its last query, which should not be a large one
    spark.sparkContext._jvm.System.gc()


def read_if_present(spark: SparkSession, path: str, ddl: str) -> DataFrame | None:
    """A Parquet table at ``path``, or None when nothing is stored there."""
    try:
        df = spark.read.schema(ddl).parquet(path)
        df.limit(1).collect()
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
