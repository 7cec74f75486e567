"""Session-level helpers: shared work folders, lazy checks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables that jobs write and read back.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh folder of its own; a cluster session must name one, since
    a machine-local folder is not visible to other executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if conf_dir:
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="emberstack-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fail_if(condition: Column, message: str, value: Column) -> Column:
    """``value``, or a task failure with ``message`` where ``condition`` holds.

    The check sits in a column that the result needs, so pruning keeps it.
    """
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(value)


def sql_str(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fail_if_sql(condition: str, message: str, value: str) -> str:
    """SQL form of ``fail_if``: ``value``, or a task failure where ``condition`` holds."""
    return f"CASE WHEN {condition} THEN raise_error({sql_str(message)}) ELSE {value} END"


def hadoop_fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path objects for ``path`` (local or cluster storage)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, p = hadoop_fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = hadoop_fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))
