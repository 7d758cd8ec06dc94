"""Versioned job state: tables written to a folder, used only once committed.

A round writes its tables into its own folder and then a commit marker.
Readers use a folder only when the marker exists, so the rankings and the
models of a round are either both in effect or neither is. Re-running a
committed round is a no-op; re-running an uncommitted one overwrites its
partial output. Reading back a written table also cuts the plan's lineage,
so a failure later recomputes from the shared folder, not from the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT = "_COMMITTED"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing a partial earlier attempt) and read it back.

    The read-back takes the schema of ``df``, so no job is spent inferring it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_across(spark: SparkSession, folders: list[str], table: str, schema) -> DataFrame:
    """``table`` of many folders as one scan, with the name of each row's ``folder``.

    The plan does not grow with the number of folders.
    """
    rows = spark.read.schema(schema).parquet(*[f"{folder}/{table}" for folder in folders])
    return rows.withColumn("folder", F.element_at(F.split("_metadata.file_path", "/"), -3))


def is_committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{COMMIT}")


def commit(spark: SparkSession, folder: str) -> None:
    """Mark ``folder`` complete; written last, after every table of the folder.

    The marker is an empty file created through the file system client, so
    committing costs no Spark job.
    """
    fs, p = _fs_path(spark, f"{folder}/{COMMIT}")
    fs.create(p, True).close()


def publish(spark: SparkSession, folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write ``tables`` to ``folder`` under one commit and return them as read back.

    A folder that is already committed is read and not written again.
    """
    if is_committed(spark, folder):
        return {name: read_table(spark, f"{folder}/{name}") for name in tables}
    written = {name: write_table(df, f"{folder}/{name}") for name, df in tables.items()}
    commit(spark, folder)
    return written
