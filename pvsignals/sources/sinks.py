"""Writers for datasets and signals.

Datasets are written as Parquet.  A run that makes one snapshot year or one model replaces
just that partition, also when it has no rows for it now, and leaves the others as they are.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir


def write_dataset(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                  replace: str = "partitions") -> None:
    """Write ``df`` as Parquet at ``path``.

    ``replace="partitions"`` overwrites only the partitions present in ``df`` (dynamic
    partition overwrite); ``replace="all"`` replaces the whole dataset.
    """
    writer = df.write.format("parquet").mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if replace == "partitions":
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def write_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Make the rows of ``df`` the whole partition ``column = value`` of the dataset at ``path``.

    Rows that an earlier run left there go even if ``df`` is empty; other partitions' files
    are not touched.
    """
    df.where(F.col(column) == value).drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def dataset_dir(spark: SparkSession, name: str, root: str) -> str:
    """The one place of a dataset made from the tables under ``root``."""
    return f"{shared_dir(spark)}/pvsignals/datasets/{name}-{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset written by :func:`write_dataset` (partition columns included)."""
    return spark.read.parquet(path)


def write_signals(df: DataFrame, path: str, model: str) -> None:
    """Write one model's signals ``(event, soc1, model, probability, signal)``, replacing its earlier ones."""
    write_partition(df, path, "model", model)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of partition ``column`` present directly under ``path`` (``column=value`` dirs)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    prefix = column + "="
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return out
