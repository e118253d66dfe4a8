"""Small file-system helpers through Hadoop's FileSystem, so any store works."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the calling job created in this run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def append_row(spark: SparkSession, path: str, **values: Column) -> None:
    """Append one row to a small bookkeeping table."""
    row = spark.range(0, 1, 1, 1).select(*[value.alias(name) for name, value in values.items()])
    row.write.mode("append").parquet(path)
