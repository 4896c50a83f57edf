"""Intermediate tables that outlive executors."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from reelframe.session import work_dir

_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once into the shared checkpoint folder and read it back.

    Cuts the lineage and keeps Python stages from running again for each use.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _made[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that stored() made in this run, once nothing is read from them any more."""
    for table in tables:
        if path := _made.pop(table, None):
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
