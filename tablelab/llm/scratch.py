"""Intermediate tables in the cluster's shared checkpoint folder.

Writing a table cuts its lineage and survives lost executors, and unlike ``checkpoint()`` it
computes the table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablelab.session import scratch_path


class Scratch:
    """Tables written during one operator call. ``drop`` deletes tables this object wrote."""

    def __init__(self, df: DataFrame) -> None:
        self.spark = df.sparkSession
        self._paths: dict[int, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(self.spark, name)
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(out)] = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self._paths.pop(id(table), None)
            if path:
                jvm = self.spark._jvm
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
