"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.workspace import fresh_folder


class Stored:
    """A table written to the shared folder, which cuts its lineage and survives lost executors."""

    def __init__(self, df: DataFrame, name: str):
        self._spark = df.sparkSession
        self.path = fresh_folder(self._spark, name)
        df.write.parquet(self.path)
        self.df = self._spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        """Delete the table's folder, made by this object, once no later step reads it."""
        jvm = self._spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
