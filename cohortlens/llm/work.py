"""Intermediate tables in the shared work folder.

Jobs of several steps cut their lineage by writing a step's rows as Parquet
under ``spark.checkpoint.dir`` and reading them again, so a lost executor costs
its own tasks and not the steps before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import new_work_folder


class WorkTables:
    """The intermediate tables of one run, each in a folder of its own."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = new_work_folder(spark, purpose)
        self._made: dict[str, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table of this run and return it read back."""
        path = f"{self.root}/{len(self._made):03d}-{name}"
        df.write.parquet(path)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this run wrote and no longer reads."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
