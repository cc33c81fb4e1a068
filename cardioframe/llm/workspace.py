"""Intermediate tables of one run of an operator."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from cardioframe.session import job_folder


class Workspace:
    """Tables in a new folder that all executors share.

    Reading a written table back cuts the lineage, so what a lost executor held is read
    again and not worked out anew.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder, self._made = spark, job_folder(spark, name), set()

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Writes a table and returns it as read back."""
        path = f"{self._folder}/{name}"
        # The plan of the step before is out of use only now.
        self.release()
        df.write.parquet(path)
        self._made.add(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Lets executors delete the shuffle files of finished steps, which they keep until the driver has let go of the plans."""
        gc.collect()
        self._spark._jvm.System.gc()

    def drop(self, *names: str) -> None:
        """Deletes tables written here that no later result reads."""
        for path in [f"{self._folder}/{name}" for name in names]:
            if path in self._made:
                self._made.remove(path)
                target = self._spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(target, True)
