"""A stored table that takes changes in batches, the highest version of each key winning.

Keys are divided into ranges.  A batch rewrites only the ranges that its keys fall into, into a folder of its own::

    <root>/batch=000003/part=17/*.parquet

The table is the newest finished copy of every range.  Files never change, so readers see whole batches or nothing,
and a batch that was stopped counts for nothing and can be run again.  Versions stay with the rows: applying a batch twice, or an old
version after a newer one, changes nothing.  Superseded copies stay on disk until someone removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.sources.files import exists, list_names


class VersionedTable:
    """The table under ``root`` with the columns of ``schema``, its integral ``key`` and its ``version`` among them.  ``width`` keys
    share a range: small for changes scattered thinly, large for few files.  One writer at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, version: str = "version", width: int = 1_000_000):
        self.spark, self.root, self.schema, self.key, self.version, self.width = spark, root.rstrip("/"), schema, key, version, width

    def _batches(self, finished: bool = True) -> list[str]:
        names = sorted(n for n in list_names(self.spark, self.root) if n.startswith("batch="))
        return [n for n in names if exists(self.spark, f"{self.root}/{n}/_SUCCESS")] if finished else names

    def _newest(self) -> dict[int, str]:
        """The folder that holds the current rows of each range."""
        return {int(part.split("=")[1]): f"{self.root}/{batch}/{part}" for batch in self._batches()
                for part in list_names(self.spark, f"{self.root}/{batch}") if part.startswith("part=")}

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The current rows: one for each key."""
        return self._rows(list(self._newest().values()))

    def merge(self, changes: DataFrame) -> None:
        """Add the rows of ``changes`` whose keys are new and replace those of lower versions, whole.  Of several changes to one key
        the highest version counts, and of repeated versions the largest row."""
        part = F.floor(F.col(self.key) / self.width)
        touched = {row[0] for row in changes.select(part).distinct().collect()}  # range numbers
        if not touched:
            return
        known = self._rows([path for number, path in self._newest().items() if number in touched])
        best = (known.unionByName(changes.select(self.schema.names)).groupBy(self.key)
                .agg(F.max(F.struct(self.version, F.struct(*self.schema.names).alias("row"))).alias("best")).select("best.row.*"))
        batch = max((int(n.split("=")[1]) for n in self._batches(finished=False)), default=0) + 1
        best.withColumn("part", part).hint("rebalance", "part").write.mode("errorifexists").partitionBy("part").parquet(f"{self.root}/batch={batch:09d}")
