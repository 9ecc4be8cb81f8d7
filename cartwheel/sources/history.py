"""A dated history of records, kept from full snapshots of a table.

A row of the history says which values a key had, from the first snapshot that shows them (``valid_from``) up to the
first one that doesn't (``valid_to``, null while they last).  Each snapshot adds one folder::

    <root>/2022-01-01_000/ended=true/*.parquet     rows that ended on this day
    <root>/2022-01-01_000/ended=false/*.parquet    all rows that hold after this day

The history is what ended in any finished folder and what holds in the newest.  A snapshot is compared only with the rows
that still hold, so its cost doesn't grow with the age of the history.  A run that was stopped leaves a folder that counts
for nothing, and can be repeated.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.sources.files import exists, list_names


class SnapshotHistory:
    """The history under ``root`` of the columns of ``schema``, its ``key`` among them.  Rows without a key are left out; of
    several rows for one key in a snapshot the largest counts.  One writer at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str):
        self.spark, self.root, self.key, self.columns = spark, root.rstrip("/"), key, schema.names
        self.schema = T.StructType([*schema.fields, T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())])

    def _finished(self) -> dict[str, str]:
        """The folder of each snapshot applied, by day."""
        return {n.split("_")[0]: f"{self.root}/{n}" for n in sorted(list_names(self.spark, self.root)) if exists(self.spark, f"{self.root}/{n}/_SUCCESS")}

    def _rows(self, folders: list[str]) -> DataFrame:
        folders = [f for f in folders if exists(self.spark, f)]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """All rows, past and present."""
        done = self._finished()
        return self._rows([f"{path}/ended=true" for path in done.values()] + [f"{done[max(done)]}/ended=false" for _ in done][:1])

    def apply(self, snapshot: DataFrame, day: datetime.date) -> None:
        """Bring the history up to the snapshot taken on ``day``.  A day that was applied before changes nothing; one that is
        older than the last raises an error, as the rows it would divide are already written."""
        done = self._finished()
        if day.isoformat() in done:
            return
        if done and day.isoformat() < max(done):
            raise ValueError(f"the snapshot of {day} comes after that of {max(done)}")
        values = F.struct(*self.columns)
        new = (snapshot.where(F.col(self.key).isNotNull()).groupBy(F.col(self.key).alias("k")).agg(F.max(values).alias("new")))
        old = self._rows([f"{done[max(done)]}/ended=false"] if done else []).select(F.col(self.key).alias("k"), values.alias("old"), "valid_from")
        same, today = F.col("old").eqNullSafe(F.col("new")), F.lit(day).cast("date")
        row = lambda kind, start, end: F.struct(F.col(kind).alias("v"), start.alias("valid_from"), end.cast("date").alias("valid_to"))
        nothing = F.lit(None)
        rows = F.when(same, F.array(row("old", F.col("valid_from"), nothing))).otherwise(F.array_compact(F.array(
            F.when(F.col("old").isNotNull(), row("old", F.col("valid_from"), today)), F.when(F.col("new").isNotNull(), row("new", today, nothing)))))
        out = (old.join(new, "k", "full").select(F.explode(rows).alias("r")).select("r.v.*", "r.valid_from", "r.valid_to")
               .withColumn("ended", F.col("valid_to").isNotNull()))
        attempt = sum(n.startswith(day.isoformat()) for n in list_names(self.spark, self.root))
        out.write.mode("errorifexists").partitionBy("ended").parquet(f"{self.root}/{day.isoformat()}_{attempt:03d}")
