"""The difference of two tables, row by row."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Rows of a table that one task counts at a time: it holds each different one in memory.
ROWS_PER_TASK = 500_000
#: Key ranges of a table at most, however large it is, as the numbers of the differing ones are broadcast; and the keys of a range at least.
MAX_RANGES, MIN_WIDTH = 1_000_000, 16


def differing_rows(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Rows that one table holds more often than the other: ``side`` ('missing' from the copy, or 'extra' in it), ``times`` and the
    ``row``.

    Rows are equal when all columns are, null to null, and count as often as they occur.  Both tables are counted in
    one aggregation, so equal rows meet without a join, and often repeated ones are summed before the shuffle.
    """
    if sorted(source.columns) != sorted(copy.columns):
        raise ValueError(f"the tables have different columns: {source.columns} and {copy.columns}")
    row = lambda df, times: df.select(F.struct(*source.columns).alias("row"), F.lit(times).cast("bigint").alias("times"))
    more = row(source, 1).union(row(copy, -1)).groupBy("row").agg(F.sum("times").alias("times")).where(F.col("times") != 0)
    return more.select(F.when(F.col("times") > 0, "missing").otherwise("extra").alias("side"), F.abs("times").alias("times"), "row")


def in_differing_ranges(source: DataFrame, copy: DataFrame, source_rows: int) -> tuple[DataFrame, DataFrame]:
    """The rows of both tables without those key ranges that hold the same rows in both, so that only the rest is shuffled whole.

    A range holds neighbouring values of the first column.  It is the same when both tables have as many rows in it and the
    same sum of 64-bit row hashes; by chance that happens to different rows once in 2^64 ranges.  Tables without an integer in the
    first column, or with nested columns, whose hashes leave out nulls, come back as they are.
    """
    types = [f.dataType for f in source.schema.fields]
    if (not isinstance(types[0], T.IntegralType) or any(isinstance(t, (T.ArrayType, T.MapType, T.StructType)) for t in types)
            or source.dtypes != copy.select(source.columns).dtypes):
        return source, copy
    key, width = source.columns[0], max(MIN_WIDTH, -(-source_rows // MAX_RANGES))

    def key_range() -> Column:
        return F.coalesce(F.pmod(F.floor(F.col(key) / width), F.lit(MAX_RANGES)), F.lit(-1))

    def hashed(df: DataFrame, times: int) -> DataFrame:
        # a hash passes over nulls, so it also takes which columns are null
        row_hash = F.xxhash64(*source.columns, *[F.col(c).isNull() for c in source.columns])
        return df.select(key_range().alias("_range"), F.lit(times).alias("times"), (row_hash.cast("decimal(20,0)") * times).alias("hash"))

    differing = (hashed(source, 1).union(hashed(copy, -1)).groupBy("_range").agg(F.sum("times").alias("times"), F.sum("hash").alias("hash"))
                 .where("times != 0 OR hash != 0").select("_range"))
    return tuple(df.join(F.broadcast(differing), key_range() == differing["_range"], "left_semi") for df in (source, copy))


def compare_tables(pairs: Mapping[str, tuple[DataFrame, DataFrame]], differences: str) -> DataFrame:
    """Compare each (source, copy) of ``pairs`` and write its differing rows as Parquet to the new folder ``differences/<name>``.
    Returns ``table_name``, ``source_rows``, ``copy_rows``, ``missing_rows`` and ``extra_rows``, which are 0 for a faultless copy."""
    out = []
    for name, (source, copy) in pairs.items():
        path = f"{differences.rstrip('/')}/{name}"
        spark, source_rows = source.sparkSession, source.count()
        found = differing_rows(*in_differing_ranges(source, copy, source_rows) if source_rows > ROWS_PER_TASK else (source, copy))
        partitions = spark.conf.get("spark.sql.shuffle.partitions")
        # more partitions for a larger table, so that a task's share stays the same
        spark.conf.set("spark.sql.shuffle.partitions", str(max(int(partitions), -(-source_rows // ROWS_PER_TASK))))
        try:
            found.write.mode("errorifexists").parquet(path)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
        total = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col("times"))), F.lit(0)).alias(f"{side}_rows")
        # the copy is the source without the missing and with the extra rows, so it needn't be counted
        copy_rows = F.lit(source_rows).cast("bigint") - F.col("missing_rows") + F.col("extra_rows")
        out.append(spark.read.schema(found.schema).parquet(path).agg(total("missing"), total("extra"))
                   .select(F.lit(name).alias("table_name"), F.lit(source_rows).cast("bigint").alias("source_rows"), copy_rows.alias("copy_rows"), "missing_rows", "extra_rows"))
    return reduce(DataFrame.unionByName, out)
