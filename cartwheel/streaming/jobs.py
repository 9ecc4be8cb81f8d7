"""Streaming jobs.  Each ``start_*`` function starts a query that reads new files of a folder and
keeps its result current; progress lives in ``checkpoint``, so a stopped query restarted with the
same checkpoint neither loses nor repeats rows.  Each ``read_*`` function reads the current result.

Sinks that are not plain appends write through ``foreachBatch`` into one folder per micro-batch id,
overwriting that folder: a micro-batch replayed after a failure rewrites the same folder, so the
output stays exactly-once.
"""

from __future__ import annotations

from functools import reduce
from heapq import nlargest
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.columns import money_from_cents, order_day, to_cents
from cartwheel.sources import avro as avro_io
from cartwheel.tables import SCHEMAS

FRAUD_STATUS = "SUSPECTED_FRAUD"
#: Neighbouring order ids that are looked up together among saved rows, and the number of their last block.
IDS_PER_BLOCK, LAST_BLOCK = 10_000, 100_000


def _trigger(writer, once: bool, interval: str):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)


def _start(spark: SparkSession, writer, once: bool, interval: str, state_partitions: int | None) -> StreamingQuery:
    """Start a query.  ``state_partitions`` sets the number of state-store partitions; a stream
    fixes it in its checkpoint at the first start (size it to the state, not to one batch).  The
    query keeps its own copy of the session settings, so the session's value is restored at once.
    """
    key = "spark.sql.shuffle.partitions"
    if state_partitions is None:
        return _trigger(writer, once, interval).start()
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return _trigger(writer, once, interval).start()
    finally:
        spark.conf.set(key, before)


# New files taken per micro-batch: large enough to keep a cluster busy, small enough to bound a
# micro-batch after a backlog.
MAX_FILES_PER_BATCH = 100


def read_stream(spark: SparkSession, name: str, path: str, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """New Parquet files of table ``name`` arriving in ``path``, ``max_files`` per micro-batch."""
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", str(max_files)).parquet(path)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def _committed_paths(spark: SparkSession, root: str) -> dict[int, str]:
    """The per-batch folders whose write was committed, by batch id; half-written ones are left out."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/batch=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern) or []
    folders = [f.getPath().getParent() for f in found]
    return {int(f.getName().removeprefix("batch=")): f.toString() for f in folders}


def _committed_batches(spark: SparkSession, root: str) -> DataFrame:
    """All committed per-batch folders of a ``foreachBatch`` output (the ``batch`` column kept)."""
    return spark.read.option("basePath", root).parquet(*_committed_paths(spark, root).values())


# Orders per status -------------------------------------------------------------------------

def start_order_status_counts(spark: SparkSession, orders_path: str, output: str, checkpoint: str,
                              once: bool = True, interval: str = "1 minute",
                              max_files: int = MAX_FILES_PER_BATCH,
        state_partitions: int | None = None) -> StreamingQuery:
    """Running number of orders per status as stored (nulls one group).

    The counts are streaming state (one row per status); each micro-batch writes the whole, small,
    result as a new version ``batch=<id>``, and readers take the newest version.
    """
    counts = read_stream(spark, "retail_orders", orders_path, max_files).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("order_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(output, batch_id))

    w = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(spark, w, once, interval, state_partitions)


def read_order_status_counts(spark: SparkSession, output: str) -> DataFrame:
    return newest_version(spark, output).drop("batch")


def newest_version(spark: SparkSession, output: str) -> DataFrame:
    """The rows of the newest committed ``batch=<id>`` version under ``output``; only that one is read."""
    versions = _committed_paths(spark, output)
    return spark.read.option("basePath", output).parquet(versions[max(versions)])


# Fraud alerts ------------------------------------------------------------------------------

def fraud_alerts(orders: DataFrame, customers: DataFrame, status: str = FRAUD_STATUS) -> DataFrame:
    """One alert per order flagged exactly ``status``, with the customer's names (null if unknown)."""
    flagged = orders.where(F.col("order_status") == F.lit(status)).select(
        "order_id", "order_customer_id", order_day("order_date").alias("order_date"))
    names = customers.select(F.col("customer_id").alias("order_customer_id"), "customer_fname", "customer_lname")
    return flagged.join(names, "order_customer_id", "left").select(
        "order_id", "order_customer_id", "order_date", "customer_fname", "customer_lname")


def start_fraud_alerts(spark: SparkSession, orders_path: str, customers: DataFrame, output: str, checkpoint: str,
                       once: bool = True, interval: str = "1 minute",
                       max_files: int = MAX_FILES_PER_BATCH,
        state_partitions: int | None = None) -> StreamingQuery:
    """Append an alert row to a Parquet table for every flagged order as orders arrive.

    The customers are a static table joined to the stream; the file sink records committed files
    in its own log, so readers never see a half-written micro-batch.
    """
    alerts = fraud_alerts(read_stream(spark, "retail_orders", orders_path, max_files), customers)
    w = alerts.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint) \
        .option("path", output)
    return _start(spark, w, once, interval, state_partitions)


def read_fraud_alerts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)


# Hourly movie ratings ----------------------------------------------------------------------

def start_hourly_movie_ratings(spark: SparkSession, ratings_path: str, output: str, checkpoint: str,
                               once: bool = True, interval: str = "1 minute", max_files: int = MAX_FILES_PER_BATCH,
        state_partitions: int | None = None) -> StreamingQuery:
    """Hourly rating count and rating sum per movie in event time.

    Counts and sums add up, so the stream keeps no state: each micro-batch writes those of its own
    ratings under its id, replacing what a replay would write, and readers add the batches.  A
    rating counts in its own hour however late it arrives.
    """
    ratings = read_stream(spark, "ratings", ratings_path, max_files).where(F.col("timestamp").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        seconds = F.col("timestamp").cast("bigint")
        (batch.groupBy("movie_id", (seconds - F.pmod(seconds, F.lit(3600))).alias("window_start"))
         .agg(F.count(F.lit(1)).alias("rating_count"), F.sum(F.col("rating").cast("bigint")).alias("rating_sum"))
         .write.mode("overwrite").parquet(_batch_path(output, batch_id)))

    w = ratings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(spark, w, once, interval, state_partitions)


def read_hourly_movie_ratings(spark: SparkSession, output: str) -> DataFrame:
    hours = _committed_batches(spark, output).groupBy("movie_id", "window_start").agg(
        F.sum("rating_count").alias("rating_count"), F.sum("rating_sum").alias("rating_sum"))
    return hours.select("movie_id", "window_start", "rating_count",
                        (F.col("rating_sum") / F.col("rating_count")).cast("double").alias("mean_rating"))


# Messages to Avro --------------------------------------------------------------------------

def start_messages_to_avro(spark: SparkSession, input_path: str, output: str, quarantine: str, checkpoint: str,
                           codec: str = "snappy", once: bool = True, interval: str = "1 minute",
                           max_files: int = MAX_FILES_PER_BATCH,
        state_partitions: int | None = None) -> StreamingQuery:
    """Encode arriving JSON-line files into Avro records; lines breaking the schema go unchanged to
    the quarantine folder as text.  Each micro-batch writes one Avro folder and one quarantine folder."""
    lines = spark.readStream.option("maxFilesPerTrigger", str(max_files)).text(input_path, lineSep="\n")

    def write(batch: DataFrame, batch_id: int) -> None:
        # two sinks read the same micro-batch: parse it once
        checked = avro_io.validate_json_lines(batch, avro_io.MESSAGE_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # a replayed micro-batch rewrites its own folders
            avro_io.write_avro(checked.where(F.col("valid")).select("record.*"), _batch_path(output, batch_id),
                               avro_io.MESSAGE_SCHEMA, codec, mode="overwrite")
            (checked.where(~F.col("valid")).select(F.col("line").alias("value"))
             .write.mode("overwrite").text(_batch_path(quarantine, batch_id)))
        finally:
            checked.unpersist()

    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(spark, w, once, interval, state_partitions)


def read_messages_avro(spark: SparkSession, output: str) -> DataFrame:
    """The messages of all committed micro-batches."""
    records = spark.read.format(avro_io.AVRO).load(list(_committed_paths(spark, output).values()))
    return records.select("username", "tweet", "timestamp")


# Revenue by day from two streams ----------------------------------------------------------

def new_revenue(rows: DataFrame) -> DataFrame:
    """What the ``new`` ones among order and line rows add to each day: ``cents`` of lines that now have their order, and
    ``order_count`` of orders that now have a line."""
    cents = F.coalesce(F.col("cents"), F.lit(0)).cast("decimal(38,0)")
    lines = rows.where("is_line").groupBy("order_id").agg(
        F.sum(cents).alias("all_cents"), F.sum(F.when(F.col("new"), cents)).alias("new_cents"), F.every("new").alias("first_lines"))
    orders = rows.where("NOT is_line").select("order_id", "order_date", "new")
    # an earlier order has had its earlier lines counted; without new lines nothing changes
    matched = orders.join(lines, "order_id").where(F.col("new") | F.col("new_cents").isNotNull())
    return matched.groupBy("order_date").agg(
        F.sum(F.when(F.col("new"), F.col("all_cents")).otherwise(F.col("new_cents"))).cast("decimal(38,0)").alias("cents"),
        F.sum((F.col("new") | F.col("first_lines")).cast("int")).alias("order_count"))


def id_block(key: str) -> Column:
    """The number of the block of ``IDS_PER_BLOCK`` neighbouring ids that holds ``key``; the first and the last block hold all beyond."""
    return F.least(F.greatest(F.floor(F.col(key) / IDS_PER_BLOCK), F.lit(0)), F.lit(LAST_BLOCK))


def near(key: str, low: int | None, high: int | None, blocks: list[int], most: int = 20) -> Column:
    """Whether ``key`` lies between ``low`` and ``high`` and, roughly, in one of ``blocks``.

    The blocks become at most ``most`` ranges, which a Parquet scan can look up in its statistics: the widest gaps between
    them are left out, narrower ones are not."""
    blocks = sorted(blocks)
    gaps = {(a, b): b - a for a, b in zip(blocks, blocks[1:]) if b - a > 1}
    left_out = sorted(nlargest(most - 1, gaps, key=gaps.get))
    starts = [low, *[b * IDS_PER_BLOCK for _, b in left_out]]
    ends = [*[(a + 1) * IDS_PER_BLOCK - 1 for a, _ in left_out], high]
    return reduce(or_, [F.col(key).between(start, end) for start, end in zip(starts, ends)])


def start_revenue_by_day(spark: SparkSession, orders_path: str, items_path: str, output: str, checkpoint: str,
                         once: bool = True, interval: str = "1 minute",
                         max_files: int = MAX_FILES_PER_BATCH,
        state_partitions: int | None = None) -> StreamingQuery:
    """Keep a day table of revenue and orders with lines current while orders and lines arrive as
    two streams.

    A line may precede its order by any amount, so every row is kept: each micro-batch saves its own,
    sorted by order id, under ``rows/batch=<id>`` and is matched with the saved ones near its order ids,
    which Parquet finds by its statistics.  Memory holds no earlier rows.  An order counts once, with its
    first line.  Every micro-batch writes a new version of the day table under ``days/batch=<id>``:
    the newest committed version before it plus its own part, one row per day.  A replay replaces
    its own rows and version, so a restart after a failure leaves no double count.
    """
    orders = read_stream(spark, "retail_orders", orders_path, max_files).select(
        F.lit(False).alias("is_line"), "order_id", order_day("order_date").alias("order_date"), F.lit(None).cast("bigint").alias("cents"))
    items = read_stream(spark, "order_items", items_path, max_files).select(
        F.lit(True).alias("is_line"), F.col("order_item_order_id").alias("order_id"), F.lit(None).cast("date").alias("order_date"),
        to_cents("order_item_subtotal").alias("cents"))
    events = orders.unionByName(items)
    root = output.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own, seen = _batch_path(f"{root}/rows", batch_id), Observation()
        # a few far-off ids, of late or lost orders, must not make it read all that lies between
        ids = (F.min("order_id").alias("low"), F.max("order_id").alias("high"), F.collect_set("_block").alias("blocks"))
        (batch.withColumn("_block", id_block("order_id")).observe(seen, *ids).drop("_block")
         .sortWithinPartitions("order_id").write.mode("overwrite").parquet(own))
        read = lambda *paths: spark.read.schema(batch.schema).parquet(*paths)
        rows = read(own).withColumn("new", F.lit(True))
        if saved := [path for k, path in _committed_paths(spark, f"{root}/rows").items() if k < batch_id]:
            rows = rows.unionByName(read(*saved).where(near("order_id", **seen.get)).withColumn("new", F.lit(False)))
        added = new_revenue(rows)
        earlier = {k: path for k, path in _committed_paths(spark, f"{root}/days").items() if k < batch_id}
        if earlier:
            before = spark.read.parquet(earlier[max(earlier)])
            added = (before.unionByName(added).groupBy("order_date")
                     .agg(F.sum("cents").alias("cents"), F.sum("order_count").alias("order_count")))
        added.write.mode("overwrite").parquet(_batch_path(f"{root}/days", batch_id))

    w = events.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(spark, w, once, interval, state_partitions)


def read_revenue_by_day(spark: SparkSession, output: str) -> DataFrame:
    """The newest version of the day table: exact revenue and orders with matched lines per day."""
    return (newest_version(spark, f"{output.rstrip('/')}/days")
            .select("order_date", money_from_cents("cents").alias("revenue"), F.col("order_count").cast("bigint")))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
