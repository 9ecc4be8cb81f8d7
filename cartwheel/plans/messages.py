"""Short-message activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import epoch_day
from cartwheel.tables import read_table


def messages_per_user_day(messages: DataFrame) -> DataFrame:
    """Messages per author (as stored; null is one group) and UTC calendar day of the epoch time."""
    return (messages.groupBy("username", epoch_day("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("message_count")))


MESSAGES_PER_USER_DAY_SQL = """
SELECT username, DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day, count(*) AS message_count
FROM messages GROUP BY 1, 2
"""


def messages_per_user_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return messages_per_user_day(read_table(spark, folder, "messages"))
