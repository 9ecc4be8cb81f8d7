"""Weekly demand per product: history and forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import order_day
from cartwheel.tables import Retail

#: The first Monday to forecast, and for how many weeks.
FORECAST_START, FORECAST_WEEKS = dt.date(2022, 9, 5), 25
#: After so many weeks sales go through the same seasons again.
YEAR = 52


def weekly_units(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``product_id``, ``week_start`` (a Monday) and ``units`` for the weeks in which a product sold.  Copies of lines count, lines
    without an order don't."""
    weeks = orders.select("order_id", F.date_trunc("week", order_day("order_date")).cast("date").alias("week_start"))
    lines = items.select(F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id"), "order_item_quantity")
    return lines.join(weeks, "order_id").groupBy("product_id", "week_start").agg(F.sum("order_item_quantity").alias("units"))


def shop_forecast(sold: dict[dt.date, int], start: dt.date, weeks: int) -> list[tuple[dt.date, float]]:
    """Units that the whole shop will sell in each of the ``weeks`` from ``start`` on: those of the same week a year before, times
    the growth of the last half year over the half year a year earlier.  Where a year before is unknown, the weekly mean."""
    week = lambda n: start + dt.timedelta(weeks=n)
    total = lambda first, last: sum(sold.get(week(n), 0) for n in range(first, last))
    recent, earlier = total(-YEAR // 2, 0), total(-YEAR - YEAR // 2, -YEAR)
    growth = recent / earlier if earlier else 1.0
    mean = sum(sold.values()) / ((start - min(sold)).days / 7) if sold else 0.0
    return [(week(n), sold[week(n - YEAR)] * growth if week(n - YEAR) in sold else mean) for n in range(weeks)]


def forecast_product_demand(orders: DataFrame, items: DataFrame, start: dt.date = FORECAST_START, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """The units of each product sold before ``start`` in each of the following ``weeks``, and their forecast: the product's share of
    all units so far in what the shop is expected to sell.

    Single products sell too little to show a season or a trend of their own; their shares are steady.  Only orders of days
    before ``start`` are learned from.  The shop's weekly totals, one row for each week of the calendar, are all that is
    gathered in one place.  Weeks without sales have zero units.
    """
    weekly = weekly_units(orders, items).checkpoint()  # read for the totals, the shares and the actual sales
    past = weekly.where(F.col("week_start") < F.lit(start))
    sold = {row["week_start"]: int(row["units"]) for row in past.groupBy("week_start").agg(F.sum("units").alias("units")).collect()}
    coming = F.array(*[F.struct(F.lit(week).alias("week_start"), F.lit(float(units)).alias("shop")) for week, units in shop_forecast(sold, start, weeks)])
    share = F.try_divide(F.sum("units").cast("double"), F.lit(float(sum(sold.values()))))
    products = past.groupBy("product_id").agg(F.coalesce(share, F.lit(0.0)).alias("share")).select("product_id", "share", F.inline(coming))
    return (products.join(weekly, ["product_id", "week_start"], "left")
            .select("product_id", "week_start", F.coalesce("units", F.lit(0)).alias("units"), F.greatest(F.col("share") * F.col("shop"), F.lit(0.0)).alias("forecast")))


def forecast_product_demand_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return forecast_product_demand(t.orders, t.items)
