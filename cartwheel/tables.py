"""Table names, schemas and loading.

The retail tables follow the shop's relational source: departments, categories, products,
customers, retail_orders and order_items.  The movie tables are ratings, users and movies, and
the short messages are one table.  A folder holds one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "departments": T.StructType([
        T.StructField("department_id", T.LongType()),
        T.StructField("department_name", T.StringType()),
    ]),
    "categories": T.StructType([
        T.StructField("category_id", T.LongType()),
        T.StructField("category_department_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_category_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("product_price", MONEY),
        T.StructField("product_image", T.StringType()),
    ]),
    "customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_fname", T.StringType()),
        T.StructField("customer_lname", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("customer_password", T.StringType()),
        T.StructField("customer_street", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("customer_zipcode", T.StringType()),
    ]),
    "retail_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("order_customer_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
    ]),
    "order_items": T.StructType([
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_item_order_id", T.LongType()),
        T.StructField("order_item_product_id", T.LongType()),
        T.StructField("order_item_quantity", T.IntegerType()),
        T.StructField("order_item_subtotal", MONEY),
        T.StructField("order_item_product_price", MONEY),
    ]),
    "ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
    ]),
    "users": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation", T.IntegerType()),
        T.StructField("zipcode", T.StringType()),
    ]),
    "movies": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ]),
    "messages": T.StructType([
        T.StructField("username", T.StringType()),
        T.StructField("tweet", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]),
}

RETAIL_TABLES = ("departments", "categories", "products", "customers", "retail_orders", "order_items")
MOVIE_TABLES = ("ratings", "users", "movies")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Retail:
    """The six retail tables as lazy DataFrames."""

    departments: DataFrame
    categories: DataFrame
    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    items: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Retail":
        return cls(
            departments=read_table(spark, folder, "departments"),
            categories=read_table(spark, folder, "categories"),
            products=read_table(spark, folder, "products"),
            customers=read_table(spark, folder, "customers"),
            orders=read_table(spark, folder, "retail_orders"),
            items=read_table(spark, folder, "order_items"),
        )


@dataclass(frozen=True)
class Movies:
    """The three movie-rating tables as lazy DataFrames."""

    ratings: DataFrame
    users: DataFrame
    movies: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Movies":
        return cls(
            ratings=read_table(spark, folder, "ratings"),
            users=read_table(spark, folder, "users"),
            movies=read_table(spark, folder, "movies"),
        )
