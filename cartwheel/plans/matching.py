"""Recognise known customers on a list that has no shared key and was typed with errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIELDS = ("customer_fname", "customer_lname", "customer_street", "customer_city", "customer_state", "customer_zipcode")
#: What an equal and a different value say about two records being one person; a missing value says nothing.
WEIGHTS = {"customer_fname": (3, -4), "customer_lname": (3, -6), "customer_street": (5, -3), "customer_city": (1, -2), "customer_state": (1, -2),
           "customer_zipcode": (4, -3)}
#: A last name that differs by one letter.
TYPED_WRONG = 2
ENOUGH = 7


def spellings(name: Column) -> Column:
    """The name, and the name without each one of its letters: names that differ by one letter share a spelling."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))
    return F.when(F.length(name) > 1, F.array_union(F.array(name), shorter)).otherwise(F.array(name))


def _cleaned(people: DataFrame, record: str) -> DataFrame:
    """The fields in capitals, null where blank, and a ``row`` number made from the content."""
    clean = people.select(record, *[F.nullif(F.upper(F.trim(c)), F.lit("")).alias(c) for c in FIELDS])
    return clean.withColumn("row", F.xxhash64(record, *[F.coalesce(c, F.lit("")) for c in FIELDS]))


def _keys(clean: DataFrame, row: str) -> DataFrame:
    """Each key under which a row can be met: a place together with a spelling of the last name, or with the first."""
    first, last, street, city, state, postcode = (F.col(c) for c in FIELDS)
    # xxhash64 passes over nulls, so a key that lacks a part is left out; a whole town is shared by many, so it takes both names
    key = lambda number, *parts: F.when(F.concat(*parts).isNotNull(), F.xxhash64(F.lit(number), *parts))
    names = F.coalesce(spellings(last), F.array().cast("array<string>"))
    keys = F.concat(F.transform(names, lambda n: key(1, n, postcode)), F.transform(names, lambda n: key(2, n, first, city, state)),
                    F.array(key(3, first, street), key(4, first, postcode)))
    return clean.select(F.col("row").alias(row), F.explode(F.array_distinct(F.array_compact(keys))).alias("key"))


def evidence() -> Column:
    """How much speaks for the sides ``a`` and ``b`` being one person."""
    total = F.lit(0)
    for field, (equal, different) in WEIGHTS.items():
        a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
        near = F.when(F.levenshtein(a, b, 1) == 1, TYPED_WRONG) if field == "customer_lname" else F.lit(None)
        total += F.when(a.isNull() | b.isNull(), 0).when(a == b, equal).otherwise(F.coalesce(near, F.lit(different)))
    return total


def match_customers(listed: DataFrame, customers: DataFrame) -> DataFrame:
    """For each ``record_id`` of ``listed`` the ``customer_id`` of the same person, or null.

    Both tables have the name and address columns of ``customers``.  Pairs are compared only where they share a key of names
    and place, never across whole tables.  A pair needs enough evidence and must be the best one for both sides; a record that
    fits two customers equally well gets none.
    """
    a, b = _cleaned(listed, "record_id"), _cleaned(customers, "customer_id")
    # a person has many keys, so only row numbers travel with them; the fields are fetched once for each pair
    # (merged, not broadcast: Spark expects the keys to be no larger than the people, and they are many times as many)
    met = _keys(a, "a_row").join(_keys(b, "b_row").hint("merge"), "key").select("a_row", "b_row").distinct()
    pairs = (met.join(a.alias("a"), F.col("a_row") == F.col("a.row")).join(b.alias("b"), F.col("b_row") == F.col("b.row"))
             .select("a.record_id", "b.customer_id", evidence().alias("score")).where(F.col("score") >= ENOUGH).distinct())

    def clear(one: str, other: str) -> Column:
        """Whether the pair holds the best ``other`` for its ``one``, and no second one is equally good."""
        by = Window.partitionBy(one)
        largest, smallest = F.max(F.struct("score", other)).over(by), F.max(F.struct("score", (-F.col(other)).alias(other))).over(by)
        return (F.struct("score", other) == largest) & (largest[other] == -smallest[other])

    found = (pairs.withColumn("for_record", clear("record_id", "customer_id")).withColumn("for_customer", clear("customer_id", "record_id"))
             .where("for_record AND for_customer").select("record_id", "customer_id"))
    return listed.select("record_id").join(found, "record_id", "left")
