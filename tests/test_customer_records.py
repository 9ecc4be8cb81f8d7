"""Dated histories from snapshots, and people recognised on a list typed with errors.  All names are made up for the test."""

from __future__ import annotations

import datetime
import random

import pytest

from cartwheel.plans.matching import FIELDS, match_customers
from cartwheel.sources.history import SnapshotHistory

DAYS = [datetime.date(2024, 1, d) for d in range(1, 7)]


def test_history_equals_a_replay(spark, scratch_dir):
    rng = random.Random(3)
    history = SnapshotHistory(spark, f"{scratch_dir}/history", spark.createDataFrame([], "id long, town string, street string").schema, "id")
    assert history.read().collect() == []
    want, holds = [], {}
    for day in DAYS:
        shown = {i: (i, rng.choice(["A", "a", None]), rng.choice(["x", " x"])) for i in range(60) if rng.random() < 0.8}
        table = spark.createDataFrame([*shown.values(), (None, "A", "x")], "id long, town string, street string")
        for _ in range(2):  # a repeated snapshot changes nothing
            history.apply(table.union(table), day)
        for i, (row, since) in list(holds.items()):
            if shown.get(i) != row:
                want.append((*row, since, day))
                del holds[i]
        for i, row in shown.items():
            holds.setdefault(i, (row, day))
    want += [(*row, since, None) for row, since in holds.values()]
    assert sorted(map(str, map(tuple, history.read().collect()))) == sorted(map(str, want))
    with pytest.raises(ValueError):
        history.apply(table, datetime.date(2023, 1, 1))


def test_a_stopped_snapshot_counts_for_nothing(spark, scratch_dir):
    one = spark.createDataFrame([(1, "A")], "id long, town string")
    history = SnapshotHistory(spark, f"{scratch_dir}/stopped", one.schema, "id")
    history.apply(one, DAYS[0])
    # files of a run that never finished
    spark.createDataFrame([(1, "B", DAYS[1], None, False)], "id long, town string, valid_from date, valid_to date, ended boolean").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("ended").parquet(f"{scratch_dir}/stopped/{DAYS[1]}_000")
    assert [tuple(r) for r in history.read().collect()] == [(1, "A", DAYS[0], None)]
    history.apply(one.limit(0), DAYS[1])
    assert [tuple(r) for r in history.read().collect()] == [(1, "A", DAYS[0], DAYS[1])]


def test_customers_are_recognised(spark):
    place = ("Elm 1", "Ayton", "TX", "00123")
    own = [(1, "Mara", "Wexley", *place), (2, "Mark", "Wexley", *place), (3, "Mara", "Wexley", "Oak 9", "Beeton", "NY", "99999"),
           (4, "Tobi", "Olden", "Fir 3", "Ayton", "TX", None), (5, "Tobi", "Olden", "Fir 3", "Ayton", "TX", None), (6, None, None, None, None, None, None),
           (7, "Ines", "Quarry", "Ash 7", "Ceeton", "TX", "55555")]
    listed = [(10, "MARA", "WEXLY", None, *place[1:]),  # a letter missing: the first Mara, not the one in Beeton or Mark
              (11, "MARK", "WEXLEY", *place), (12, "TOBI", "OLDEN", "Fir 3", "Ayton", "TX", None),  # two customers fit equally well
              (13, "LENA", "WEXLEY", *place),  # the same household, another person
              (14, None, None, None, None, None, None), (15, "", " ", "", "", "", ""), (16, "INES", "QUARRY", None, "Ceeton", "TX", None)]
    fields = "customer_fname string, customer_lname string, customer_street string, customer_city string, customer_state string, customer_zipcode string"
    own, listed = spark.createDataFrame(own, f"customer_id long, {fields}"), spark.createDataFrame(listed, f"record_id long, {fields}")
    got = {r.record_id: r.customer_id for r in match_customers(listed, own).collect()}
    assert got == {10: 1, 11: 2, 12: None, 13: None, 14: None, 15: None, 16: 7}
    assert match_customers(listed.limit(0), own).collect() == []
    assert {r.customer_id for r in match_customers(listed, own.limit(0)).collect()} == {None}


def test_keys_travel_without_the_fields(spark, capsys):
    people = spark.createDataFrame([(1, "Mara", "Wexley", "Elm 1", "Ayton", "TX", "00123")], ["customer_id", *FIELDS])
    match_customers(people.withColumnRenamed("customer_id", "record_id"), people).explain()
    kept = [line.rsplit("), [", 1)[1] for line in capsys.readouterr().out.splitlines() if "Generate explode" in line]
    assert len(kept) == 2 and not any("customer_" in columns for columns in kept)
