"""Streaming jobs over small files dropped in two waves, restarted from the checkpoint between
them; the final results must equal the batch jobs on the same rows."""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.plans import orders as order_jobs
from cartwheel.plans import revenue
from cartwheel.streaming import jobs
from cartwheel.tables import SCHEMAS
from tests.helpers import assert_same_rows


def fresh(root, name):
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:8]}")


def orders_rows():
    statuses = ["COMPLETE", "SUSPECTED_FRAUD", "suspected_fraud", None, "SUSPECTED_FRAUD "]
    return [(i, f"2022-0{1 + i % 3}-{10 + i % 7} 00:00:00.0", i % 4, statuses[i % 5]) for i in range(1, 41)]


def items_rows():
    return [(i, 1 + i % 45, i % 6, 1, Decimal(f"{i}.25"), Decimal(f"{i}.25")) for i in range(1, 81)] + \
        [(3, 4, 3 % 6, 1, Decimal("3.25"), Decimal("3.25"))]


def drop(spark, rows, name, path):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(path)


def test_status_counts_and_fraud_alerts_survive_a_restart(spark, scratch_dir):
    root = fresh(scratch_dir, "orders")
    rows = orders_rows()
    # a made-up customer for the test
    customers = spark.createDataFrame([(1, "Ann", "Lee", "X", "X", None, "c", "TX", None)], SCHEMAS["customers"])
    for wave in (rows[:15], rows[15:]):
        drop(spark, wave, "retail_orders", root + "/in")
        jobs.run_to_end(jobs.start_order_status_counts(spark, root + "/in", root + "/counts", root + "/cp1"))
        jobs.run_to_end(jobs.start_fraud_alerts(spark, root + "/in", customers, root + "/alerts", root + "/cp2"))
    batch = order_jobs.order_count_by_status(spark.createDataFrame(rows, SCHEMAS["retail_orders"]))
    assert_same_rows([tuple(r) for r in jobs.read_order_status_counts(spark, root + "/counts").collect()],
                     [tuple(r) for r in batch.collect()])
    alerts = jobs.read_fraud_alerts(spark, root + "/alerts").collect()
    flagged = [r for r in rows if r[3] == "SUSPECTED_FRAUD"]
    assert sorted(a.order_id for a in alerts) == sorted(r[0] for r in flagged)
    assert {a.order_id: a.customer_fname for a in alerts if a.order_customer_id == 1} == \
        {r[0]: "Ann" for r in flagged if r[2] == 1}


def test_revenue_by_day_from_two_streams_equals_the_batch_job(spark, scratch_dir):
    root = fresh(scratch_dir, "revenue")
    o, i = orders_rows(), items_rows()
    drop(spark, i[:50], "order_items", root + "/items")
    drop(spark, o[:10], "retail_orders", root + "/orders")
    jobs.run_to_end(jobs.start_revenue_by_day(spark, root + "/orders", root + "/items", root + "/out", root + "/cp"))
    drop(spark, o[10:], "retail_orders", root + "/orders")
    drop(spark, i[50:], "order_items", root + "/items")
    jobs.run_to_end(jobs.start_revenue_by_day(spark, root + "/orders", root + "/items", root + "/out", root + "/cp"))
    want = revenue.revenue_by_day(spark.createDataFrame(o, SCHEMAS["retail_orders"]),
                                  spark.createDataFrame(i, SCHEMAS["order_items"]))
    assert_same_rows([tuple(r) for r in jobs.read_revenue_by_day(spark, root + "/out").collect()],
                     [tuple(r) for r in want.collect()])


def test_revenue_stream_holds_no_rows_in_memory(spark, scratch_dir):
    root = fresh(scratch_dir, "stateless")
    # lines before their order, an order before its lines, and one that gets more lines later
    waves = [([(1, "2022-01-01", 1, None), (3, "2022-01-02", 1, None)], [(1, 1, 1, 1, Decimal("1.10"), None), (2, 2, 1, 1, Decimal("2.20"), None)]),
             ([(2, "2022-01-01", 1, None)], [(3, 1, 1, 1, Decimal("4.40"), None), (4, 3, 1, 1, Decimal("8.80"), None), (5, 9, 1, 1, Decimal("1.00"), None)])]
    for orders, items in waves:
        drop(spark, orders, "retail_orders", root + "/orders")
        drop(spark, items, "order_items", root + "/items")
        query = jobs.start_revenue_by_day(spark, root + "/orders", root + "/items", root + "/out", root + "/cp")
        jobs.run_to_end(query)
        assert query.lastProgress.stateOperators == []
    assert sorted((str(r.order_date), r.revenue, r.order_count) for r in jobs.read_revenue_by_day(spark, root + "/out").collect()) == [
        ("2022-01-01", Decimal("7.70"), 2), ("2022-01-02", Decimal("8.80"), 1)]


def test_far_off_ids_do_not_widen_the_search_among_saved_rows(spark):
    def searched(ids, probe):
        batch = spark.createDataFrame([(i,) for i in ids], "order_id long")
        seen = batch.agg(F.min("order_id").alias("low"), F.max("order_id").alias("high"), F.collect_set(jobs.id_block("order_id")).alias("blocks")).first()
        saved = spark.createDataFrame([(i,) for i in probe], "order_id long")
        return {r.order_id for r in saved.where(jobs.near("order_id", **seen.asDict())).collect()}

    # two orders that come late or never
    batch = [7, *range(400_000, 450_000, 500), 2_400_001]
    assert searched(batch, [*batch, 8, 300_000, 1_000_000, 2_000_000, 3_000_000, None]) == {*batch, 8}
    # ids beyond the first and the last block, and more gaps than ranges
    batch = [-10**15, -1, 10**9 - 1, 10**9, 10**15, None, *[k * k * 20_000 for k in range(60)]]
    found = searched(batch, [*batch, -10**16, 10**16, 59 * 59 * 20_000 - 1_000_000])
    assert found == {i for i in batch if i is not None}
    assert searched([None], [None, 1]) == searched([], [1]) == set()


def test_revenue_stream_matches_scattered_and_repeated_orders(spark, scratch_dir):
    root = fresh(scratch_dir, "scattered")
    money = Decimal("1.50")
    ids = [-5, 3, 15_000, 2_000_000, 10**9 + 1, 10**15]
    orders = [(i, f"2022-01-0{1 + k} 00:00:00.0", 1, None) for k, i in enumerate(ids)]
    lines = [(k, i, 1, 1, money, money) for k, i in enumerate([*ids, *ids, 77])]
    # the last order comes once more, after its lines
    for some_orders, some_lines in ((orders[::2], lines[:5]), (orders[1::2], lines[5:9]), (orders[-1:], lines[9:])):
        drop(spark, some_orders, "retail_orders", root + "/orders")
        drop(spark, some_lines, "order_items", root + "/items")
        jobs.run_to_end(jobs.start_revenue_by_day(spark, root + "/orders", root + "/items", root + "/out", root + "/cp"))
    assert sorted((r.order_date.day, r.revenue, r.order_count) for r in jobs.read_revenue_by_day(spark, root + "/out").collect()) == [
        *[(k, 2 * money, 1) for k in range(1, 6)], (6, 4 * money, 2)]
    for path in spark.read.parquet(root + "/out/rows/batch=0").inputFiles():
        found = [r.order_id for r in spark.read.parquet(path).collect()]
        assert found == sorted(found)


def test_hourly_ratings_count_late_rows_in_their_own_hour(spark, scratch_dir):
    root = fresh(scratch_dir, "ratings")
    base = 1_650_000_000
    first = [(1, 10, 4, str(base + 60 * k)) for k in range(5)] + [(2, 10, 2, None)]
    second = [(3, 10, 5, str(base + 20 * 86400)), (4, 10, 1, str(base + 120)), (4, 11, 3, str(base + 3600 * 5)),
              (5, 12, 2, str(base - 400 * 86400))]
    for wave in (first, second):
        drop(spark, wave, "ratings", root + "/in")
        jobs.run_to_end(jobs.start_hourly_movie_ratings(spark, root + "/in", root + "/out", root + "/cp"))
    got = {(r.movie_id, r.window_start): (r.rating_count, r.mean_rating)
           for r in jobs.read_hourly_movie_ratings(spark, root + "/out").collect()}
    hour = base // 3600 * 3600
    assert got == {(10, hour): (6, 21 / 6), (10, (base + 20 * 86400) // 3600 * 3600): (1, 5.0),
                   (11, (base + 3600 * 5) // 3600 * 3600): (1, 3.0), (12, (base - 400 * 86400) // 3600 * 3600): (1, 2.0)}


def test_half_written_versions_are_ignored(spark, scratch_dir):
    root = fresh(scratch_dir, "versions")
    spark.createDataFrame([("CLOSED", 3)], "order_status string, order_count long").write.parquet(f"{root}/batch=0")
    spark.createDataFrame([("CLOSED", 1)], "order_status string, order_count long").write.parquet(f"{root}/batch=1")
    os.remove(f"{root}/batch=1/_SUCCESS")
    assert [tuple(r) for r in jobs.read_order_status_counts(spark, root).collect()] == [("CLOSED", 3)]


def forget_last_commit(checkpoint):
    """Simulate a crash after the sink wrote a micro-batch but before the commit was recorded."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return int(last)


def test_replayed_micro_batches_are_not_counted_twice(spark, scratch_dir):
    root = fresh(scratch_dir, "replay")
    o, i = orders_rows(), items_rows()
    drop(spark, o, "retail_orders", root + "/orders")
    drop(spark, i, "order_items", root + "/items")
    customers = spark.createDataFrame([], SCHEMAS["customers"])
    starts = {
        "revenue": lambda: jobs.start_revenue_by_day(spark, root + "/orders", root + "/items", root + "/rev",
                                                     root + "/cp_rev"),
        "status": lambda: jobs.start_order_status_counts(spark, root + "/orders", root + "/st", root + "/cp_st"),
        "alerts": lambda: jobs.start_fraud_alerts(spark, root + "/orders", customers, root + "/al", root + "/cp_al"),
    }
    for name, start in starts.items():
        jobs.run_to_end(start())
        forget_last_commit(root + "/cp_" + {"revenue": "rev", "status": "st", "alerts": "al"}[name])
        jobs.run_to_end(start())
    want = revenue.revenue_by_day(spark.createDataFrame(o, SCHEMAS["retail_orders"]),
                                  spark.createDataFrame(i, SCHEMAS["order_items"]))
    assert_same_rows([tuple(r) for r in jobs.read_revenue_by_day(spark, root + "/rev").collect()],
                     [tuple(r) for r in want.collect()])
    counts = order_jobs.order_count_by_status(spark.createDataFrame(o, SCHEMAS["retail_orders"]))
    assert_same_rows([tuple(r) for r in jobs.read_order_status_counts(spark, root + "/st").collect()],
                     [tuple(r) for r in counts.collect()])
    assert jobs.read_fraud_alerts(spark, root + "/al").count() == sum(1 for r in o if r[3] == "SUSPECTED_FRAUD")


def test_replayed_batches_of_ratings_and_messages(spark, scratch_dir):
    root = fresh(scratch_dir, "replay2")
    base = 1_650_000_000
    ratings = [(u, 10 + u % 3, 1 + u % 5, str(base + 600 * u)) for u in range(1, 40)]
    drop(spark, ratings, "ratings", root + "/ratings")
    # made-up message lines for the test
    lines = ['{"username":"a","tweet":"x","timestamp":1}', '{"username":"b"}', '{"username":"c","tweet":"z","timestamp":2}']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(root + "/msgs")
    hourly = lambda: jobs.start_hourly_movie_ratings(spark, root + "/ratings", root + "/hr", root + "/cp_hr")
    msgs = lambda: jobs.start_messages_to_avro(spark, root + "/msgs", root + "/av", root + "/q", root + "/cp_av")
    for start, cp in ((hourly, "/cp_hr"), (msgs, "/cp_av")):
        jobs.run_to_end(start())
        forget_last_commit(root + cp)
        jobs.run_to_end(start())
    got = {(r.movie_id, r.window_start): r.rating_count for r in jobs.read_hourly_movie_ratings(spark, root + "/hr").collect()}
    want = {}
    for u, m, _, ts in ratings:
        key = (m, int(ts) // 3600 * 3600)
        want[key] = want.get(key, 0) + 1
    assert got == want
    assert sorted(tuple(r) for r in jobs.read_messages_avro(spark, root + "/av").collect()) == [("a", "x", 1), ("c", "z", 2)]
