"""Jobs that save their results: the files hold exactly the returned rows, in order where it matters."""

from __future__ import annotations

import glob
import os
import uuid

from cartwheel.plans import orders, quality, tokens
from cartwheel.tables import Retail
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark


def fresh(root, name):
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:8]}")


def saved_lines(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_daily_volume_report_is_saved_in_line_order(spark, scratch_dir):
    folder = data_dir("sf0.01")
    out = fresh(scratch_dir, "report")
    lines = orders.daily_volume_report_to(spark, folder, out)
    got = rows_of_spark(lines)
    assert_same_rows(got, rows_of_duck(duck(folder), orders.DAILY_VOLUME_REPORT_SQL))
    assert saved_lines(out) == [line for _, line in sorted(got)]
    assert saved_lines(out)[0].startswith("mean\t") and saved_lines(out)[1].startswith("stddev\t")


def test_clean_order_lines_are_written_once_each(spark, scratch_dir):
    folder = data_dir("odd")
    out = fresh(scratch_dir, "clean")
    table = f"clean_lines_{uuid.uuid4().hex[:8]}"
    written = quality.write_clean_order_lines(Retail.load(spark, folder).items, out, table)
    assert spark.catalog.tableExists(table) and spark.read.parquet(out).count() == written.count()
    assert_same_rows(rows_of_spark(written), rows_of_duck(duck(folder), quality.DEDUPE_ORDER_LINES_SQL))
    assert written.count() == written.select("order_item_id").distinct().count()


def test_customer_field_counts_are_saved_most_frequent_first(spark, scratch_dir):
    folder = data_dir("odd")
    out = fresh(scratch_dir, "fields")
    counts = tokens.save_customer_field_frequency(Retail.load(spark, folder).customers, out)
    got = rows_of_spark(counts)
    assert_same_rows(got, rows_of_duck(duck(folder), tokens.CUSTOMER_FIELD_FREQUENCY_SQL))
    saved = [line.rsplit("\t", 1) for line in saved_lines(out)]
    assert len(saved) == len(got)
    freqs = [int(f) for _, f in saved]
    assert freqs == sorted(freqs, reverse=True)
