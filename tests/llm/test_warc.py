"""Archives written and read back."""

from __future__ import annotations

import base64
import hashlib
import io

import pyarrow
import zstandard

from cartwheel.llm import warc


def archived(spark, rows, scratch_dir, name, **options):
    folder = f"{scratch_dir}/{name}"
    index = warc.write_bundles(spark.createDataFrame(rows, "page_id long, url string, html string, sha1 int"), folder, **options)
    return folder, index, {r.page_id: r for r in warc.read_bundles(index, folder).collect()}


def test_round_trip_with_revisits(spark, scratch_dir):
    big = (1 << 53) + 1
    rows = [(1, "http://a/\r\nX: y", "<p>é</p>", 0), (7, None, "<p>é</p>", 0), (big, "u", "<p>é</p>", 0), (2, "u", None, 0), (3, "u", "", 0),
            (4, "u", "x\r\n\r\nWARC/1.1\r\n" * 200_000, 0), (5, "u", "one", None)]
    folder, index, got = archived(spark, rows, scratch_dir, "one")
    assert len(got) == len(rows) == index.count()
    latest = {}
    for i, _, html, _ in rows:
        latest[html or ""] = max(i, latest.get(html or "", 0))
    for i, _, html, _ in rows:
        data, r = (html or "").encode(), got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        if latest[html or ""] == i:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", latest[html or ""], None)


def test_one_record_by_its_place(spark, scratch_dir):
    folder, index, _ = archived(spark, [(i, f"http://h/{i}", f"page {i}", 0) for i in range(50)], scratch_dir, "two", least=100)
    place = index.where("page_id = 33").first()
    with open(f"{folder}/{place.bundle}", "rb") as f:
        plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read()), read_across_frames=True).read()
    assert b"page 33" in plain
    with open(f"{folder}/{place.bundle}", "rb") as f:
        start, size = warc.seek_table(pyarrow.PythonFile(f, "r"))[place.frame]
        f.seek(start)
        frame = zstandard.decompress(f.read(size))
    record = frame[place.record_offset:place.record_offset + place.record_length]
    assert [(r[0], r[1], r[-1]) for r in warc.from_records(record)] == [(33, "response", b"page 33")]


def test_only_the_records_asked_for(spark, scratch_dir):
    folder, index, _ = archived(spark, [(i, None, f"page {i % 40}", 0) for i in range(50)], scratch_dir, "some")
    got = warc.read_bundles(index.where("page_id in (3, 33, 45)"), folder).collect()
    assert sorted((r.page_id, r.refers_to, r.payload and bytes(r.payload)) for r in got) == [(3, 43, None), (33, None, b"page 33"), (45, None, b"page 5")]


def test_no_pages(spark, scratch_dir):
    assert archived(spark, [], scratch_dir, "three")[2] == {}
