"""Feed files: edge cases made up for the test, and the tables against an
independent reader."""

import os

import pytest

from brute import load
from jobstream.plans import jobs
from plain_json import FIELDS, scan_feed

GOOD = (
    '[\n  {"company_name": "CÔNG TY VÍ DỤ", "post_link": "https://jobs.example.com/employer/1",\n'
    '   "job": "Kỹ sư dữ liệu", "salary": "Lương: Lên đến 40 Tr VND", "location": "Đà Nẵng", "deadline": "15-03-2024"},\n'
    '  {"company_name": "CÔNG TY VÍ DỤ", "post_link": "https://jobs.example.com/employer/1",\n'
    '   "job": "Kế Toán Trưởng", "salary": "Lương: Lên đến 22 Tr VND", "location": "Đà Nẵng", "deadline": "15-03-2024"}\n]\n'
)

# Feed files made up for the test: (content, expected status, rows, rejects).
FILES = [
    (GOOD.encode(), "ok", 2, []),
    (GOOD.replace("\n", "\r\n").encode(), "ok", 2, []),
    ("﻿".encode() + GOOD.encode(), "ok", 2, []),
    (b"[]", "empty", 0, []),
    (b"", "empty", 0, []),
    (b'[{"job":"a\nb"}]', "ok", 1, []),
    (b'[{"job":"a"}', "malformed", 0, [(None, "malformed")]),
    (b"[{'job':'a'}]", "malformed", 0, [(None, "malformed")]),
    (b'{"job":"a"}', "malformed", 0, [(None, "malformed")]),
    (b'[{"job":"a"}] x', "malformed", 0, [(None, "malformed")]),
    (b'[{"job":"a"}]}', "malformed", 0, [(None, "malformed")]),
    (b'[{"job":"a"}],1}', "malformed", 0, [(None, "malformed")]),
    (b'[{"job":"a"},null,{"x":1},{"job":{"a":1}},"s",{"salary":7}]', "ok", 2,
     [(1, "malformed"), (2, "unknown_field"), (3, "nested_value"), (4, "malformed")]),
    (b'[{"job":"\xff"}]', "malformed", 0, [(None, "malformed")]),
]


@pytest.fixture(scope="module")
def files(spark):
    rows = [(i, "feed_a", f"f{i}.json", None, c) for i, (c, *_rest) in enumerate(FILES)]
    return spark.createDataFrame(rows, "file_id long, source string, file string, crawled_at timestamp, content binary")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables_match_independent_reader(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    raw = load(os.path.join(path, "feed_files.parquet"))
    exp_rows, exp_rej = {}, {}
    for f in raw:
        status, els = scan_feed(f["content"])
        if status == "malformed":
            exp_rej[(f["file_id"], None)] = "malformed"
        for pos, reason, fields in els:
            if reason:
                exp_rej[(f["file_id"], pos)] = reason
            else:
                exp_rows[(f["file_id"], pos)] = fields
    got_rows = {(r.file_id, r.pos): {k: r[k] for k in FIELDS} for r in jobs.feed_scan_job(spark, path).collect()}
    got_rej = {(r.file_id, r.pos): r.reason for r in jobs.feed_scan_rejects_job(spark, path).collect()}
    assert got_rows == exp_rows
    assert got_rej == exp_rej


def test_union_keeps_every_feed_row(spark, sf001):
    assert jobs.union_feeds_job(spark, sf001).count() == jobs.feed_scan_job(spark, sf001).count()


def test_feeds_to_store_round_trip_changes_nothing(spark, sf001):
    store = {(r.file_id, r.pos): r for r in jobs.feeds_to_store_job(spark, sf001).collect()}
    scanned = {(r.file_id, r.pos): r for r in jobs.feed_scan_job(spark, sf001).collect()}
    assert store.keys() == scanned.keys()
    for k, s in scanned.items():
        d = store[k]
        assert (d.company_name, d.job_title, d.salary, d.deadline, d.post_link, d.location) == (
            s.company_name, s.job, s.salary, s.deadline, s.post_link, s.location)
