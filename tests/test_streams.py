"""Streams over a Parquet topic log: batches, restarts and sink recovery.

Topic rows here are made up for the test.
"""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from jobstream.plans import pipelines as P
from jobstream.schemas import MESSAGE_SCHEMA
from jobstream.session import at_once
from jobstream.sources.topic import read_topic_stream

T0 = dt.datetime(2026, 1, 1)


def _msg(p, o, value, seconds=None, key=b"k"):
    ts = T0 + dt.timedelta(seconds=o if seconds is None else seconds)
    return (key, value, "job-postings", p, o, ts, 0)


def _append(spark, topic_dir, rows, name):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{topic_dir}/{name}")


@pytest.fixture
def work(tmp_path):
    return str(tmp_path)


def test_store_restart_stores_each_message_once(spark, work):
    topic = f"{work}/topic"
    _append(spark, topic, [_msg(0, 0, b'{"job":"a"}'), _msg(0, 1, b"bad"), _msg(0, 2, b'{"job":"b"}')], "a")
    P.topic_to_store(read_topic_stream(spark, topic), f"{work}/store", f"{work}/rej", f"{work}/cp", preview=False)
    assert P.read_store(spark, f"{work}/store").count() == 2
    assert spark.read.parquet(f"{work}/rej").select("reason").collect()[0].reason == "malformed"
    # nothing new: a restart adds nothing
    P.topic_to_store(read_topic_stream(spark, topic), f"{work}/store", f"{work}/rej", f"{work}/cp", preview=False)
    assert P.read_store(spark, f"{work}/store").count() == 2
    # one more message, plus a replayed copy of an old one
    _append(spark, topic, [_msg(1, 0, b'{"job":"c"}'), _msg(0, 0, b'{"job":"a"}')], "b")
    P.topic_to_store(read_topic_stream(spark, topic), f"{work}/store", f"{work}/rej", f"{work}/cp", preview=False)
    titles = sorted(r.job_title for r in P.read_store(spark, f"{work}/store").collect())
    assert titles == ["a", "b", "c"]


def test_one_row_batch_is_stored_and_previewed(spark, work):
    topic = f"{work}/topic"
    _append(spark, topic, [_msg(0, 0, b'{"job":"only"}')], "a")
    P.topic_to_store(read_topic_stream(spark, topic), f"{work}/store", f"{work}/rej", f"{work}/cp",
                     preview_path=f"{work}/preview")
    assert [r.job_title for r in P.read_store(spark, f"{work}/store").collect()] == ["only"]
    assert [r.job for r in spark.read.parquet(f"{work}/preview").collect()] == ["only"]


def test_empty_topic_is_a_no_op(spark, work):
    topic = f"{work}/topic"
    _append(spark, topic, [], "a")
    P.topic_to_store(read_topic_stream(spark, topic), f"{work}/store", f"{work}/rej", f"{work}/cp")
    assert P.read_store(spark, f"{work}/store").count() == 0


def test_index_latest_by_timestamp_and_null_replaces(spark, work):
    topic = f"{work}/topic"
    same = '{"company_name":"C","post_link":"L","job":"J","location":"X","salary":%s}'
    _append(spark, topic, [_msg(0, 0, (same % '"10"').encode(), seconds=10),
                           _msg(1, 5, (same % '"99"').encode(), seconds=5)], "a")
    _append(spark, topic, [_msg(0, 1, (same % "null").encode(), seconds=20),
                           _msg(1, 6, (same % '"late"').encode(), seconds=1)], "b")
    P.topic_to_index(read_topic_stream(spark, topic, max_files_per_trigger=1), f"{work}/index", f"{work}/rej",
                     f"{work}/cp", preview=False)
    rows = P.read_index(spark, f"{work}/index").collect()
    assert len(rows) == 1 and rows[0].salary is None


def test_store_and_index_batches_do_not_rewrite_earlier_messages(spark, work):
    """Offsets have gaps; the last batch also brings a copy from the first."""
    topic = f"{work}/topic"
    for k in range(4):
        copies = [_msg(0, 0, b'{"job":"0"}')] if k == 3 else []
        _append(spark, topic, [_msg(0, 100 * k + 7 * i, b'{"job":"%d"}' % (100 * k + 7 * i)) for i in range(3)] + copies, f"{k}")
        P.topic_to_store_and_index(read_topic_stream(spark, topic), f"{work}/store", f"{work}/index", f"{work}/rej", f"{work}/cp")
    assert P.read_store(spark, f"{work}/store").count() == P.read_index(spark, f"{work}/index").count() == 12
    written = {p.name: spark.read.parquet(str(p)).select(F.explode("_ranges")).count() for p in Path(work, "cp", "seen").iterdir() if p.is_dir()}
    assert written == {"batch=0": 3, "added=1": 3, "added=2": 3, "batch=3": 12}


def test_small_batches_write_one_file_to_each_target(spark, work):
    topic = f"{work}/topic"
    _append(spark, topic, [_msg(i % 3, i, b'{"job":"%d"}' % i if i % 4 else b"bad") for i in range(60)], "a")
    P.topic_to_store_and_index(read_topic_stream(spark, topic), f"{work}/store", f"{work}/index", f"{work}/rej", f"{work}/cp")
    assert P.read_store(spark, f"{work}/store").count() == P.read_index(spark, f"{work}/index").count() == 45
    assert spark.read.parquet(f"{work}/rej").count() == 15
    assert [len(list(Path(work, t).rglob("part-*.parquet"))) for t in ("store", "index", "rej", "cp/seen")] == [1, 1, 1, 1]


def test_jobs_at_once_all_end_before_an_error_is_raised(spark):
    done = []

    def fail():
        raise ValueError("made up for the test")

    for jobs in ([fail, lambda: done.append(1)], [lambda: done.append(2), fail]):
        with pytest.raises(ValueError):
            at_once(spark, *jobs)
    assert done == [1, 2]


def test_raw_events_keep_undecodable(spark, work):
    topic = f"{work}/topic"
    _append(spark, topic, [_msg(0, 0, b'{"k": 69}'), _msg(0, 1, b"bad"), _msg(0, 2, None), _msg(0, 3, b'{"k": 69}')],
            "a")
    P.topic_to_raw_index(read_topic_stream(spark, topic), f"{work}/events", f"{work}/cp")
    rows = spark.read.parquet(f"{work}/events").orderBy("event_id").collect()
    assert [(r.fields, list(r.tags)) for r in rows] == [
        ({"k": "69"}, []), (None, ["_jsonparsefailure"]), (None, []), ({"k": "69"}, [])]
    assert len({r.event_id for r in rows}) == 4


def _titles(spark, work):
    return sorted(r.job_title for r in P.read_store(spark, f"{work}/store").collect())


def test_copies_and_late_messages_without_state(spark, work):
    """Copies in later batches count once; messages read out of order or days late all count."""
    topic, day = f"{work}/topic", 86400
    _append(spark, topic, [_msg(0, 5, b'{"job":"f"}'), _msg(0, 6, b'{"job":"g"}'), _msg(0, 6, b'{"job":"g"}')], "a")
    run = lambda: P.topic_to_store(read_topic_stream(spark, topic), f"{work}/store", f"{work}/rej", f"{work}/cp", preview=False)
    run()
    _append(spark, topic, [_msg(0, 1, b'{"job":"b"}', seconds=-3 * day), _msg(0, 5, b'{"job":"f"}'), _msg(0, 7, b'{"job":"h"}'), _msg(1, 0, b'{"job":"a"}')], "b")
    run()
    _append(spark, topic, [_msg(0, 1, b'{"job":"b"}', seconds=-3 * day), _msg(0, 7, b'{"job":"h"}')], "c")
    run()
    assert _titles(spark, work) == ["a", "b", "f", "g", "h"]
    assert not Path(work, "cp", "state").exists()
