"""Publishing, delivery to named targets and live runs, with stops in between."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from brute import compact, decoded, distinct_messages, doc_id, feed_postings, latest_per_doc, load
from plain_json import FIELDS
from pyspark.sql import functions as F

from jobstream.plans import jobs
from jobstream.plans import pipelines as P
from jobstream.schemas import MESSAGE_SCHEMA, STORE_FIELDS
from jobstream.sinks.targets import Target
from jobstream.sources.topic import read_topic_stream


def _store_text(posting):
    return compact({**posting, "job_title": posting["job"]}, STORE_FIELDS)


@pytest.mark.parametrize("formats", [("json", "orc"), ("parquet", "json")])
def test_named_targets_hold_the_topic_after_a_stop(spark, odd, tmp_path, monkeypatch, formats):
    """The run stops between the two targets, and the store does not get its batch again."""
    store, index = (Target(n, f, {"path": str(tmp_path / n)}) for n, f in zip(("store", "index"), formats, strict=True))
    run = lambda: P.deliver_to_targets(read_topic_stream(spark, f"{odd}/topic_messages.parquet"), store, index, str(tmp_path / "rejects"), str(tmp_path / "checkpoint"))
    deliver, sent = Target.deliver, []

    def stopping(target, documents, batch_id, notes):
        if target.name == "index" and not sent:
            sent.append(1)
            raise OSError("made-up failure for the test")
        deliver(target, documents, batch_id, notes)

    monkeypatch.setattr(Target, "deliver", stopping)
    with pytest.raises(Exception, match="made-up failure"):
        run()
    before = sorted(p.stat().st_mtime_ns for p in (tmp_path / "store").rglob("part-*"))
    run()
    assert before == sorted(p.stat().st_mtime_ns for p in (tmp_path / "store").rglob("part-*"))
    rows = decoded(load(f"{odd}/topic_messages.parquet"))
    expected = Counter(("store", None, _store_text(r)) for r in rows if not r["reason"])
    expected.update(("index", k, compact(v, FIELDS)) for k, v in latest_per_doc(load(f"{odd}/topic_messages.parquet")).items())
    assert Counter(map(tuple, jobs.delivered_documents(spark, store, index).collect())) == expected
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == sum(r["reason"] is not None for r in rows)


def test_a_late_message_does_not_replace_a_newer_document(spark, tmp_path):
    """Postings made up for the test; the second batch brings an older one."""
    posting = '{"company_name":"C","post_link":"L","job":"J","location":"X","salary":"%s"}'
    store, index = (Target(n, "json", {"path": str(tmp_path / n)}) for n in ("store", "index"))
    for offset, salary, day in ((0, "new", 9), (1, "old", 2)):
        row = (b"k", (posting % salary).encode(), "t", 0, offset, dt.datetime(2026, 1, day), 0)
        spark.createDataFrame([row], MESSAGE_SCHEMA).write.parquet(str(tmp_path / f"topic/{offset}"))
        P.deliver_to_targets(read_topic_stream(spark, str(tmp_path / "topic")), store, index, str(tmp_path / "rejects"), str(tmp_path / "checkpoint"))
    found = jobs.delivered_documents(spark, store, index).groupBy("target").agg(F.collect_list("document").alias("d")).collect()
    assert {r.target: len(r.d) for r in found} == {"store": 2, "index": 1}
    assert all("new" in r.d[0] for r in found if r.target == "index")


def test_targets_without_folders_get_a_batch_once(spark, tmp_path):
    """Formats that only append are asked once for each batch, here one that keeps nothing."""
    target, rows = Target("nothing", "noop"), spark.range(3)
    for _ in range(2):
        target.deliver(rows, 4, str(tmp_path / "notes"))
    assert [p.name for p in (tmp_path / "notes").iterdir() if not p.name.startswith(".")] == ["nothing-4"]


def _placed_well(rows, existing):
    """One partition for a file, offsets that rise with the position and lie beyond the old ones, each once."""
    ends, files = defaultdict(lambda: -1), defaultdict(list)
    for m in existing:
        ends[m["partition"]] = max(ends[m["partition"]], m["offset"])
    for r in rows:
        files[r.file_id].append((r.pos, r.partition, r.offset))
    for own in files.values():
        own.sort()
        assert len({p for _, p, _ in own}) == 1 and all(a[2] < b[2] for a, b in zip(own, own[1:], strict=False))
    assert len({(r.partition, r.offset) for r in rows}) == len(rows) and all(r.offset > ends[r.partition] for r in rows)


def test_publishing_sends_every_element_once(spark, odd):
    existing = load(f"{odd}/topic_messages.parquet")
    expected = sorted((f["file_id"], pos, compact(fields, FIELDS)) for f, pos, fields in feed_postings(odd))
    for job in (jobs.publish_feeds_job, jobs.topic_sink_job):
        rows = job(spark, odd).collect()
        assert sorted((r.file_id, r.pos, r.value) for r in rows) == expected
        _placed_well(rows, existing)
    ids = {(f["file_id"], pos): doc_id(fields) for f, pos, fields in feed_postings(odd)}
    assert all(r.key == ids[r.file_id, r.pos] for r in rows)
    keys = jobs.assign_keys_job(spark, odd).collect()
    assert {(r.file_id, r.pos) for r in keys} == set(ids) and len({r.key for r in keys}) == len(keys) == len(ids)


def test_streams_return_whole_tables(spark, odd):
    messages = distinct_messages(load(f"{odd}/topic_messages.parquet"))
    found = jobs.topic_scan_job(spark, odd).collect()
    assert sorted((r.partition, r.offset, bytes(r.value or b"")) for r in found) == sorted((m["partition"], m["offset"], m["value"] or b"") for m in messages)
    rows = jobs.feed_stream_scan_job(spark, odd).collect()
    assert Counter((r.file_id, r.pos, r.job) for r in rows) == Counter((f["file_id"], pos, fields["job"]) for f, pos, fields in feed_postings(odd))
    good = sorted((r["partition"], r["offset"], r["job"]) for r in decoded(load(f"{odd}/topic_messages.parquet")) if not r["reason"])
    assert [tuple(r)[2:] for r in jobs.stream_batch_preview_job(spark, odd).orderBy("rank").collect()] == good[:10]
