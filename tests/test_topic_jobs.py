"""Topic jobs against brute-force Python over the same rows."""

import collections
import os

import pytest

from brute import FIELDS, decoded, distinct_messages, doc_id, latest_per_doc, load
from jobstream.plans import jobs
from plain_json import expand_message

STORE = ("company_name", "job_title", "salary", "deadline", "post_link", "location")


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, load(os.path.join(path, "topic_messages.parquet"))


def _store_row(r):
    return (r["company_name"], r["job"], r["salary"], r["deadline"], r["post_link"], r["location"])


def test_decode_store_search_titles(spark, case):
    path, rows = case
    ok = {(r["partition"], r["offset"]): r for r in decoded(rows) if r["reason"] is None}
    got = {(r.partition, r.offset): r for r in jobs.search_documents_job(spark, path).collect()}
    assert got.keys() == ok.keys()
    for k, r in ok.items():
        assert got[k].doc_id == doc_id(r)
        assert tuple(got[k][f] for f in FIELDS) == tuple(r[f] for f in FIELDS)
    store = {(r.partition, r.offset): tuple(r[f] for f in STORE) for r in jobs.store_documents_job(spark, path).collect()}
    assert store == {k: _store_row(r) for k, r in ok.items()}
    titles = {(r.partition, r.offset): r.job for r in jobs.project_titles_job(spark, path).collect()}
    assert titles == {k: r["job"] for k, r in ok.items()}


def test_rejects_and_summary(spark, case):
    path, rows = case
    dec = decoded(rows)
    bad = {(r["partition"], r["offset"]): r["reason"] for r in dec if r["reason"]}
    got = {(r.partition, r.offset): r.reason for r in jobs.reject_malformed_job(spark, path).collect()}
    assert got == bad
    summary = collections.Counter((r["partition"], r["reason"] or "accepted") for r in dec)
    got_s = {(r.partition, r.reason): r.messages for r in jobs.reject_summary_job(spark, path).collect()}
    assert got_s == dict(summary)


def test_previews(spark, case):
    path, rows = case
    ok = sorted((r["partition"], r["offset"], r["job"]) for r in decoded(rows) if r["reason"] is None)
    got = [(r.rank, r.partition, r.offset, r.job) for r in jobs.batch_preview_job(spark, path).orderBy("rank").collect()]
    assert got == [(i + 1, *t) for i, t in enumerate(ok[:10])]
    firsts = {}
    for p, o, _ in ok:
        firsts.setdefault(p, o)
    pp = {r.partition: (r.rank, r.offset) for r in jobs.partition_preview_job(spark, path).collect()}
    assert pp == {p: (1, o) for p, o in firsts.items()}


def test_index_upsert_and_merge(spark, case):
    path, rows = case
    expected = latest_per_doc(rows)
    got = {r.doc_id: {f: r[f] for f in FIELDS} for r in jobs.index_upsert_job(spark, path).collect()}
    assert got == expected
    index = {r["doc_id"]: r for r in load(os.path.join(path, "index_docs.parquet"))}
    merged = {r.doc_id: r for r in jobs.index_merge_job(spark, path).collect()}
    assert merged.keys() == index.keys() | expected.keys()
    for k, r in merged.items():
        want = expected.get(k) or {f: index[k][f] for f in FIELDS}
        assert {f: r[f] for f in FIELDS} == want
        if k in expected:
            assert r.version == (index[k]["version"] + 1 if k in index else 1)
        else:
            assert r.version == index[k]["version"]
    changes = {r.doc_id: (r.change, list(r.changed_fields)) for r in jobs.index_changes_job(spark, path).collect()}
    for k in index.keys() | expected.keys():
        if k not in expected:
            assert changes[k] == ("keep", [])
        elif k not in index:
            assert changes[k] == ("insert", [])
        else:
            diff = [f for f in FIELDS if index[k][f] != expected[k][f]]
            assert changes[k] == (("update", diff) if diff else ("same", []))


def test_posting_versions_and_store_dedup(spark, case):
    path, rows = case
    ok = [r for r in decoded(rows) if r["reason"] is None]
    by_doc = collections.defaultdict(list)
    for r in ok:
        by_doc[doc_id(r)].append(r)
    expected = {}
    for k, rs in by_doc.items():
        rs.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        for i, r in enumerate(rs):
            prev = rs[i - 1] if i else None
            changed = bool(prev) and (prev["salary"] != r["salary"] or prev["deadline"] != r["deadline"])
            expected[(r["partition"], r["offset"])] = (k, i + 1, changed)
    got = {(r.partition, r.offset): (r.doc_id, r.version, r.changed) for r in jobs.posting_versions_job(spark, path).collect()}
    assert got == expected
    groups = collections.Counter(_store_row(r) for r in ok)
    got_d = {tuple(r[f] for f in STORE): r.copies for r in jobs.store_dedup_job(spark, path).collect()}
    assert got_d == dict(groups)


def test_expand_json_field(spark, case):
    path, rows = case
    got = {(r.partition, r.offset): (r.message, r.fields, list(r.tags)) for r in jobs.expand_json_field_job(spark, path).collect()}
    msgs = distinct_messages(rows)
    assert len(got) == len(msgs)
    for r in msgs:
        text = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        fields, tags = expand_message(text)
        g = got[(r["partition"], r["offset"])]
        if text is not None and "�" not in text:
            assert g[0] == text
        assert (g[1], g[2]) == (fields, tags), text


def test_approx_distinct_within_five_percent(spark, case):
    path, rows = case
    ok = [r for r in decoded(rows) if r["reason"] is None]
    per = collections.defaultdict(set)
    for r in ok:
        per[r["partition"]].add(doc_id(r))
        per[None].add(doc_id(r))
    got = {r.partition: r.estimate for r in jobs.approx_distinct_doc_ids_job(spark, path).collect()}
    assert got.keys() == per.keys()
    for k, ids in per.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)


@pytest.mark.parametrize("group", ["store-writer", "no-such-group"])
def test_resume_topic_to_store_starts_at_latest_commit(spark, sf001, group):
    rows = load(os.path.join(sf001, "topic_messages.parquet"))
    commits = [c for c in load(os.path.join(sf001, "offset_commits.parquet"))
               if c["topic"] == "job-postings" and c["group_id"] == group]
    latest = {}
    for c in commits:
        k = c["partition"]
        if k not in latest or (c["committed_at"], c["commit_id"]) > latest[k][0]:
            latest[k] = ((c["committed_at"], c["commit_id"]), c["committed_offset"])
    ok = [r for r in decoded(rows) if r["reason"] is None]
    first = {}
    for r in distinct_messages(rows):
        first[r["partition"]] = min(first.get(r["partition"], r["offset"]), r["offset"])
    start = {p: latest[p][1] if p in latest else first[p] for p in first}
    expected = {(r["partition"], r["offset"]) for r in ok if r["offset"] >= start[r["partition"]]}
    got = {(r.partition, r.offset) for r in jobs.resume_topic_to_store_job(spark, sf001, group=group).collect()}
    assert got == expected
