"""The payload codec against an independent decoder, on made-up and real rows."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brute import compact, doc_id, load
from jobstream.functions.json_codec import encode_posting
from jobstream.operators.decode import classify_messages, split_rejects
from jobstream.operators.raw_events import expand_json_field
from plain_json import FIELDS, decode_payload

# Payloads made up for the test, one per decoding rule.
PAYLOADS = [
    (b'{"job":"a"}', None), (b"{'job':'a'}", None), (b"{}", None), (b'{"job":null}', None),
    (b'{"salary":30}', None), (b'{"salary":true}', None), (b'{"salary":1.5}', None),
    (b'{"job":"a","job":"b"}', None), (b'{"job":"a"} junk', None), (b'{"job":"[Remote] a"}', None),
    (b'{"job":"a","x":1}', "unknown_field"), (b'{"Job":"a"}', "unknown_field"),
    (b'{"job":{"a":1}}', "nested_value"), (b"{'job':['a']}", "nested_value"),
    (b'{"job":"a"', "malformed"), (b'{job:"a"}', "malformed"), (b'[{"job":"a"}]', "malformed"),
    (b"null", "malformed"), (b"", "empty"), (None, "empty"), (b'{"job":"\xff"}', "malformed"),
    (b"  \t ", "empty"), (b'{"job":"a\tb"}', "malformed"), (b'{"job":{"a":1,"a":2}}', "nested_value"),
    (b'{"job":"a","x":{"b":1}}', "unknown_field"), (b'{"salary":NaN}', "malformed"),
    (b'{"job":"x"}\x00', None), (b'<html>502 Bad Gateway</html>', "malformed"),
]


def test_payload_rules(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(PAYLOADS)], "i int, value binary")
    got = {r.i: (r.reason, {f: r[f] for f in FIELDS} if r.reason is None else None) for r in classify_messages(df).collect()}
    for i, (v, expected) in enumerate(PAYLOADS):
        assert got[i][0] == expected, (v, got[i])
        assert decode_payload(v)[0] == expected
        if expected is None:
            assert got[i][1] == decode_payload(v)[1], v


def test_repeated_name_last_wins_and_numbers_as_text(spark):
    df = spark.createDataFrame([(b'{"job":"a","salary":12.0,"job":"b","deadline":false}',)], "value binary")
    row = classify_messages(df).first()
    assert (row.reason, row.job, row.salary, row.deadline) == (None, "b", "12.0", "false")


def test_numbers_keep_their_written_text(spark):
    vals = [b'{"salary":1.50}', b"{'salary':1.50,'job':'1.50'}", b'{"salary":1e5}', b'{"salary":30,"salary":7.70}',
            b'{"job":"x \\"salary\\":5","salary":2.10}']
    df = spark.createDataFrame([(v,) for v in vals], "value binary")
    got = [(r.salary, r.job) for r in classify_messages(df).collect()]
    assert got == [(decode_payload(v)[1]["salary"], decode_payload(v)[1]["job"]) for v in vals]
    assert got[0] == ("1.50", None)


def test_numbers_come_from_their_own_field(spark):
    """Made-up payloads with look-alike text after the object or inside strings."""
    rows = [(b'{"salary":1.50} {"salary":9}', "1.50"), (b'{"salary":2.10,"job":"it \'salary\':5"}', "2.10"),
            (b'{"s\\u0061lary":1.50}', "1.50"), (b'{"salary":-0.50e+1 }', "-0.50e+1"), (b'{"deadline":"30-01-2026","salary":3}', "3")]
    df = spark.createDataFrame(rows, "value binary, expected string")
    assert all(r.reason is None and r.salary == r.expected for r in classify_messages(df).collect())
    assert classify_messages(spark.createDataFrame([(b'{"salary":007}',)], "value binary")).first().reason == "malformed"


def test_raw_events_are_exactly_one_object(spark):
    """Made-up texts; None marks those that are no single object."""
    rows = [('{"a":1},"x":2', None), ('{"a":1},"v":{"b":2}', None), ('{"a":1},{"b":2}', None), ('{"a":1}]', None), ("{'a':1}", None),
            ('{"a":1.50,"b":1e5,"c":"[x","a":2.0}', {"a": "2.0", "b": "1e5", "c": "[x"}), ('{"a":{"b":[1, 2]},"c":3}', {"a": '{"b":[1,2]}', "c": "3"}),
            (' {} ', {}), ('{"a":null}', {"a": None})]
    df = spark.createDataFrame([(t,) for t, _ in rows], "message string")
    got = [(r.message, r.fields, r.tags) for r in expand_json_field(df, "message", keep=("message",)).collect()]
    assert got == [(t, f, [] if f is not None else ["_jsonparsefailure"]) for t, f in rows]


def test_topic_table_matches_independent_decoder(spark, odd):
    path = os.path.join(odd, "topic_messages.parquet")
    rows = load(path)
    df = spark.read.parquet(path)
    got = {(r.partition, r.offset): r for r in classify_messages(df).collect()}
    for r in rows:
        reason, fields = decode_payload(r["value"])
        g = got[(r["partition"], r["offset"])]
        assert g.reason == reason, r["value"]
        if reason is None:
            assert {f: g[f] for f in FIELDS} == fields


def test_accepted_plus_rejected_is_everything(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "topic_messages.parquet"))
    ok, bad = split_rejects(df)
    assert ok.count() + bad.count() == df.count()
    assert ok.join(bad, ["partition", "offset"], "left_semi").count() == 0


text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30))


def _order(t):
    return tuple((x is None, x or "") for x in t)


@settings(max_examples=10, deadline=None, phases=[__import__("hypothesis").Phase.generate])
@given(st.lists(st.tuples(*[text] * 6), min_size=1, max_size=8))
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FIELDS))
    enc = df.select(*FIELDS, encode_posting().alias("value"))
    for r in enc.collect():
        d = {f: r[f] for f in FIELDS}
        assert r.value == compact(d, FIELDS) or "\\u" in r.value
        assert decode_payload(r.value.encode("utf-8")) == (None, d)
    back = classify_messages(enc.select(F.col("value").cast("binary")))
    got = sorted((tuple(r[f] for f in FIELDS) for r in back.collect()), key=_order)
    assert got == sorted(rows, key=_order)


def test_doc_id_reproduces_hashed_index_ids(spark, sf001):
    rows = load(os.path.join(sf001, "index_docs.parquet"))
    hashed = [r for r in rows if len(r["doc_id"]) == 64]
    assert hashed
    assert sum(doc_id(r) == r["doc_id"] for r in hashed) >= 0.95 * len(hashed)
    from jobstream.functions.json_codec import doc_id as doc_id_col

    df = spark.read.parquet(os.path.join(sf001, "index_docs.parquet"))
    got = {r.doc_id: r.e for r in df.select("doc_id", doc_id_col().alias("e")).collect()}
    for r in hashed:
        assert got[r["doc_id"]] == doc_id(r)
