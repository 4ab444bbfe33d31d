"""Upkeep of the index log, the quarantine and consumer positions."""

import os

import pytest
from brute import load

from jobstream.plans import jobs


def test_a_second_resume_starts_where_the_first_ended(spark, odd, tmp_path):
    messages, commits = jobs.messages(spark, odd, "key", "value", "timestamp"), jobs.table(spark, odd, "offset_commits")
    run = lambda known: jobs.resume_topic_to_store(spark, messages, known, "store-writer", str(tmp_path / "store"), str(tmp_path / "rejects"))
    new = run(commits).cache()
    stored = spark.read.parquet(str(tmp_path / "store")).count()
    assert stored > 0 < new.count() and new.columns == commits.columns
    assert run(commits.unionByName(new)).count() == 0 and spark.read.parquet(str(tmp_path / "store")).count() == stored
