"""Plan checks: projections stay narrow, nothing runs as a Python UDF, and
scans read only the columns they need."""

import os

import pytest

from jobstream.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["feed_scan_job", "encode_postings_job", "assign_stable_keys_job",
                                  "feed_file_report_job"])
def test_feed_projections_have_no_python_and_no_exchange_after_spread(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange") <= 1


@pytest.mark.parametrize("name", ["decode_postings_job", "store_documents_job", "search_documents_job",
                                  "reject_summary_job", "posting_versions_job", "index_changes_job"])
def test_topic_jobs_run_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_titles_scan_prunes_columns(spark, sf001):
    plan = jobs.late_messages_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan


def test_partition_preview_limits_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.partition_preview_job(spark, sf001))
    assert "WindowGroupLimit" in plan
