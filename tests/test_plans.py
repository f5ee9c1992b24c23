"""Physical plans: batch jobs run without Python on the executors and window by partition."""

from __future__ import annotations

import pytest
from ledgerline.plans import messages as M
from ledgerline.plans import quality as Q
from ledgerline.plans import store as S

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_window_is_partitioned(spark, sf001):
    text = plan_text(M.trailing_login_age(spark, sf001))
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all("], [_chunk" in line for line in windows)


def test_envelope_health_reads_the_topic_once(spark, sf001):
    assert plan_text(Q.envelope_quality_by_source(spark, sf001)).count("FileScan parquet") == 1


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(S.scan_key_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(family), IsNotNull(row_key), EqualTo(family,event_record)" in text
    raw = plan_text(M.message_name_counts(spark, sf001))
    assert "ReadSchema: struct<msg_value:string>" in raw


def test_field_catalog_walks_each_payload_in_one_step(spark, sf001):
    steps = [line for line in plan_text(Q.payload_field_catalog(spark, sf001)).splitlines() if "Generate " in line]
    assert len(steps) == 3  # the parsed payload, its time and its fields
