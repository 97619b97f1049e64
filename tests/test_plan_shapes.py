"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import re

import pytest

from keytally.plans import commits, stored_log
from keytally.plans.catalog import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job", sorted(JOBS))
def test_no_python_in_any_plan(spark, tables_dir, job):
    plan = plan_text(JOBS[job](spark, tables_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_batch_counts_aggregate_partially_with_one_exchange(spark, tables_dir):
    plan = plan_text(stored_log.batch_counts(spark, tables_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_subscription_filter_and_column_pruning_reach_the_scan(spark, tables_dir):
    plan = plan_text(stored_log.subscribed_topic_counts(spark, tables_dir))
    assert re.search(r"PushedFilters: \[[^\]]*(?:In|EqualTo)\(topic", plan), plan
    read_schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "headers" not in read_schema and "key" not in read_schema


def test_previews_limit_before_the_shuffle(spark, tables_dir):
    plan = plan_text(stored_log.count_and_preview(spark, tables_dir))
    partial = plan.index("Partial")
    assert "WindowGroupLimit" in plan and partial > 0
    assert "TakeOrderedAndProject" in plan_text(stored_log.top_names(spark, tables_dir))


def test_offset_ranks_are_windowed_per_bucket_not_per_partition(spark, tables_dir):
    plan = plan_text(stored_log.capped_backlog_batches(spark, tables_dir))
    windows = [line for line in plan.splitlines() if "dense_rank" in line]
    assert windows and all("_bucket" in line.split("windowspecdefinition(")[1] for line in windows)


def test_restart_broadcasts_the_checked_position_table(spark, tables_dir):
    plan = plan_text(commits.resume_from_commits(spark, tables_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
