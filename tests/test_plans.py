"""Physical plans: Python runs only in the ledger walk, keyed scans never funnel
a table into one task, and filters and column pruning reach the parquet scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.sizing import input_partitions
from quarry.plans import ledger, pixels, points, profiles, qa, survey

PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_walk_is_the_python_step(spark, small_dir):
    plan = plan_of(ledger.ledger_balances(spark, small_dir))
    assert "MapInPandas" in plan
    assert plan.count("Exchange") == 1  # de-duplication rides on the account partitioning


@pytest.mark.parametrize("job", [pixels.box_blur, profiles.line_of_sight, ledger.kind_runs,
                                 ledger.first_entries, qa.language_strata_sample])
def test_no_single_task_funnel(spark, small_dir, job):
    assert "SinglePartition" not in plan_of(job(spark, small_dir))


def test_filters_and_pruning_reach_the_scan(spark, small_dir):
    vec = plan_of(qa.qa_vectors(spark, small_dir))
    assert "EqualTo(posting_type,2)" in vec and "EqualTo(posting_type,1)" in vec
    assert "LessThanOrEqual(telfs,4.0)" in plan_of(survey.survey_report(spark, small_dir))
    days = plan_of(ledger.net_by_day(spark, small_dir))
    assert "IsNotNull(amount)" in days and "memo" not in days
    assert "memo" not in plan_of(ledger.ledger_running_total(spark, small_dir))
    top = plan_of(ledger.first_entries(spark, small_dir))
    assert "WindowGroupLimit" in top and "Partial" in top


def test_ranking_a_shuffled_table_runs_nothing_to_choose_its_size(spark):
    shuffled = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    spark.sparkContext.setJobGroup("sizes", "choosing a size")
    assert input_partitions(shuffled) >= 1
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("sizes")
    spark.sparkContext.setJobGroup("", "")
