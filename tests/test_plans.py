"""Test the query plans and invariants of the ten analyses, which small results cannot verify."""

import re

import pytest
from pyspark.sql.functions import rand

from tests.support import get_executed_plan, collect_rows, settings
from wreckoner.operators import joins
from wreckoner.plans import analyses
from wreckoner.plans.report import QUERIED_TABLES
from wreckoner.sources.tables import CrashTables, open_tables

parametrize_analyses = pytest.mark.parametrize(
    "analysis", analyses.ANALYSES, ids=lambda analysis: str(analysis.number)
)


@pytest.fixture
def plan_at_scale(spark, typical_dir):
    """Yield a function that plans an analysis as if all tables were too large to auto-broadcast."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "9999",
    }
    with settings(spark, spark_conf):
        yield lambda analysis: get_executed_plan(
            analysis.answer(open_tables(spark, typical_dir))
        )


@parametrize_analyses
def test_plans_have_only_equi_joins_and_no_python_udfs(plan_at_scale, analysis):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas", plan_at_scale(analysis)
    )


@parametrize_analyses
def test_only_top_states_and_colours_are_broadcast(plan_at_scale, analysis):
    expected_broadcasts = 2 if analysis is analyses.SPEEDING_MAKES else 0
    assert plan_at_scale(analysis).count("BroadcastExchange") == expected_broadcasts


@parametrize_analyses
def test_unused_columns_are_never_shuffled(plan_at_scale, analysis):
    assert not re.search("Exchange .*(report_ts|prsn_age)", plan_at_scale(analysis))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_at_scale):
    plan = plan_at_scale(analyses.TWO_WHEELERS)
    assert (
        "PushedFilters: [In(veh_body_styl_id, [MOTORCYCLE,POLICE MOTORCYCLE])]" in plan
    )
    assert "ReadSchema: struct<vin:string,veh_body_styl_id:string>" in plan


@pytest.mark.parametrize(
    ("analysis", "most"), [(analyses.ETHNICITIES, 2), (analyses.SPEEDING_MAKES, 5)]
)
def test_unit_level_shuffle_count_is_bounded(spark, typical_dir, analysis, most):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = analysis.answer(open_tables(spark, typical_dir))
        result.collect()
    final_plan = get_executed_plan(result).partition("== Initial Plan ==")[0]
    assert 0 < final_plan.count("- Exchange hashpartitioning(crash_id") <= most


def test_building_analyses_triggers_no_jobs_except_hot_key_detection(
    spark, typical_dir, monkeypatch
):
    monkeypatch.setattr(joins, "find_hot_keys", lambda *_: None)
    source_tables = open_tables(spark, typical_dir)
    tables = CrashTables.of(
        **{spec.name: source_tables[spec.name] for spec in QUERIED_TABLES}
    )
    tracker = spark.sparkContext.statusTracker()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    last_job_id = max(tracker.getJobIdsForGroup())
    for analysis in analyses.ANALYSES:
        analysis.answer(tables)
    listener_bus.waitUntilEmpty()
    assert max(tracker.getJobIdsForGroup()) == last_job_id


@parametrize_analyses
def test_results_are_invariant_to_duplicates_and_row_order(
    spark, awkward_dir, analysis
):
    tables = open_tables(spark, awkward_dir)
    perturbed = CrashTables(
        lambda name: tables[name]
        .union(tables[name])
        .repartition(5)
        .sortWithinPartitions(rand(1))
    )
    assert collect_rows(analysis.answer(perturbed)) == collect_rows(
        analysis.answer(tables)
    )
