"""Check that each estimate is within its documented error bound of the exact value."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_rows, run_sql
from wreckoner.plans import estimates
from wreckoner.plans.analyses_sql import DISTINCT_CHARGES, DISTINCT_UNITS
from wreckoner.sources.tables import CrashTables


def assert_close_counts(result, exact_rows):
    estimated = {label: counts for label, *counts in collect_rows(result)}
    exact = {label: counts for label, *counts in exact_rows}
    assert estimated.keys() == exact.keys()
    for label, counts in exact.items():
        assert estimated[label] == pytest.approx(counts, rel=0.05)


def test_vehicles_per_make(spark, data_dir):
    exact_sql = """
        SELECT veh_make_id, count(DISTINCT vin),
               count(DISTINCT vin) FILTER (veh_body_styl_id IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')),
               count(DISTINCT vin) FILTER (veh_hnr_fl = 'Y')
        FROM units GROUP BY 1"""
    result = estimates.approx_vehicles_by_make(spark, data_dir)
    assert_close_counts(result, run_sql(data_dir, exact_sql))


def test_vehicles_per_period(spark, data_dir):
    exact_sql = """
        SELECT period, count(DISTINCT vin), count(DISTINCT crash_id)
        FROM (SELECT *, unnest([strftime(crash_ts, '%Y-%m'), strftime(crash_ts, '%Y'), 'all'])
                            AS period
              FROM units WHERE crash_ts IS NOT NULL)
        GROUP BY 1"""
    assert_close_counts(
        estimates.approx_vehicle_rollup(spark, data_dir), run_sql(data_dir, exact_sql)
    )


def test_high_cardinality_sketches_are_compact_accurate_and_ignore_duplicates(spark):
    units = spark.range(300_000).selectExpr(
        "id AS crash_id",
        "string(id) AS vin",
        "'ALFA' AS veh_make_id",
        "'MOTORCYCLE' AS veh_body_styl_id",
        "'N' AS veh_hnr_fl",
        "TIMESTAMP_NTZ '2022-05-01 00:00:00' AS crash_ts",
    )
    tables = CrashTables.of(units=units)
    duplicated_tables = CrashTables.of(units=units.union(units))
    per_make = estimates.estimate_vehicles_per_make(tables)
    assert_close_counts(per_make, [("ALFA", 300_000, 300_000, 0)])
    assert_rows_equal(
        estimates.estimate_vehicles_per_make(duplicated_tables), per_make.collect()
    )
    monthly_sketches = estimates.build_monthly_sketches(tables)
    assert len(monthly_sketches.first().vehicles) < 20_000
    expected = [(period, 300_000, 300_000) for period in ("2022-05", "2022", "all")]
    assert_close_counts(estimates.roll_up_months(monthly_sketches), expected)


def assert_frequent_items(result, exact):
    estimated = dict(collect_rows(result))
    total = sum(exact.values())
    assert {
        charge for charge in exact if exact[charge] >= 0.005 * total
    } <= estimated.keys()
    for charge, count in estimated.items():
        assert (
            exact[charge] >= 0.004 * total
            and abs(count - exact[charge]) <= 0.001 * total
        )


def test_frequent_charges(spark, data_dir):
    exact_sql = f"SELECT charge, count(*) FROM {DISTINCT_CHARGES} WHERE charge NOT NULL GROUP BY 1"
    result = estimates.approx_frequent_charges(spark, data_dir)
    assert_frequent_items(result, dict(run_sql(data_dir, exact_sql)))


def test_frequent_charges_when_cardinality_exceeds_sketch_capacity(spark):
    charges = spark.range(200_000).selectExpr(
        "id",
        """CASE WHEN id % 200 = 0 THEN 'JUST FREQUENT'
                WHEN id % 250 = 1 AND id > 1 THEN 'JUST RARE' ELSE string(id) END AS charge""",
    )
    result = estimates.estimate_frequent_charges(CrashTables.of(charges=charges))
    assert_frequent_items(
        result, dict(collect_rows(charges.groupBy("charge").agg(F.count("*"))))
    )


def test_report_delays(spark, data_dir):
    exact_sql = f"""
        SELECT veh_lic_state_id,
               list_sort(list((epoch_us(report_ts) - epoch_us(crash_ts)) // 1000000))
        FROM {DISTINCT_UNITS} WHERE crash_ts NOT NULL AND report_ts NOT NULL GROUP BY 1"""
    delays_by_state = dict(run_sql(data_dir, exact_sql))
    result = collect_rows(estimates.approx_report_delay(spark, data_dir))
    assert len(result) == len(delays_by_state)
    for state, count, *quantiles in result:
        delays = delays_by_state[state]
        assert count == len(delays) and quantiles == sorted(quantiles)
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(delays, delay) + 1, bisect_right(delays, delay) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )
