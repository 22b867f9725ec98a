"""Test jobs on a small synthetic dataset against hand-computed results.

The data includes an exact duplicate, a unit with two versions, null keys, orphan rows and ties.
"""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, grouping_id

from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_crash_tables,
    write_data_dir,
)
from wreckoner.catalogue import get_all_jobs
from wreckoner.plans import breakdowns, caveats
from wreckoner.sources.tables import CrashTables

VIN_A, VIN_B, VIN_M = "A" * 17, "B" * 17, "M" * 17
BIKE, LICENCE = "MOTORCYCLE", "DRIVER LICENSE"
MARCH_21 = datetime(2021, 3, 5)
MARCH_22 = datetime(2022, 3, 7)
APRIL_21 = datetime(2021, 4, 1)
MAY_21 = datetime(2021, 5, 1)


def records(column_names, *rows):
    return [dict(zip(column_names.split(), row)) for row in rows]


def concat_columns(*tables):
    return [
        {name: value for part in parts for name, value in part.items()}
        for parts in zip(*tables)
    ]


UNITS = concat_columns(
    records(
        "crash_id unit_nbr vin veh_body_styl_id veh_make_id veh_color_id "
        "veh_lic_state_id veh_hnr_fl",
        (1, 1, VIN_A, "CAR", "FORD", "RED", "TX", "Y"),
        (1, 2, VIN_M, BIKE, "BMW", "BLUE", "OK", "N"),
        (2, 1, VIN_A, "CAR", "FORD", "RED", "TX", "N"),
        (2, 1, VIN_B, "CAR", "AUDI", "BLUE", "TX", "Y"),
        (3, 1, None, None, None, "NA", "98", "Y"),
        (None, 1, VIN_M, "POLICE MOTORCYCLE", "BMW", "RED", None, "Y"),
    ),
    records(
        "tot_injry_cnt death_cnt crash_ts report_ts contrib_factr_1_id contrib_factr_2_id",
        (1, 2, MARCH_21, APRIL_21, "ALCOHOL", "ALCOHOL"),
        (None, None, MARCH_21, APRIL_21, "NONE", "RAIN"),
        (0, 0, MARCH_22, MAY_21, "RAIN"),
        (3, 0, MARCH_22, APRIL_21, "RAIN"),
        (),
        (2, None),
    ),
    records(
        "veh_dmag_scl_1_id veh_dmag_scl_2_id fin_resp_type_id",
        ("DAMAGED 2", "DAMAGED 5", "INSURANCE"),
        ("NO DAMAGE",),
        ("DAMAGED 6", None, "INSURANCE"),
        ("DAMAGED 6", None, "INSURANCE"),
        ("NA",),
        (),
    ),
)
PERSONS = concat_columns(
    records(
        "crash_id unit_nbr prsn_gndr_id death_cnt prsn_type_id prsn_airbag_id prsn_ethnicity_id",
        (1, 1, "MALE", 1, "DRIVER", "NOT DEPLOYED", "B"),
        (1, 1, "MALE", 1, "OCCUPANT", "NOT DEPLOYED", "A"),
        (1, 2, "MALE", 1, "DRIVER", None, "NA"),
        (1, 9, None, 1),
        (2, 1, "FEMALE", None, "DRIVER", None, "C"),
    ),
    records(
        "drvr_zip prsn_age drvr_lic_cls_id drvr_lic_type_id",
        ("07030", 29, "CLASS C", LICENCE),
        ("07001", 29, "CLASS C", LICENCE),
        (None, 20),
        (),
        ("07030", 999, "UNLICENSED", LICENCE),
    ),
)
CHARGES = records(
    "crash_id unit_nbr charge citation_nbr",
    (1, 1, "SPEEDING", "a"),
    (1, 2, " no  lamp"),
    (2, 1, "SPEEDING", "b"),
    (2, 1, "speeding", "c"),
    (4, 1, "SPEEDING"),
    (None, 1, "SPEEDING"),
)
DAMAGES = records(
    "crash_id damaged_property",
    (1, "NONE"),
    (1, "Fence, POLE,fence"),
    (3, "FENCE,SIGN"),
    (None, "WALL"),
)
ENDORSEMENTS = records(
    "crash_id unit_nbr drvr_lic_endors_id",
    (1, 1, "TANK"),
    (1, 1, "BUS"),
    (1, 1, "NONE"),
    (5, 1, "BUS"),
)
AMENDMENTS = records(
    "amendment_id amended_ts change_type crash_id unit_nbr death_cnt",
    (2, MAY_21, "DELETE", 1, 1, 9),
    (1, MAY_21, "UPSERT", 1, 1, 3),
    (3, None, "UPSERT", 1, 2, 1),
    (4, MAY_21, "REVIEW", 1, 2, 1),
)

EXPECTED = {
    "male_deaths_by_crash": [(1, 3, 0, 1, 4)],
    "two_wheeler_register": [(VIN_M, 1, True, 1)],
    "airbag_fatality_rates": [
        ("FORD", "NOT DEPLOYED", 1, 1, 1.0),
        ("FORD", None, 1, 0, 0.0),
        ("AUDI", None, 1, 0, 0.0),
    ],
    "hit_and_run_cases": [
        (1, 1, VIN_A, "licensed", 1),
        (2, 1, VIN_B, "not_licensed", 2),
        (3, 1, None, "unknown", 0),
    ],
    "no_female_crashes_by_state": [("TX", 2, 1, 0.5)],
    "make_casualty_ranking": [
        ("AUDI", 1, 3, 1, 0.5),
        ("FORD", 2, 3, 2, 1.0),
        (None, 1, None, 3, 1.0),
        ("BMW", 2, None, 4, 1.0),
    ],
    "ethnicity_shares_by_body_style": [
        ("CAR", "C", 2, 0.5, 1),
        ("CAR", "A", 1, 0.25, 2),
        ("CAR", "B", 1, 0.25, 3),
    ],
    "alcohol_crashes_by_zip": [("07001", 1, 1, 1.0), ("07030", 2, 0, 0.0)],
    "severe_insured_crash_list": [(1, 1, "mixed"), (2, 1, "no_rows")],
    "top_states_and_colours": [
        ("state", 1, "TX", 2),
        ("state", 2, "OK", 1),
        ("colour", 1, "BLUE", 2),
        ("colour", 2, "RED", 2),
    ],
    "speeding_make_counts": [("AUDI", 1, 1), ("FORD", 1, 2)],
    "no_female_state_bounds": [("TX", 0, 1), ("OK", 0, 1)],
    "monthly_casualty_trend": [
        ("TX", date(2021, 3, 1), 1, 1, 2, None),
        ("OK", date(2021, 3, 1), 1, 0, 0, None),
        ("TX", date(2022, 3, 1), 1, 0, 0, 1),
    ],
    "contributing_factor_ranking": [("RAIN", 3, 2, 1, 1), ("ALCOHOL", 1, 1, 1, 2)],
    "damage_by_body_style": [
        ("CAR", 5, 1, 1, 1, 1 / 3),
        ("CAR", 6, 2, 2, 0, 2 / 3),
        (BIKE, 0, 1, 0, 1, 1.0),
        (None, None, 1, 0, 1, 1.0),
        ("POLICE MOTORCYCLE", None, 1, 0, 0, 1.0),
    ],
    "driver_age_outcomes": [
        (20, "MALE", 2, 2, 1, 1, 1),
        (None, "FEMALE", 1, 0, 0, 0, 1),
    ],
    "licence_condition_outcomes": [
        ("endorsement", "TANK", 1, 1, 1, 1),
        ("endorsement", "BUS", 2, 1, 1, 1),
        ("endorsement", "NONE", 1, 1, 1, 1),
    ],
    "top_charges_by_state": [("TX", 1, "SPEEDING", 2), ("OK", 1, "NO LAMP", 1)],
    "damaged_property_ranking": [
        ("FENCE", 2, 1, 1),
        ("POLE", 1, 1, 2),
        ("SIGN", 1, 0, 2),
    ],
    "two_unit_collision_matrix": [("CAR", BIKE, 1, 1, 2), (BIKE, "CAR", 1, 0, 0)],
    "crash_summary": [
        (1, MARCH_21.date(), 2, 1, 2, True, True, 4, False, 2, True, True),
        (2, MARCH_22.date(), 1, 3, 0, True, False, 1, True, 2, True, False),
        (3, None, 1, 0, 0, True, False, 0, False, 0, False, True),
        (4, None, 0, 0, 0, False, False, 0, False, 1, True, False),
    ],
    "unit_master": [
        (1, 1, VIN_A, "FORD", "CAR", 2, 1, "07001", "BUS|TANK", ""),
        (1, 2, VIN_M, "BMW", BIKE, 1, 1, None, "", ""),
        (2, 1, VIN_A, "FORD", "CAR", 1, 2, "07030", "", ""),
        (3, 1, None, None, None, 0, 0, None, "", ""),
    ],
    "charged_unit_details": [
        (1, 1, "SPEEDING", "a", "DRIVER", LICENCE, VIN_A, "FORD", "TX", 1, 3),
        (1, 1, "SPEEDING", "a", "OCCUPANT", LICENCE, VIN_A, "FORD", "TX", 1, 3),
        (1, 2, " no  lamp", None, "DRIVER", None, VIN_M, "BMW", "OK", 1, None),
        (2, 1, "SPEEDING", "b", "DRIVER", LICENCE, VIN_A, "FORD", "TX", None, 0),
        (2, 1, "SPEEDING", "b", "DRIVER", LICENCE, VIN_B, "AUDI", "TX", None, 3),
        (2, 1, "speeding", "c", "DRIVER", LICENCE, VIN_A, "FORD", "TX", None, 0),
        (2, 1, "speeding", "c", "DRIVER", LICENCE, VIN_B, "AUDI", "TX", None, 3),
    ],
    "unit_key_conflicts": [
        (
            "units",
            2,
            1,
            2,
            "report_ts,tot_injry_cnt,veh_color_id,veh_hnr_fl,veh_make_id,vin",
        ),
        ("primary_person", 1, 1, 2, "drvr_zip,prsn_ethnicity_id,prsn_type_id"),
    ],
    "orphan_audit": [
        ("units", 6, 1, 1, 1, 4),
        ("primary_person", 5, 0, 1, 1, 4),
        ("charges", 6, 1, 1, 1, 4),
        ("damages", 4, 1, 0, 0, 3),
        ("endorsements", 4, 0, 1, 1, 3),
        ("restrictions", 0, 0, 0, 0, 0),
    ],
    "death_count_mismatches": [(1, 2, 1, None)],
    "unit_version_history": [
        (1, 1, 0, None, APRIL_21, MAY_21, False, 1, 2),
        (1, 1, 1, 1, MAY_21, MAY_21, False, None, 3),
        (1, 1, 2, 2, MAY_21, None, True, None, None),
        (1, 2, 0, None, APRIL_21, None, False, None, None),
        (2, 1, 0, None, APRIL_21, None, False, 3, 0),
        (3, 1, 0, None, None, None, False, None, None),
    ],
    "vehicle_crash_history": [
        (VIN_A, 1, MARCH_21.date(), True, 1, None, 0),
        (VIN_A, 2, MARCH_22.date(), False, 2, 367, 1),
        (VIN_B, 2, MARCH_22.date(), True, 1, None, 0),
        (VIN_M, 1, MARCH_21.date(), False, 1, None, 0),
    ],
    "deaths_per_crash": [(1, 4), (2, None)],
    "crashes_with_known_toll": [(1,)],
    "multiple_death_crashes": [(1, 4)],
    "crashes_without_female": [(1,)],
    "vehicle_count": [(3,)],
    "vehicles_per_make": [("FORD", 1), ("BMW", 1), ("AUDI", 1), (None, 0)],
    "first_units": [(1, 1, "TX"), (2, 1, "TX"), (3, 1, "98"), (None, 1, None)],
    "commonest_colours": [("BLUE", 2, 1), ("RED", 2, 2)],
    "runner_up_states": [("OK", 1, 2)],
}

# For jobs with large results, the expected rows keyed by (job name, filter condition).
EXPECTED_SUBSETS = {
    (
        "column_profile",
        "table_name = 'units' AND column_name IN ('crash_id', 'veh_color_id') "
        "OR column_name = 'charge'",
    ): [
        ("units", "crash_id", 6, 1, 0, 0, 3),
        ("units", "veh_color_id", 6, 0, 1, 0, 3),
        ("charges", "charge", 6, 0, 0, 1, 3),
    ],
    ("frequent_circumstances", "unit_rows > 2 OR item_count = 5"): [
        ("hit_and_run", 1, 4, 4 / 6),
        ("injury", 1, 3, 0.5),
        ("factor=RAIN", 1, 3, 0.5),
        ("style=CAR", 1, 3, 0.5),
        ("hit_and_run|injury", 2, 3, 0.5),
        ("death|factor=ALCOHOL|hit_and_run|injury|style=CAR", 5, 1, 1 / 6),
    ],
    ("casualty_cube", "rolled_up IN (3, 7)"): [
        (3, "TX", None, None, 3, 2, 4, 2),
        (3, "OK", None, None, 1, 1, 0, 0),
        (3, "98", None, None, 1, 1, 0, 0),
        (3, None, None, None, 1, 0, 2, 0),
        (7, None, None, None, 6, 3, 6, 2),
    ],
    ("report_by_year", "analysis IN (1, 2, 10)"): [
        (2021, 1, 1, None, None, 1),
        (2021, 2, 1, None, None, 1),
        (2021, 10, 1, "FORD", None, None),
        (2022, 1, 1, None, None, 0),
        (2022, 2, 1, None, None, 0),
        (2022, 10, 1, "AUDI", None, None),
        (None, 1, 1, None, None, 0),
        (None, 2, 1, None, None, 1),
    ],
}


@pytest.fixture(scope="module")
def by_hand_dir(tmp_path_factory):
    tables = {
        "units": UNITS,
        "primary_person": PERSONS,
        "charges": CHARGES,
        "damages": DAMAGES,
        "endorsements": ENDORSEMENTS,
        "unit_amendments": AMENDMENTS,
    }
    with_duplicates = {name: [*rows, rows[0]] for name, rows in tables.items()}
    return write_data_dir(tmp_path_factory.mktemp("by_hand"), **with_duplicates)


@pytest.mark.parametrize("name", EXPECTED)
def test_full_result_matches_expected(spark, by_hand_dir, name):
    assert_rows_equal(get_all_jobs()[name](spark, by_hand_dir), EXPECTED[name])


@pytest.mark.parametrize(
    ("name", "part"), EXPECTED_SUBSETS, ids=[name for name, _ in EXPECTED_SUBSETS]
)
def test_filtered_result_matches_expected(spark, by_hand_dir, name, part):
    assert_rows_equal(
        get_all_jobs()[name](spark, by_hand_dir).filter(part),
        EXPECTED_SUBSETS[name, part],
    )


def test_split_separates_crashes_with_same_timestamp_and_assigns_every_unit(spark):
    timestamps = [None, MARCH_21, None, MARCH_21, APRIL_21, MARCH_21, None]
    pooled_rows = [
        (0, unit_nbr, timestamp) for unit_nbr, timestamp in enumerate(timestamps, 1)
    ]
    extra_rows = [
        (0, 2, MARCH_21),
        (0, 2, MAY_21),
        (0, None, MAY_21),
        (1, 1, MAY_21),
        (1, 2, MAY_21),
    ]
    tables = make_crash_tables(
        spark, units=records("crash_id unit_nbr crash_ts", *pooled_rows, *extra_rows)
    )
    assert_rows_equal(
        caveats.split_pooled_crashes(tables),
        [
            (0, 1, MARCH_21, 4, 1, 4, 5),
            (0, 2, APRIL_21, 1, 5, 5, 1),
            (0, 3, MARCH_21, 2, 6, 7, 2),
            (0, None, None, 0, None, None, 1),
        ],
    )


def test_label_variant_maps_to_most_frequent_spelling(spark):
    makes = ["Ford", "Ford", "FORD ", "BMW", "bmw", "AUDI", None]
    variants = caveats.find_label_variants(
        make_crash_tables(spark, units=records("veh_make_id", *zip(makes)))
    )
    assert_rows_equal(
        variants.drop("table_name", "column_name"),
        [("FORD ", 1, "Ford"), ("bmw", 1, "BMW")],
    )


def test_cube_on_skewed_data_matches_builtin_cube_without_window(spark):
    dimensions = breakdowns.CUBE_DIMENSIONS
    units = spark.range(9000).selectExpr(
        "if(id % 3 = 0, -1, nullif(id DIV 4, 5)) AS crash_id",
        *(
            f"string(nullif(id % {n}, 0)) AS {name}"
            for name, n in zip(dimensions, (2, 5, 7))
        ),
        "int(id) AS tot_injry_cnt",
        "1 AS death_cnt",
    )
    aggregations = (
        count("*"),
        count_distinct("crash_id"),
        F.sum("tot_injry_cnt"),
        F.sum("death_cnt"),
    )
    cube = breakdowns.cube_casualties(CrashTables.of(units=units))
    builtin_cube = units.cube(*dimensions).agg(*aggregations, grouping_id())
    assert_rows_equal(cube, [(row[-1], *row[:-1]) for row in builtin_cube.collect()])
    assert "Window" not in get_executed_plan(cube)
