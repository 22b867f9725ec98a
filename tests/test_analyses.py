"""Edge-case tests for the ten analyses, using minimal datasets."""

import pytest

from tests.support import collect_rows, run_sql, settings, make_crash_tables
from wreckoner.plans import analyses, analyses_sql

CAR = "PASSENGER CAR, 4-DOOR"


def make_row(crash_id, unit_nbr=1, **values):
    return {"crash_id": crash_id, "unit_nbr": unit_nbr, **values}


@pytest.fixture
def answer(spark):
    return lambda analysis, **rows_by_table: collect_rows(
        analysis.answer(make_crash_tables(spark, **rows_by_table))
    )


def test_male_fatalities_are_deduplicated_and_require_death_count_of_one(answer):
    def make_fatalities(crash_id, unit_nbrs, death_cnt=1):
        return [
            make_row(crash_id, n, prsn_gndr_id="MALE", death_cnt=death_cnt)
            for n in unit_nbrs
        ]

    persons = (
        make_fatalities(1, [1, 2, 3])
        + make_fatalities(2, [1, 2, 2])
        + make_fatalities(3, [1], death_cnt=3)
    )
    assert answer(analyses.MALE_FATALITIES, primary_person=persons) == [(1,)]
    assert answer(
        analyses.MALE_FATALITIES, primary_person=make_fatalities(None, [1, 2, 3])
    ) == [(1,)]


def test_two_wheelers_are_counted_by_distinct_non_null_vin(answer):
    vins = enumerate(["V1", "V1", None])
    units = [
        make_row(crash_id, vin=vin, veh_body_styl_id="MOTORCYCLE")
        for crash_id, vin in vins
    ]
    assert answer(analyses.TWO_WHEELERS, units=units) == [(1,)]


def test_airbag_ranking_uses_person_level_death_count(answer):
    person = {"prsn_type_id": "DRIVER", "prsn_airbag_id": "NOT DEPLOYED"}
    units = [
        make_row(
            1, vin="V1", veh_make_id="PASSENGER DIED", veh_body_styl_id=CAR, death_cnt=1
        ),
        make_row(2, vin=None, veh_make_id="NO VIN", veh_body_styl_id=CAR),
        make_row(3, vin="V3", veh_make_id="VAN", veh_body_styl_id="CARGO VAN"),
        make_row(4, vin="V4", veh_make_id=None, veh_body_styl_id=CAR),
    ]
    persons = [
        make_row(crash_id, death_cnt=int(crash_id > 1), **person)
        for crash_id in (1, 2, 3, 4)
    ]
    ranking = answer(analyses.NO_AIRBAG_MAKES, units=units, primary_person=persons)
    assert ranking == [(None, 1), ("VAN", 1), ("NO VIN", 0)]


def test_hit_and_run_requires_driver_and_licence_on_same_row(answer):
    units = [
        make_row(crash_id, vin=f"V{crash_id}", veh_hnr_fl="Y")
        for crash_id in (1, 2, 3, None)
    ]
    persons = [
        make_row(1, prsn_type_id="DRIVER", drvr_lic_cls_id="CLASS C"),
        make_row(2, prsn_type_id="DRIVER", drvr_lic_cls_id="UNLICENSED"),
        make_row(2, prsn_type_id="OCCUPANT", drvr_lic_cls_id="CLASS C"),
        make_row(3, prsn_type_id="DRIVER"),
        make_row(None, prsn_type_id="DRIVER", drvr_lic_cls_id="CLASS C"),
    ]
    assert answer(analyses.HIT_AND_RUNS, units=units, primary_person=persons) == [(1,)]


def test_no_female_crash_requires_person_rows_and_uses_first_unit_state(answer):
    units = [
        make_row(1, None, veh_lic_state_id="AA"),
        make_row(1, 1, veh_lic_state_id=None),
        make_row(1, 1, veh_lic_state_id="XT"),
        make_row(1, 2, veh_lic_state_id="BB"),
        make_row(2, veh_lic_state_id="CC"),
        make_row(3, veh_lic_state_id="CC"),
    ]
    persons = [
        make_row(1),
        make_row(3, prsn_gndr_id="MALE"),
        make_row(3, 2, prsn_gndr_id="FEMALE"),
    ]
    assert answer(analyses.NO_FEMALE_STATE, units=units, primary_person=persons) == [
        ("XT", 1)
    ]


def test_row_with_null_injury_or_death_count_adds_no_casualties(answer):
    counts = [("A", 9, 0), (None, 8, 0), ("C", 2, 1), ("C", 2, 1), ("C", None, 1)]
    counts += [("D", None, 5), ("E", 0, 0), ("F", 1, None)]
    units = [
        make_row(1, veh_make_id=make, tot_injry_cnt=injuries, death_cnt=deaths)
        for make, injuries, deaths in counts
    ]
    assert answer(analyses.INJURY_MAKES, units=units) == [
        ("C", 3, 3),
        ("E", 0, 4),
        ("D", None, 5),
    ]
    assert answer(analyses.INJURY_MAKES, units=units[:2]) == []


def test_ethnicity_ties_break_alphabetically_and_duplicate_join_keys_fan_out(answer):
    one_space = "OTHER (EXPLAIN IN NARRATIVE)"
    two_spaces = "OTHER  (EXPLAIN IN NARRATIVE)"
    units = [
        make_row(1, veh_body_styl_id=one_space),
        make_row(1, veh_body_styl_id=two_spaces),
        make_row(2, veh_body_styl_id=CAR),
        make_row(3, veh_body_styl_id=CAR, vin="V1"),
        make_row(3, veh_body_styl_id=CAR, vin="V2"),
    ]
    ethnicities = [(1, "B"), (1, "A"), (2, "A"), (3, "B")]
    persons = [
        make_row(crash_id, prsn_ethnicity_id=ethnicity)
        for crash_id, ethnicity in ethnicities
    ]
    modes = answer(analyses.ETHNICITIES, units=units, primary_person=persons)
    assert modes == [(one_space, "A"), (CAR, "B")]


def test_alcohol_crash_is_attributed_to_first_qualifying_car(answer):
    units = [
        make_row(1, 1, veh_body_styl_id=CAR),
        make_row(1, 2, veh_body_styl_id=CAR, contrib_factr_2_id="ALCOHOL"),
        make_row(1, 3, veh_body_styl_id=CAR, contrib_factr_1_id="ALCOHOL"),
    ]
    persons = [
        make_row(1, n, drvr_zip=zip_code)
        for n, zip_code in [(1, "01000"), (2, "07030"), (3, "02000")]
    ]
    assert answer(analyses.ALCOHOL_ZIPS, units=units, primary_person=persons) == [
        ("07030",)
    ]


def test_severe_insured_includes_crash_with_any_no_damage_row(answer):
    severely_damaged_car = {"veh_body_styl_id": CAR, "veh_dmag_scl_2_id": "DAMAGED 5"}
    units = [
        make_row(n, fin_resp_type_id="INSURANCE", **severely_damaged_car)
        for n in (1, 2, 3, 4, None)
    ]
    reports = [(2, None), (3, "NONE"), (3, "FENCE"), (4, "FENCE")]
    damages = [
        {"crash_id": crash_id, "damaged_property": text} for crash_id, text in reports
    ]
    assert answer(analyses.SEVERE_INSURED, units=units, damages=damages) == [(3,)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_state_ranking_includes_null_and_excludes_numeric_codes(spark, ansi):
    states = [None, None, "98", "98", *(f"S{number:02d}" for number in range(25))]
    crash_ids = range(len(states))
    tables = make_crash_tables(
        spark,
        units=[
            make_row(
                crash_id, veh_lic_state_id=state, veh_color_id="RED", veh_make_id="ALFA"
            )
            for crash_id, state in enumerate(states)
        ],
        charges=[
            make_row(n, charge=charge)
            for n in crash_ids
            for charge in ("SPEEDING", "TOP SPEED")
        ],
        primary_person=[
            make_row(n, drvr_lic_type_id="DRIVER LICENSE") for n in crash_ids
        ],
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert collect_rows(analyses.rank_speeding_makes(tables)) == [("ALFA", 24, 1)]


@pytest.mark.parametrize(
    "job",
    [
        analyses.fatal_no_airbag_makes,
        analyses.injury_rank_makes,
        analyses.top_ethnicity_by_body_style,
        analyses.alcohol_crash_zips,
        analyses.speeding_makes,
    ],
)
def test_rankings_are_written_in_order(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path), "orc")
    expected = run_sql(awkward_dir, getattr(analyses_sql, job.__name__.upper()))
    assert collect_rows(spark.read.orc(str(tmp_path))) == expected
