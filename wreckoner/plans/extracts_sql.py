"""DuckDB SQL queries for the extracts."""

from wreckoner.plans import analyses_sql as sql
from wreckoner.plans.breakdowns_sql import DAMAGE_LEVEL
from wreckoner.plans.details_sql import SPEEDING_MAKE_COUNTS, TOP_STATES_AND_COLOURS
from wreckoner.plans.marts_sql import CHARGED_UNIT_DETAILS

VEHICLE_IDENTITIES = """
SELECT crash_id, unit_nbr, vin, veh_make_id, veh_body_styl_id, veh_color_id FROM units
"""

UNIT_DAMAGE_LEVELS = f"""
SELECT crash_id, unit_nbr, veh_dmag_scl_1_id, veh_dmag_scl_2_id, {DAMAGE_LEVEL} AS damage_level
FROM units
"""

UNIT_CASUALTIES = """
SELECT crash_id, unit_nbr, tot_injry_cnt, death_cnt, tot_injry_cnt::BIGINT + death_cnt AS casualties
FROM units
"""

FEMALE_FLAGS = """
SELECT crash_id, unit_nbr, prsn_gndr_id,
       CASE WHEN prsn_gndr_id = 'FEMALE' THEN 1 ELSE 0 END AS female
FROM primary_person
"""

STATE_CODES = f"""
SELECT crash_id, unit_nbr, veh_lic_state_id, {sql.NUMERIC_STATE} AS state_code FROM units
"""

DISTINCT_UNITS = "SELECT DISTINCT * FROM units"

INJURIOUS_HIT_AND_RUNS = """
SELECT crash_id, unit_nbr, vin, veh_color_id, tot_injry_cnt FROM units
WHERE veh_hnr_fl = 'Y' AND veh_color_id <> 'NA' AND tot_injry_cnt > 0
"""

UNPROTECTED_DEATHS = """
SELECT crash_id, unit_nbr, prsn_rest_id, prsn_airbag_id, drvr_lic_cls_id FROM primary_person
WHERE death_cnt = 1 AND (prsn_rest_id = 'NONE' OR prsn_airbag_id = 'NOT DEPLOYED')
  AND drvr_lic_cls_id NOT LIKE '%CLASS%'
"""

TWO_WHEELER_UNITS = """
SELECT crash_id, unit_nbr, vin, veh_body_styl_id FROM units
WHERE veh_body_styl_id IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
"""

UNITS_OF_KNOWN_STYLE = f"""
SELECT crash_id, unit_nbr, veh_body_styl_id FROM units WHERE {sql.HAS_KNOWN_BODY_STYLE}
"""

YOUNG_PERSONS = """
SELECT crash_id, unit_nbr, prsn_type_id, prsn_age FROM primary_person
WHERE prsn_age BETWEEN 16 AND 24
"""

UNITS_WITHOUT_VIN = """
SELECT crash_id, unit_nbr, veh_make_id, veh_body_styl_id FROM units WHERE vin IS NULL
"""

PERSONS_WITH_ZIP = """
SELECT crash_id, unit_nbr, drvr_zip FROM primary_person WHERE drvr_zip IS NOT NULL
"""

ALCOHOL_UNITS = f"""
SELECT crash_id, unit_nbr, contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id
FROM units WHERE {sql.INVOLVES_ALCOHOL}
"""

SPEEDING_CHARGES = (
    "SELECT crash_id, unit_nbr, charge FROM charges WHERE contains(charge, 'SPEED')"
)

UNITS_BY_COVER = """
SELECT crash_id, unit_nbr, fin_resp_type_id FROM units WHERE fin_resp_type_id LIKE '%INSURANCE%'
"""

PERSONS_WITH_VEHICLES = f"""
SELECT crash_id, unit_nbr, prsn_type_id, prsn_ethnicity_id, vin, veh_body_styl_id
FROM {sql.DISTINCT_PERSONS} JOIN {sql.DISTINCT_UNITS} USING (crash_id, unit_nbr)
"""

PERSON_AND_UNIT_DEATHS = f"""
SELECT crash_id, unit_nbr, p.death_cnt AS person_deaths, u.death_cnt AS unit_deaths
FROM {sql.DISTINCT_PERSONS} p JOIN {sql.DISTINCT_UNITS} u USING (crash_id, unit_nbr)
"""

CRASHES_WITHOUT_FEMALE = sql.CRASHES_WITHOUT_FEMALE

UNITS_IN_NO_FEMALE_CRASHES = f"""
SELECT DISTINCT crash_id, unit_nbr, veh_lic_state_id
FROM units JOIN ({CRASHES_WITHOUT_FEMALE}) USING (crash_id)
"""

UNITS_WITH_DAMAGE_REPORTS = """
FROM (SELECT DISTINCT crash_id, unit_nbr FROM units)
LEFT JOIN (SELECT crash_id, count(*) AS damage_rows,
                  count(*) FILTER (coalesce(damaged_property, 'NONE') = 'NONE') AS clear_rows
           FROM (SELECT DISTINCT * FROM damages) GROUP BY 1) USING (crash_id)
"""

LICENSED_SPEEDING_CHARGES = f"""
FROM ({CHARGED_UNIT_DETAILS})
WHERE charge LIKE '%SPEED%' AND drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
"""

TOP_SPEEDING_MAKE_COUNTS = f"FROM ({SPEEDING_MAKE_COUNTS}) WHERE place <= 5"

FIRST_UNITS = sql.CRASH_STATES

UNITS_PER_MAKE_AND_COLOUR = f"""
SELECT veh_make_id, veh_color_id, count(*) AS unit_rows FROM {sql.DISTINCT_UNITS} GROUP BY 1, 2
"""

DEATHS_PER_CRASH = f"""
SELECT crash_id, sum(death_cnt)::BIGINT AS deaths FROM {sql.DISTINCT_PERSONS} GROUP BY 1
"""

CRASHES_WITH_KNOWN_TOLL = f"SELECT count(deaths) AS crashes FROM ({DEATHS_PER_CRASH})"

MULTIPLE_DEATH_CRASHES = f"FROM ({DEATHS_PER_CRASH}) WHERE deaths > 1"

VEHICLE_COUNT = "SELECT count(DISTINCT vin) AS vehicles FROM units"

VEHICLES_PER_MAKE = (
    "SELECT veh_make_id, count(DISTINCT vin) AS vehicles FROM units GROUP BY 1"
)

MAKES_BY_VEHICLES = (
    f"{VEHICLES_PER_MAKE} ORDER BY vehicles DESC, veh_make_id NULLS FIRST"
)

COMMONEST_COLOURS = f"""
SELECT label AS veh_color_id, unit_count, place FROM ({TOP_STATES_AND_COLOURS})
WHERE list_name = 'colour'
"""

RUNNER_UP_STATES = f"""
SELECT label AS veh_lic_state_id, unit_count, place FROM ({TOP_STATES_AND_COLOURS})
WHERE list_name = 'state' AND place BETWEEN 2 AND 5
"""

COMMONEST_COLOUR_PER_MAKE = f"""
FROM ({UNITS_PER_MAKE_AND_COLOUR})
QUALIFY row_number() OVER (
    PARTITION BY veh_make_id ORDER BY unit_rows DESC, veh_color_id NULLS FIRST) = 1
"""
