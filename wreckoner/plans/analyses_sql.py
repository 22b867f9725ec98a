"""DuckDB SQL for the ten analyses, plus fragments shared with other queries."""

DISTINCT_UNITS = "(SELECT DISTINCT * FROM units)"
DISTINCT_PERSONS = "(SELECT DISTINCT * FROM primary_person)"
DISTINCT_CHARGES = "(SELECT DISTINCT * FROM charges)"

INVOLVES_ALCOHOL = """(contrib_factr_1_id LIKE '%ALCOHOL%' OR contrib_factr_2_id LIKE '%ALCOHOL%'
    OR contrib_factr_p1_id LIKE '%ALCOHOL%')"""

IS_SEVERE_INSURED_CAR = """(
    (veh_dmag_scl_1_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
     OR veh_dmag_scl_2_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'))
    AND fin_resp_type_id LIKE '%INSURANCE%' AND veh_body_styl_id LIKE '%CAR%')"""

HAS_KNOWN_BODY_STYLE = """
    veh_body_styl_id NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')"""

# Extract the integer first: DuckDB's cast also accepts fractions, exponents and hexadecimal.
NUMERIC_STATE = r"""
    TRY_CAST(regexp_extract(veh_lic_state_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)"""

MALE_FATALITY_CRASHES = f"""
SELECT count(*) AS no_of_crashes_of_male_death_gt_2
FROM (SELECT crash_id FROM {DISTINCT_PERSONS}
      WHERE prsn_gndr_id = 'MALE' AND death_cnt = 1
      GROUP BY crash_id HAVING count(*) > 2)
"""

TWO_WHEELER_COUNT = """
SELECT count(DISTINCT vin) AS no_of_distinct_two_wheelers
FROM units WHERE veh_body_styl_id IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
"""

FATAL_NO_AIRBAG_MAKES = """
SELECT veh_make_id, count(DISTINCT vin) AS count_of_vehicles_per_veh_make
FROM primary_person p JOIN units USING (crash_id, unit_nbr)
WHERE prsn_type_id LIKE '%DRIVER%' AND prsn_airbag_id = 'NOT DEPLOYED' AND p.death_cnt = 1
  AND veh_body_styl_id LIKE '%CAR%'
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 5
"""

LICENSED_HIT_AND_RUN = """
SELECT count(DISTINCT vin) AS no_of_vehicles
FROM primary_person JOIN units USING (crash_id, unit_nbr)
WHERE prsn_type_id LIKE '%DRIVER%' AND drvr_lic_cls_id LIKE '%CLASS%' AND veh_hnr_fl = 'Y'
"""

CRASH_STATES = """
SELECT crash_id, unit_nbr, veh_lic_state_id FROM units
QUALIFY row_number() OVER (
    PARTITION BY crash_id ORDER BY unit_nbr NULLS LAST, veh_lic_state_id NULLS LAST) = 1
"""

CRASHES_WITHOUT_FEMALE = """
SELECT crash_id FROM primary_person
GROUP BY crash_id HAVING count(*) FILTER (prsn_gndr_id = 'FEMALE') = 0
"""

TOP_STATE_NO_FEMALE = f"""
SELECT veh_lic_state_id, count(*) AS "count"
FROM ({CRASH_STATES}) JOIN ({CRASHES_WITHOUT_FEMALE}) USING (crash_id)
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 1
"""

INJURY_RANK_MAKES = f"""
SELECT veh_make_id,
       sum(tot_injry_cnt::BIGINT + death_cnt)::BIGINT AS total_injuries_veh_makeid,
       row_number() OVER (
           ORDER BY total_injuries_veh_makeid DESC NULLS LAST, veh_make_id NULLS FIRST
       )::INTEGER AS "row"
FROM {DISTINCT_UNITS} GROUP BY veh_make_id
QUALIFY "row" BETWEEN 3 AND 5 ORDER BY "row"
"""

PERSONS_PER_STYLE_AND_ETHNICITY = f"""
SELECT veh_body_styl_id, prsn_ethnicity_id, count(*) AS persons
FROM {DISTINCT_PERSONS} JOIN {DISTINCT_UNITS} USING (crash_id, unit_nbr)
WHERE prsn_ethnicity_id NOT IN ('NA', 'UNKNOWN') AND {HAS_KNOWN_BODY_STYLE}
GROUP BY 1, 2
"""

TOP_ETHNICITY_BY_BODY_STYLE = f"""
SELECT veh_body_styl_id, prsn_ethnicity_id FROM ({PERSONS_PER_STYLE_AND_ETHNICITY})
QUALIFY row_number() OVER (
    PARTITION BY veh_body_styl_id ORDER BY persons DESC, prsn_ethnicity_id) = 1
ORDER BY veh_body_styl_id
"""

ALCOHOL_CRASHES_PER_ZIP = f"""
SELECT drvr_zip, count(*) AS alcohol_crashes
FROM (SELECT drvr_zip FROM units JOIN primary_person USING (crash_id, unit_nbr)
      WHERE drvr_zip IS NOT NULL AND veh_body_styl_id LIKE '%CAR%' AND {INVOLVES_ALCOHOL}
      QUALIFY row_number() OVER (PARTITION BY crash_id ORDER BY unit_nbr, drvr_zip) = 1)
GROUP BY drvr_zip
"""

ALCOHOL_CRASH_ZIPS = f"""
SELECT drvr_zip FROM ({ALCOHOL_CRASHES_PER_ZIP}) ORDER BY alcohol_crashes DESC, drvr_zip LIMIT 5
"""

SEVERE_INSURED_CRASHES = f"""
SELECT count(DISTINCT crash_id) AS count_of_distinct_crash_ids
FROM (SELECT DISTINCT crash_id FROM units WHERE {IS_SEVERE_INSURED_CAR})
LEFT JOIN damages USING (crash_id)
WHERE coalesce(damaged_property, 'NONE') = 'NONE'
"""

TOP_STATES = f"""
SELECT label, count(*) AS unit_count
FROM (SELECT min(veh_lic_state_id) AS label FROM units JOIN charges USING (crash_id, unit_nbr)
      WHERE {NUMERIC_STATE} IS NULL GROUP BY crash_id, unit_nbr)
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 25
"""

TOP_COLOURS = """
SELECT label, count(*) AS unit_count
FROM (SELECT min(veh_color_id) AS label FROM units
      WHERE veh_color_id <> 'NA' GROUP BY crash_id, unit_nbr)
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10
"""

SPEEDING_UNITS_PER_MAKE = f"""
SELECT veh_make_id, count(*) AS unit_count
FROM (SELECT min(veh_make_id) AS veh_make_id
      FROM units
      JOIN charges USING (crash_id, unit_nbr)
      JOIN primary_person USING (crash_id, unit_nbr)
      WHERE charge LIKE '%SPEED%'
        AND drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
        AND veh_lic_state_id IN (SELECT label FROM ({TOP_STATES}))
        AND veh_color_id IN (SELECT label FROM ({TOP_COLOURS}))
      GROUP BY crash_id, unit_nbr)
GROUP BY veh_make_id
"""

SPEEDING_MAKES = f"""
SELECT veh_make_id FROM ({SPEEDING_UNITS_PER_MAKE})
ORDER BY unit_count DESC, veh_make_id NULLS FIRST LIMIT 5
"""
