"""DuckDB SQL queries for the detail tables underlying the ten analyses."""

from wreckoner.plans import analyses_sql as sql

MALE_DEATHS_BY_CRASH = f"""
SELECT crash_id,
       count(*) FILTER (death_cnt = 1 AND prsn_gndr_id = 'MALE') AS males_killed,
       count(*) FILTER (death_cnt = 1 AND prsn_gndr_id = 'FEMALE') AS females_killed,
       count(*) FILTER (death_cnt = 1 AND coalesce(prsn_gndr_id, '') NOT IN ('MALE', 'FEMALE'))
           AS others_killed,
       count(*) AS person_rows
FROM {sql.DISTINCT_PERSONS} GROUP BY crash_id HAVING males_killed > 2
"""

TWO_WHEELER_REGISTER = """
SELECT vin, count(DISTINCT u.crash_id) AS crashes,
       bool_or(veh_body_styl_id = 'POLICE MOTORCYCLE') AS police,
       count(DISTINCT c.crash_id) AS booked_crashes
FROM units u LEFT JOIN charges c ON u.crash_id = c.crash_id AND u.unit_nbr = c.unit_nbr
WHERE vin IS NOT NULL AND veh_body_styl_id IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
GROUP BY vin
"""

AIRBAG_FATALITY_RATES = f"""
SELECT veh_make_id, prsn_airbag_id, count(*) AS drivers,
       count(*) FILTER (p.death_cnt = 1) AS killed, killed / drivers AS death_rate
FROM {sql.DISTINCT_PERSONS} p JOIN {sql.DISTINCT_UNITS} USING (crash_id, unit_nbr)
WHERE prsn_type_id LIKE '%DRIVER%' AND veh_body_styl_id LIKE '%CAR%'
GROUP BY 1, 2
"""

HIT_AND_RUN_CASES = f"""
WITH cases AS (
    SELECT crash_id, unit_nbr, min(vin) AS vin FROM units
    WHERE veh_hnr_fl = 'Y' AND crash_id IS NOT NULL AND unit_nbr IS NOT NULL GROUP BY 1, 2),
drivers AS (FROM primary_person WHERE prsn_type_id LIKE '%DRIVER%')
SELECT *,
       CASE WHEN EXISTS (FROM drivers d WHERE d.crash_id = u.crash_id AND d.unit_nbr = u.unit_nbr
                         AND drvr_lic_cls_id LIKE '%CLASS%') THEN 'licensed'
            WHEN EXISTS (FROM drivers d WHERE d.crash_id = u.crash_id AND d.unit_nbr = u.unit_nbr)
                THEN 'not_licensed'
            ELSE 'unknown' END AS driver_status,
       (SELECT count(*) FROM {sql.DISTINCT_CHARGES} c
        WHERE c.crash_id = u.crash_id AND c.unit_nbr = u.unit_nbr) AS charge_rows
FROM cases u
"""

NO_FEMALE_CRASHES_BY_STATE = f"""
SELECT veh_lic_state_id, count(*) AS crashes,
       count(*) FILTER (crash_id IN ({sql.CRASHES_WITHOUT_FEMALE})) AS no_female_crashes,
       count(*) FILTER (crash_id IN ({sql.CRASHES_WITHOUT_FEMALE})) / count(*) AS share
FROM ({sql.CRASH_STATES}) SEMI JOIN primary_person USING (crash_id)
GROUP BY 1
"""

MAKE_CASUALTY_RANKING = f"""
SELECT *, row_number() OVER ranking::INTEGER AS place,
       sum(coalesce(casualties, 0)) OVER ranking / nullif(sum(casualties) OVER (), 0)
           AS running_share
FROM (SELECT veh_make_id, count(*) AS unit_rows,
             sum(tot_injry_cnt::BIGINT + death_cnt)::BIGINT AS casualties
      FROM {sql.DISTINCT_UNITS} GROUP BY 1)
WINDOW ranking AS (ORDER BY casualties DESC NULLS LAST, veh_make_id NULLS FIRST)
"""

ETHNICITY_SHARES_BY_BODY_STYLE = f"""
SELECT *, persons / sum(persons) OVER (PARTITION BY veh_body_styl_id) AS share,
       row_number() OVER (
           PARTITION BY veh_body_styl_id ORDER BY persons DESC, prsn_ethnicity_id)::INTEGER AS place
FROM ({sql.PERSONS_PER_STYLE_AND_ETHNICITY})
"""

ALCOHOL_CRASHES_BY_ZIP = f"""
SELECT drvr_zip, crashes, coalesce(a.alcohol_crashes, 0) AS alcohol_crashes,
       coalesce(a.alcohol_crashes, 0) / crashes AS share
FROM (SELECT drvr_zip, count(DISTINCT crash_id) AS crashes
      FROM units JOIN primary_person USING (crash_id, unit_nbr)
      WHERE drvr_zip IS NOT NULL AND veh_body_styl_id LIKE '%CAR%' GROUP BY 1)
LEFT JOIN ({sql.ALCOHOL_CRASHES_PER_ZIP}) a USING (drvr_zip)
"""

SEVERE_INSURED_CRASH_LIST = f"""
SELECT crash_id, severe_units,
       CASE WHEN all_rows IS NULL THEN 'no_rows' WHEN clear_rows = all_rows THEN 'clear'
            ELSE 'mixed' END AS evidence
FROM (SELECT crash_id, count(DISTINCT unit_nbr) AS severe_units FROM units
      WHERE crash_id IS NOT NULL AND {sql.IS_SEVERE_INSURED_CAR} GROUP BY 1)
LEFT JOIN (SELECT crash_id, count(*) AS all_rows,
                  count(*) FILTER (coalesce(damaged_property, 'NONE') = 'NONE') AS clear_rows
           FROM damages GROUP BY 1) USING (crash_id)
WHERE all_rows IS NULL OR clear_rows > 0
"""

TOP_STATES_AND_COLOURS = f"""
SELECT list_name,
       row_number() OVER (
           PARTITION BY list_name ORDER BY unit_count DESC, label NULLS FIRST)::INTEGER AS place,
       label, unit_count
FROM (SELECT 'state' AS list_name, * FROM ({sql.TOP_STATES})
      UNION ALL SELECT 'colour', * FROM ({sql.TOP_COLOURS}))
"""

SPEEDING_MAKE_COUNTS = f"""
SELECT *, row_number() OVER (ORDER BY unit_count DESC, veh_make_id NULLS FIRST)::INTEGER AS place
FROM ({sql.SPEEDING_UNITS_PER_MAKE})
"""
