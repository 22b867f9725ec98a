"""DuckDB SQL equivalents of the data marts."""

from wreckoner.plans import analyses_sql as sql

CRASH_SUMMARY = f"""
WITH u AS (
    SELECT crash_id, min(crash_ts)::DATE AS crash_date, count(DISTINCT unit_nbr) AS units,
           sum(tot_injry_cnt) AS injuries, sum(death_cnt) AS deaths,
           bool_or(veh_hnr_fl = 'Y') AS fled, bool_or({sql.INVOLVES_ALCOHOL}) AS alcohol
    FROM {sql.DISTINCT_UNITS} GROUP BY 1),
p AS (
    SELECT crash_id, count(*) AS persons, bool_or(prsn_gndr_id = 'FEMALE') AS female
    FROM {sql.DISTINCT_PERSONS} GROUP BY 1),
c AS (
    SELECT crash_id, count(*) AS charges, bool_or(charge LIKE '%SPEED%') AS speeding
    FROM {sql.DISTINCT_CHARGES} GROUP BY 1),
d AS (SELECT crash_id, bool_or(damaged_property <> 'NONE') AS damaged FROM damages GROUP BY 1)
SELECT crash_id, crash_date, coalesce(u.units, 0) AS unit_count,
       coalesce(u.injuries, 0)::BIGINT AS injuries, coalesce(u.deaths, 0)::BIGINT AS deaths,
       coalesce(u.fled, false) AS hit_and_run, coalesce(u.alcohol, false) AS alcohol,
       coalesce(p.persons, 0) AS person_rows, coalesce(p.female, false) AS female_involved,
       coalesce(c.charges, 0) AS charge_rows, coalesce(c.speeding, false) AS speeding,
       coalesce(d.damaged, false) AS property_damaged
FROM u FULL JOIN p USING (crash_id) FULL JOIN c USING (crash_id) FULL JOIN d USING (crash_id)
WHERE crash_id IS NOT NULL
"""

UNIT_MASTER = f"""
WITH u AS (
    FROM units WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY crash_id, unit_nbr
        ORDER BY report_ts DESC NULLS LAST, vin NULLS LAST, veh_make_id NULLS LAST,
                 veh_body_styl_id NULLS LAST) = 1),
p AS (
    SELECT crash_id, unit_nbr, count(*) AS persons, min(drvr_zip) AS drvr_zip
    FROM {sql.DISTINCT_PERSONS} GROUP BY 1, 2),
c AS (SELECT crash_id, unit_nbr, count(*) AS charges FROM {sql.DISTINCT_CHARGES} GROUP BY 1, 2),
e AS (
    SELECT crash_id, unit_nbr,
           string_agg(DISTINCT drvr_lic_endors_id, '|' ORDER BY drvr_lic_endors_id) AS entries
    FROM endorsements WHERE drvr_lic_endors_id NOT IN ('NONE', 'UNKNOWN', 'UNLICENSED')
    GROUP BY 1, 2),
r AS (
    SELECT crash_id, unit_nbr,
           string_agg(DISTINCT drvr_lic_restric_id, '|' ORDER BY drvr_lic_restric_id) AS entries
    FROM restrictions WHERE drvr_lic_restric_id NOT IN ('NONE', 'UNKNOWN', 'UNLICENSED')
    GROUP BY 1, 2)
SELECT crash_id, unit_nbr, vin, veh_make_id, veh_body_styl_id,
       coalesce(p.persons, 0) AS person_rows, coalesce(c.charges, 0) AS charge_rows, drvr_zip,
       coalesce(e.entries, '') AS endorsement_list, coalesce(r.entries, '') AS restriction_list
FROM u
LEFT JOIN p USING (crash_id, unit_nbr) LEFT JOIN c USING (crash_id, unit_nbr)
LEFT JOIN e USING (crash_id, unit_nbr) LEFT JOIN r USING (crash_id, unit_nbr)
"""

CHARGED_UNIT_DETAILS = f"""
SELECT crash_id, unit_nbr, charge, citation_nbr, prsn_type_id, drvr_lic_type_id,
       vin, veh_make_id, veh_lic_state_id, p.death_cnt AS person_deaths,
       tot_injry_cnt::BIGINT + u.death_cnt AS unit_casualties
FROM {sql.DISTINCT_CHARGES}
JOIN {sql.DISTINCT_PERSONS} p USING (crash_id, unit_nbr)
JOIN {sql.DISTINCT_UNITS} u USING (crash_id, unit_nbr)
"""
