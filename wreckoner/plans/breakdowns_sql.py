"""DuckDB SQL for the additional breakdowns."""

from wreckoner.plans import analyses_sql as sql

NORMALISED_CHARGE = "trim(regexp_replace(upper(charge), ' +', ' ', 'g'), ' ')"
IN_FATAL_CRASH = "crash_id IN (SELECT crash_id FROM units WHERE death_cnt > 0)"
FACTORS = "list_distinct([contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id])"

CASUALTY_CUBE = f"""
SELECT grouping(veh_lic_state_id, veh_make_id, veh_body_styl_id)::INTEGER AS rolled_up,
       veh_lic_state_id, veh_make_id, veh_body_styl_id,
       count(*) AS unit_rows, count(DISTINCT crash_id) AS crashes,
       coalesce(sum(tot_injry_cnt), 0)::BIGINT AS injuries,
       coalesce(sum(death_cnt), 0)::BIGINT AS deaths
FROM {sql.DISTINCT_UNITS}
GROUP BY CUBE (veh_lic_state_id, veh_make_id, veh_body_styl_id) HAVING count(*) > 0
"""

MONTHLY_CASUALTY_TREND = f"""
WITH months AS (
    SELECT veh_lic_state_id, date_trunc('month', crash_ts)::DATE AS crash_month,
           count(DISTINCT crash_id) AS crashes,
           count(DISTINCT crash_id) FILTER ({sql.INVOLVES_ALCOHOL}) AS alcohol_crashes,
           coalesce(sum(death_cnt), 0)::BIGINT AS deaths
    FROM {sql.DISTINCT_UNITS} WHERE crash_ts IS NOT NULL GROUP BY 1, 2)
SELECT m.*, earlier.crashes AS crashes_year_before
FROM months m LEFT JOIN months earlier
  ON m.veh_lic_state_id IS NOT DISTINCT FROM earlier.veh_lic_state_id
 AND m.crash_month = earlier.crash_month + INTERVAL 1 YEAR
"""

CONTRIBUTING_FACTOR_RANKING = f"""
SELECT factor, count(*) AS unit_rows, count(DISTINCT crash_id) AS crashes,
       count(DISTINCT crash_id) FILTER ({IN_FATAL_CRASH}) AS fatal_crashes,
       row_number() OVER (ORDER BY crashes DESC, factor)::INTEGER AS place
FROM (SELECT crash_id, unnest({FACTORS}) AS factor FROM {sql.DISTINCT_UNITS})
WHERE factor NOT IN ('NA', 'NONE') GROUP BY factor
"""

DAMAGE_SCALE = """['NO DAMAGE', 'DAMAGED 1', 'DAMAGED 2', 'DAMAGED 3', 'DAMAGED 4', 'DAMAGED 5',
    'DAMAGED 6', 'DAMAGED 7 HIGHEST']"""

DAMAGE_LEVEL = f"""(greatest(list_position({DAMAGE_SCALE}, veh_dmag_scl_1_id),
    list_position({DAMAGE_SCALE}, veh_dmag_scl_2_id)) - 1)::INTEGER"""

DAMAGE_BY_BODY_STYLE = f"""
SELECT veh_body_styl_id, {DAMAGE_LEVEL} AS damage_level, count(*) AS unit_rows,
       count(*) FILTER (fin_resp_type_id LIKE '%INSURANCE%') AS insured_rows,
       count(*) FILTER (crash_id IN (SELECT crash_id FROM damages WHERE damaged_property <> 'NONE'))
           AS property_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY veh_body_styl_id) AS share
FROM {sql.DISTINCT_UNITS} GROUP BY 1, 2
"""

DRIVER_AGE_OUTCOMES = f"""
SELECT CASE WHEN prsn_age BETWEEN 0 AND 119 THEN prsn_age // 10 * 10 END AS age_band, prsn_gndr_id,
       count(*) AS drivers, count(*) FILTER (death_cnt = 1) AS killed,
       count(*) FILTER (drvr_lic_cls_id LIKE '%CLASS%') AS licensed,
       count(*) FILTER (EXISTS (
           FROM units u WHERE u.crash_id = p.crash_id AND u.unit_nbr = p.unit_nbr
           AND {sql.INVOLVES_ALCOHOL})) AS alcohol,
       count(*) FILTER (EXISTS (
           FROM charges c WHERE c.crash_id = p.crash_id AND c.unit_nbr = p.unit_nbr
           AND charge LIKE '%SPEED%')) AS speeding
FROM {sql.DISTINCT_PERSONS} p WHERE prsn_type_id LIKE '%DRIVER%' GROUP BY 1, 2
"""

LICENCE_CONDITION_OUTCOMES = """
SELECT kind, label, count(*) AS unit_count,
       count(*) FILTER (EXISTS (
           FROM primary_person p WHERE p.crash_id = e.crash_id AND p.unit_nbr = e.unit_nbr
           AND death_cnt = 1)) AS killed_units,
       count(*) FILTER (EXISTS (
           FROM charges c WHERE c.crash_id = e.crash_id AND c.unit_nbr = e.unit_nbr))
           AS charged_units,
       count(*) FILTER (EXISTS (
           FROM charges c WHERE c.crash_id = e.crash_id AND c.unit_nbr = e.unit_nbr
           AND charge LIKE '%SPEED%')) AS speeding_units
FROM (SELECT 'endorsement' AS kind, drvr_lic_endors_id AS label, crash_id, unit_nbr
      FROM endorsements
      UNION SELECT 'restriction', drvr_lic_restric_id, crash_id, unit_nbr FROM restrictions) e
WHERE label IS NOT NULL AND crash_id IS NOT NULL AND unit_nbr IS NOT NULL
GROUP BY 1, 2
"""

TOP_CHARGES_BY_STATE = f"""
SELECT veh_lic_state_id,
       row_number() OVER (
           PARTITION BY veh_lic_state_id ORDER BY count(*) DESC, offence)::INTEGER AS place,
       offence, count(*) AS unit_count
FROM (SELECT DISTINCT veh_lic_state_id, {NORMALISED_CHARGE} AS offence, crash_id, unit_nbr
      FROM charges JOIN units USING (crash_id, unit_nbr))
WHERE offence <> '' GROUP BY veh_lic_state_id, offence QUALIFY place <= 5
"""

DAMAGED_PROPERTY_RANKING = f"""
SELECT item, count(*) AS crashes, count(*) FILTER ({IN_FATAL_CRASH}) AS fatal_crashes,
       rank() OVER (ORDER BY crashes DESC)::INTEGER AS place
FROM (SELECT DISTINCT crash_id, trim(regexp_replace(upper(piece), ' +', ' ', 'g'), ' ') AS item
      FROM (SELECT crash_id, unnest(string_split(damaged_property, ',')) AS piece FROM damages))
WHERE crash_id IS NOT NULL AND item NOT IN ('', 'NONE', 'NA') GROUP BY item
"""

TWO_UNIT_COLLISION_MATRIX = f"""
WITH two_units AS (FROM {sql.DISTINCT_UNITS} QUALIFY count(*) OVER (PARTITION BY crash_id) = 2)
SELECT own.veh_body_styl_id AS own_style, other.veh_body_styl_id AS other_style,
       count(*) AS unit_count, coalesce(sum(own.tot_injry_cnt), 0)::BIGINT AS injuries,
       coalesce(sum(own.death_cnt), 0)::BIGINT AS deaths
FROM two_units own JOIN two_units other
  ON own.crash_id = other.crash_id AND own.unit_nbr <> other.unit_nbr
GROUP BY 1, 2
"""

FREQUENT_CIRCUMSTANCES = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM {sql.DISTINCT_UNITS}),
items AS (
    SELECT id, 'factor=' || factor AS item
    FROM (SELECT id, unnest({FACTORS}) AS factor FROM numbered)
    WHERE factor NOT IN ('NA', 'NONE', 'UNKNOWN')
    UNION ALL SELECT id, 'style=' || veh_body_styl_id FROM numbered
    WHERE veh_body_styl_id NOT IN ('NA', 'NONE', 'UNKNOWN')
    UNION ALL SELECT id, 'hit_and_run' FROM numbered WHERE veh_hnr_fl = 'Y'
    UNION ALL SELECT id, 'injury' FROM numbered WHERE tot_injry_cnt > 0
    UNION ALL SELECT id, 'death' FROM numbered WHERE death_cnt > 0),
subsets AS (
    SELECT id, item AS itemset, item AS last_item, 1 AS item_count FROM items
    UNION ALL SELECT id, itemset || '|' || item, item, item_count + 1
    FROM subsets JOIN items USING (id) WHERE item > last_item)
SELECT itemset, item_count, count(*) AS unit_rows,
       count(*) / (SELECT count(*) FROM numbered) AS support
FROM subsets GROUP BY 1, 2 HAVING count(*) * 1000 >= (SELECT count(*) FROM numbered)
"""
