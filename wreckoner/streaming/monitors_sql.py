"""DuckDB reference queries for each streaming job's output after all input is processed."""

from wreckoner.plans.amendments_sql import WINNING_AMENDMENTS
from wreckoner.plans.analyses_sql import DISTINCT_PERSONS, DISTINCT_UNITS
from wreckoner.plans.details_sql import MAKE_CASUALTY_RANKING, MALE_DEATHS_BY_CRASH

STREAM_LOAD_UNITS = f"FROM {DISTINCT_UNITS}"

STREAM_MALE_FATALITY_CRASHES = (
    f"SELECT crash_id, males_killed FROM ({MALE_DEATHS_BY_CRASH})"
)

STREAM_HIT_AND_RUN_ALERTS = """
SELECT crash_id, unit_nbr, vin, min(drvr_lic_cls_id) AS drvr_lic_cls_id
FROM units JOIN primary_person USING (crash_id, unit_nbr)
WHERE veh_hnr_fl = 'Y' AND vin IS NOT NULL
  AND prsn_type_id LIKE '%DRIVER%' AND drvr_lic_cls_id LIKE '%CLASS%'
GROUP BY 1, 2, 3
"""

STREAM_NO_FEMALE_CRASHES = f"""
SELECT crash_id, count(*) AS person_rows FROM {DISTINCT_PERSONS} WHERE crash_id IS NOT NULL
GROUP BY 1 HAVING count(*) FILTER (prsn_gndr_id = 'FEMALE') = 0
"""

STREAM_MAKE_CASUALTIES = (
    f"SELECT veh_make_id, casualties, place FROM ({MAKE_CASUALTY_RANKING})"
)

STREAM_DAILY_CASUALTIES = f"""
SELECT crash_ts::DATE AS crash_date, count(*) AS unit_rows,
       coalesce(sum(tot_injry_cnt), 0)::BIGINT AS injuries,
       coalesce(sum(death_cnt), 0)::BIGINT AS deaths,
       count(*) FILTER (report_ts > crash_ts + INTERVAL 720 HOURS) AS late_rows
FROM {DISTINCT_UNITS} GROUP BY 1
"""

STREAM_SPEEDING_UNITS = """
SELECT DISTINCT crash_id, unit_nbr, charge, citation_nbr, veh_make_id, veh_color_id,
       veh_lic_state_id
FROM charges JOIN units USING (crash_id, unit_nbr) WHERE charge LIKE '%SPEED%'
"""

STREAM_UNIT_AMENDMENTS = f"""
SELECT crash_id, unit_nbr, amendment_id, amended_ts, vin, veh_make_id, tot_injry_cnt, death_cnt
FROM {WINNING_AMENDMENTS} WHERE change_type = 'UPSERT'
"""
