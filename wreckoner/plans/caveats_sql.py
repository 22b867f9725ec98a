"""DuckDB SQL queries for the data quality caveats that affect the ten analyses."""

from wreckoner.plans.analyses_sql import CRASHES_WITHOUT_FEMALE
from wreckoner.schema import RECORD_TABLES

POOLED_CRASH_EPISODES = """
WITH pooled_units AS (
    SELECT crash_id, unit_nbr, min(crash_ts) FILTER (unit_nbr IS NOT NULL) AS time, count(*) AS n
    FROM (SELECT DISTINCT * FROM units)
    WHERE crash_id IN (SELECT crash_id FROM units GROUP BY 1 HAVING count(DISTINCT crash_ts) > 1)
    GROUP BY 1, 2),
marked AS (
    SELECT *, time IS NOT NULL AND time IS DISTINCT FROM
              lag(time IGNORE NULLS) OVER (PARTITION BY crash_id ORDER BY unit_nbr) AS starts
    FROM pooled_units),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY crash_id ORDER BY unit_nbr) AS started
    FROM marked)
SELECT crash_id, CASE WHEN unit_nbr IS NOT NULL THEN greatest(started, 1) END AS episode_nbr,
       min(time) AS crash_ts, count(unit_nbr) AS unit_count, min(unit_nbr) AS first_unit_nbr,
       max(unit_nbr) AS last_unit_nbr, sum(n)::BIGINT AS unit_rows
FROM numbered GROUP BY 1, 2
"""

NO_FEMALE_STATE_BOUNDS = f"""
SELECT veh_lic_state_id, count(*) FILTER (len(states) = 1) AS fewest, count(*) AS most
FROM (SELECT list(DISTINCT veh_lic_state_id) AS states
      FROM units JOIN ({CRASHES_WITHOUT_FEMALE}) USING (crash_id) GROUP BY crash_id),
     unnest(states) AS claims(veh_lic_state_id)
GROUP BY 1
"""

_LABEL_COUNTS = " UNION ALL ".join(
    f"SELECT '{spec.name}', '{column}', {column}, count(*) FROM {spec.name} GROUP BY ALL"
    for spec in RECORD_TABLES
    for column in spec.label_columns
)

LABEL_VARIANTS = f"""
SELECT *, first_value(label) OVER (
              PARTITION BY table_name, column_name,
                           upper(trim(regexp_replace(label, ' +', ' ', 'g'), ' '))
              ORDER BY stored_rows DESC, label) AS usual_label
FROM ({_LABEL_COUNTS}) AS labels(table_name, column_name, label, stored_rows)
QUALIFY label <> usual_label
"""
