"""DuckDB SQL queries for the record linkage plans that can be expressed in plain SQL."""

USABLE_UNITS = """(
    FROM units WHERE regexp_full_match(vin, '[A-Z0-9]{17}') AND vin <> repeat('0', 17))"""

VEHICLE_CRASH_HISTORY = f"""
SELECT *, row_number() OVER history::INTEGER AS crash_nbr,
       (crash_date - lag(crash_date) OVER history)::INTEGER AS days_since_previous,
       count(*) FILTER (hit_and_run) OVER history - hit_and_run::INTEGER AS earlier_hit_and_runs
FROM (SELECT vin, crash_id, min(crash_ts)::DATE AS crash_date,
             coalesce(bool_or(veh_hnr_fl = 'Y'), false) AS hit_and_run
      FROM {USABLE_UNITS} WHERE crash_id IS NOT NULL GROUP BY 1, 2)
WINDOW history AS (PARTITION BY vin ORDER BY crash_date NULLS LAST, crash_id)
"""

REPEAT_VEHICLE_PAIRS = f"""
WITH sightings AS (
    FROM (SELECT DISTINCT vin, crash_id FROM {USABLE_UNITS})
    QUALIFY count(crash_id) OVER (PARTITION BY vin) > 1)
SELECT a.vin AS vin_a, b.vin AS vin_b, count(*) AS shared_crashes,
       min(crash_id) AS first_crash_id, max(crash_id) AS last_crash_id
FROM sightings a JOIN sightings b USING (crash_id)
WHERE a.vin < b.vin GROUP BY 1, 2 HAVING count(*) > 1
"""

VIN_TYPO_PAIRS = f"""
WITH masked AS (
    SELECT *, left(vin, differs_at - 1) || '?' || substr(vin, differs_at + 1) AS pattern
    FROM (SELECT vin, count(DISTINCT crash_id) AS crashes,
                 unnest(range(1, 18))::INTEGER AS differs_at
          FROM {USABLE_UNITS} GROUP BY vin))
SELECT a.vin AS vin_a, b.vin AS vin_b, a.differs_at, a.crashes AS crashes_a, b.crashes AS crashes_b
FROM masked a JOIN masked b USING (pattern) WHERE a.vin < b.vin
"""
