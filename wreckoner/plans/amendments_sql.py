"""DuckDB reference queries for the amendment jobs, each as a full recomputation."""

from wreckoner.plans.analyses_sql import DISTINCT_UNITS

IS_VALID = """(crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND amended_ts IS NOT NULL
    AND change_type IN ('UPSERT', 'DELETE'))"""

WINNING_AMENDMENTS = f"""(
    FROM unit_amendments WHERE {IS_VALID}
    QUALIFY row_number() OVER (
        PARTITION BY crash_id, unit_nbr ORDER BY amended_ts DESC, amendment_id DESC) = 1)"""

MERGE_UNIT_AMENDMENTS = f"""
FROM {DISTINCT_UNITS} ANTI JOIN {WINNING_AMENDMENTS} USING (crash_id, unit_nbr)
UNION ALL BY NAME
SELECT * EXCLUDE (amendment_id, amended_ts, change_type)
FROM {WINNING_AMENDMENTS} WHERE change_type = 'UPSERT'
"""

REFRESH_MAKE_CASUALTIES = f"""
SELECT veh_make_id,
       count(*) FILTER (NOT merged) AS rows_before, count(*) FILTER (merged) AS rows_after,
       coalesce(sum(tot_injry_cnt::BIGINT + death_cnt) FILTER (NOT merged), 0)::BIGINT
           AS casualties_before,
       coalesce(sum(tot_injry_cnt::BIGINT + death_cnt) FILTER (merged), 0)::BIGINT
           AS casualties_after
FROM (SELECT *, false AS merged FROM {DISTINCT_UNITS}
      UNION ALL BY NAME SELECT *, true AS merged FROM ({MERGE_UNIT_AMENDMENTS}))
GROUP BY 1
"""

QUARANTINED_AMENDMENTS = f"""
SELECT DISTINCT *,
       CASE WHEN crash_id IS NULL OR unit_nbr IS NULL THEN 'incomplete unit key'
            WHEN amended_ts IS NULL THEN 'no amended_ts'
            ELSE 'unknown change_type' END AS reason
FROM unit_amendments WHERE {IS_VALID} IS NOT TRUE
"""

UNIT_VERSION_HISTORY = f"""
SELECT crash_id, unit_nbr, version::INTEGER AS version, amendment_id, valid_from,
       lead(valid_from) OVER (PARTITION BY crash_id, unit_nbr ORDER BY version) AS valid_to,
       deleted, CASE WHEN NOT deleted THEN injuries END AS tot_injry_cnt,
       CASE WHEN NOT deleted THEN deaths END AS death_cnt
FROM (
    SELECT crash_id, unit_nbr, 0, NULL, min(report_ts), false, max(tot_injry_cnt), max(death_cnt)
    FROM units WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT crash_id, unit_nbr,
           row_number() OVER (PARTITION BY crash_id, unit_nbr ORDER BY amended_ts, amendment_id),
           amendment_id, amended_ts, change_type = 'DELETE', tot_injry_cnt, death_cnt
    FROM (SELECT DISTINCT * FROM unit_amendments WHERE {IS_VALID})
) AS versions(crash_id, unit_nbr, version, amendment_id, valid_from, deleted, injuries, deaths)
"""
