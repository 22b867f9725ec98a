"""DuckDB SQL equivalents of the full report."""

from wreckoner.plans import analyses_sql as sql
from wreckoner.plans.amendments_sql import MERGE_UNIT_AMENDMENTS

REPORT_ROWS = f"""
SELECT analysis, place::INTEGER AS place, label::VARCHAR AS label, detail::VARCHAR AS detail,
       amount::BIGINT AS amount
FROM (
    SELECT 1, 1, NULL, NULL, * FROM ({sql.MALE_FATALITY_CRASHES})
    UNION ALL SELECT 2, 1, NULL, NULL, * FROM ({sql.TWO_WHEELER_COUNT})
    UNION ALL SELECT 3, row_number() OVER (ORDER BY vehicles DESC, make NULLS FIRST),
                     make, NULL, vehicles
              FROM ({sql.FATAL_NO_AIRBAG_MAKES}) AS ranking(make, vehicles)
    UNION ALL SELECT 4, 1, NULL, NULL, * FROM ({sql.LICENSED_HIT_AND_RUN})
    UNION ALL SELECT 5, 1, veh_lic_state_id, NULL, "count" FROM ({sql.TOP_STATE_NO_FEMALE})
    UNION ALL SELECT 6, "row", veh_make_id, NULL, total_injuries_veh_makeid
              FROM ({sql.INJURY_RANK_MAKES})
    UNION ALL SELECT 7, row_number() OVER (ORDER BY veh_body_styl_id),
                     veh_body_styl_id, prsn_ethnicity_id, NULL
              FROM ({sql.TOP_ETHNICITY_BY_BODY_STYLE})
    UNION ALL SELECT 8, row_number() OVER (ORDER BY alcohol_crashes DESC, drvr_zip) AS place,
                     drvr_zip, NULL, NULL
              FROM ({sql.ALCOHOL_CRASHES_PER_ZIP}) QUALIFY place <= 5
    UNION ALL SELECT 9, 1, NULL, NULL, * FROM ({sql.SEVERE_INSURED_CRASHES})
    UNION ALL SELECT 10,
                     row_number() OVER (ORDER BY unit_count DESC, veh_make_id NULLS FIRST) AS place,
                     veh_make_id, NULL, NULL
              FROM ({sql.SPEEDING_UNITS_PER_MAKE}) QUALIFY place <= 5
) AS answers(analysis, place, label, detail, amount)
"""

REPORT_BY_YEAR = f"""
WITH crash_years AS (SELECT crash_id, year(min(crash_ts))::INTEGER AS yr FROM units GROUP BY 1),
dated_units AS (FROM units LEFT JOIN crash_years USING (crash_id)),
dated_persons AS (FROM primary_person LEFT JOIN crash_years USING (crash_id)),
dated_charges AS (FROM charges LEFT JOIN crash_years USING (crash_id)),
dated_damages AS (FROM damages LEFT JOIN crash_years USING (crash_id)),
years(crash_year) AS (
    SELECT yr FROM dated_units UNION SELECT yr FROM dated_persons
    UNION SELECT yr FROM dated_charges UNION SELECT yr FROM dated_damages)
SELECT crash_year, report.*
FROM years, LATERAL (
    WITH units AS (FROM dated_units WHERE yr IS NOT DISTINCT FROM crash_year),
    primary_person AS (FROM dated_persons WHERE yr IS NOT DISTINCT FROM crash_year),
    charges AS (FROM dated_charges WHERE yr IS NOT DISTINCT FROM crash_year),
    damages AS (FROM dated_damages WHERE yr IS NOT DISTINCT FROM crash_year)
    {REPORT_ROWS}
) AS report
"""

REPORT_AFTER_AMENDMENTS = f"""
WITH merged AS ({MERGE_UNIT_AMENDMENTS})
FROM (WITH units AS (FROM merged) {REPORT_ROWS})
"""
