"""DuckDB SQL equivalents of the data releases."""

from wreckoner.schema import RECORD_TABLES, UNITS, TableSpec

_CROWD = "count(*) OVER (PARTITION BY level, {}, age_band, prsn_gndr_id, prsn_ethnicity_id) >= 5"

ANONYMOUS_PERSON_RELEASE = f"""
WITH records AS (
    SELECT *, nullif(regexp_extract(drvr_zip, '^[0-9]{{5}}'), '') AS zip, NULL::INTEGER AS level,
           CASE WHEN prsn_age BETWEEN 0 AND 119 THEN prsn_age // 10 * 10 END AS age_band
    FROM (SELECT DISTINCT * FROM primary_person)),
one AS (SELECT * REPLACE (if({_CROWD.format("zip")}, 1, NULL) AS level) FROM records),
two AS (
    SELECT * REPLACE (coalesce(level, if({_CROWD.format("zip[:3]")}, 2, NULL)) AS level) FROM one),
rest AS (SELECT * REPLACE (coalesce(level, if({_CROWD.format("level")}, 3, 4)) AS level) FROM two)
SELECT level AS release_level, CASE level WHEN 1 THEN zip WHEN 2 THEN zip[:3] END AS zip_area,
       if(level < 4, age_band, NULL) AS age_band, if(level < 4, prsn_gndr_id, NULL) AS prsn_gndr_id,
       if(level < 4, prsn_ethnicity_id, NULL) AS prsn_ethnicity_id,
       prsn_type_id, prsn_airbag_id, prsn_rest_id, prsn_injry_sev_id, death_cnt
FROM rest
"""


def _known(value: str) -> str:
    return (
        f"CASE WHEN {value} NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED') THEN {value} END"
    )


def _cleaning_audit_sql(spec: TableSpec) -> str:
    normalise_sql = "nullif(upper(replace(trim(regexp_replace({}, ' +', ' ', 'g'), ' '), 'ß', 'SS')), '')"
    cleaned = {
        name: _known(normalise_sql.format(name)) if data_type == "string" else name
        for name, data_type in spec.columns.items()
    }
    changed_count = " + ".join(
        f"({name} IS DISTINCT FROM {value})::INT" for name, value in cleaned.items()
    )
    null_count = " + ".join(f"({value} IS NULL)::INT" for value in cleaned.values())
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in spec.key)
    join_condition = " AND ".join(f"u.{name} = t.{name}" for name in spec.key)
    qualify_latest = """QUALIFY row_number() OVER (
        PARTITION BY crash_id, unit_nbr ORDER BY report_ts DESC NULLS LAST, gaps) = 1"""
    return f"""(
    WITH judged AS (
        SELECT *, {has_key} AS has_key,
               EXISTS (FROM units u WHERE {join_condition} AND u.unit_nbr IS NOT NULL) AS has_unit
        FROM {spec.name} t),
    different AS (
        SELECT DISTINCT {", ".join(cleaned.values())}, {null_count} AS gaps
        FROM judged WHERE has_key AND has_unit),
    kept AS (FROM different {qualify_latest if spec is UNITS else ""})
    SELECT '{spec.name}' AS table_name, count(*) AS rows_read,
           coalesce(sum({changed_count}), 0)::BIGINT AS changed_values,
           count(*) FILTER (NOT has_key) AS null_key_rows,
           count(*) FILTER (has_key AND NOT has_unit) AS orphan_rows,
           count(*) FILTER (has_key AND has_unit)
               - (SELECT count(*) FROM different) AS repeated_rows,
           (SELECT count(*) FROM different) - (SELECT count(*) FROM kept) AS superseded_rows,
           (SELECT count(*) FROM kept) AS rows_kept,
           (SELECT coalesce(sum(gaps), 0)::BIGINT FROM kept) AS null_values
    FROM judged)"""


CLEAN_RECORD_TABLES = (
    "FROM (" + " UNION ALL ".join(map(_cleaning_audit_sql, RECORD_TABLES)) + ")"
)


def _mode_sql(name: str) -> str:
    return f"""(SELECT {name} FROM members m WHERE m.vehicle = v.vehicle AND {name} IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS {name}"""


_VEHICLE_LABELS = ("veh_make_id", "veh_body_styl_id", "veh_color_id")

VEHICLE_MASTER = f"""
WITH RECURSIVE records AS (
    FROM (SELECT translate(trim(vin, ' '), 'abcdefghijklmnopqrstuvwxyz',
                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS vin, crash_id,
                 {", ".join(f"{_known(name)} AS {name}" for name in _VEHICLE_LABELS)}
          FROM (SELECT DISTINCT * FROM units))
    WHERE regexp_full_match(vin, '[A-Z0-9]{{17}}') AND vin <> repeat('0', 17)),
blanked AS (
    SELECT DISTINCT vin, veh_make_id, left(vin, i) || '_' || right(vin, 16 - i) AS pattern
    FROM records, range(17) AS places(i)),
links AS (SELECT a.vin AS a, b.vin AS b FROM blanked a JOIN blanked b USING (veh_make_id, pattern)),
reached(vin, other) AS (
    SELECT vin, vin FROM records UNION SELECT vin, b FROM reached JOIN links ON a = other),
members AS (
    FROM records JOIN (SELECT vin, min(other) AS vehicle FROM reached GROUP BY vin) USING (vin))
SELECT {_mode_sql("vin")}, vins, {", ".join(map(_mode_sql, _VEHICLE_LABELS))}, unit_rows, crashes
FROM (SELECT vehicle, string_agg(DISTINCT vin, '|' ORDER BY vin) AS vins, count(*) AS unit_rows,
             count(DISTINCT crash_id) AS crashes
      FROM members GROUP BY vehicle) v
"""
