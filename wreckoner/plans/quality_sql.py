"""DuckDB SQL equivalents of the data quality checks."""

from wreckoner.schema import PERSONS, RECORD_TABLES, UNITS, TableSpec


def _key_conflicts_sql(spec: TableSpec) -> str:
    diff_exprs = ", ".join(
        f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
        for name in sorted(spec.columns)
    )
    return f"""
    SELECT '{spec.name}' AS table_name, crash_id, unit_nbr, count(*) AS versions,
           concat_ws(',', {diff_exprs}) AS differing_columns
    FROM (SELECT DISTINCT * FROM {spec.name})
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
    GROUP BY crash_id, unit_nbr HAVING count(*) > 1
    """


def _orphan_audit_sql(spec: TableSpec) -> str:
    ref_table = PERSONS if spec is UNITS else UNITS
    has_null_key = " OR ".join(f"{name} IS NULL" for name in spec.key)
    join_condition = " AND ".join(f"p.{name} = t.{name}" for name in spec.key)
    return f"""
    SELECT '{spec.name}' AS table_name, count(*) AS row_count,
           count(*) FILTER (fate = 'null') AS null_key_rows,
           count(*) FILTER (fate = 'orphan') AS orphan_rows,
           count(DISTINCT [{", ".join(spec.key)}]) FILTER (fate = 'orphan') AS orphan_keys,
           count(*) FILTER (fate = 'matched') AS matched_rows
    FROM (SELECT *, CASE WHEN {has_null_key} THEN 'null'
                         WHEN EXISTS (FROM {ref_table.name} p WHERE {join_condition}) THEN 'matched'
                         ELSE 'orphan' END AS fate
          FROM (SELECT DISTINCT * FROM {spec.name}) t)
    """


def _column_profile_sql(table: str, column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_rows,
           count(*) FILTER ({column}::VARCHAR IN ('NA', 'UNKNOWN', 'NONE', 'NOT REPORTED'))
               AS placeholder_rows,
           count(*) FILTER ({column}::VARCHAR LIKE ' %' OR {column}::VARCHAR LIKE '% ')
               AS padded_rows,
           count(DISTINCT {column}) AS distinct_values
    FROM (SELECT DISTINCT * FROM {table})
    """


UNIT_KEY_CONFLICTS = "UNION ALL".join(map(_key_conflicts_sql, (UNITS, PERSONS)))

ORPHAN_AUDIT = "UNION ALL".join(map(_orphan_audit_sql, RECORD_TABLES))

COLUMN_PROFILE = "UNION ALL".join(
    _column_profile_sql(spec.name, column)
    for spec in RECORD_TABLES
    for column in spec.columns
)

DEATH_COUNT_MISMATCHES = """
SELECT crash_id, unit_nbr, max(p.death_cnt) AS person_deaths, max(u.death_cnt) AS unit_deaths
FROM primary_person p JOIN units u USING (crash_id, unit_nbr)
GROUP BY 1, 2
HAVING person_deaths > 0 AND (unit_deaths IS NULL OR unit_deaths < person_deaths)
"""
