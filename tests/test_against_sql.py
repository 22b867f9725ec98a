"""Check that every job with a reference SQL statement returns the same result as that SQL."""

import pytest

from tests.support import assert_matches_sql
from wreckoner.catalogue import discover_jobs
from wreckoner.plans import (
    amendments,
    amendments_sql,
    analyses,
    analyses_sql,
    breakdowns,
    breakdowns_sql,
    caveats,
    caveats_sql,
    details,
    details_sql,
    extracts,
    extracts_sql,
    linkage,
    linkage_sql,
    marts,
    marts_sql,
    quality,
    quality_sql,
    releases,
    releases_sql,
    report,
    report_sql,
)
from wreckoner.session import map_concurrently
from wreckoner.streaming import monitors, monitors_sql

SQL_MODULES = {
    analyses: analyses_sql,
    details: details_sql,
    caveats: caveats_sql,
    breakdowns: breakdowns_sql,
    quality: quality_sql,
    marts: marts_sql,
    releases: releases_sql,
    extracts: extracts_sql,
    report: report_sql,
    amendments: amendments_sql,
    linkage: linkage_sql,
    monitors: monitors_sql,
}

# These are checked against plain Python instead. Any other job without reference SQL is an error.
JOBS_WITHOUT_SQL = (
    report.report_from_raw_files,
    linkage.linked_crash_groups,
    linkage.charge_spelling_groups,
)

CASES = [
    pytest.param(job, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in SQL_MODULES.items()
    for name, job in discover_jobs(module).items()
    if job not in JOBS_WITHOUT_SQL
]


@pytest.mark.parametrize(("job", "statement"), CASES)
def test_job_matches_reference_sql(
    spark, typical_dir, awkward_dir, empty_dir, job, statement
):
    def check_dataset(data_dir):
        assert_matches_sql(job(spark, data_dir), data_dir, statement)

    map_concurrently(spark, check_dataset, [typical_dir, awkward_dir, empty_dir])
