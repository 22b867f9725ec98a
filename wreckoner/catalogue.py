"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from wreckoner.models import (
    anomalies,
    body_styles,
    fatality_odds,
    hotspots,
    injury_risk,
    nowcast,
    offence_families,
    protection,
    zip_profiles,
)
from wreckoner.plans import (
    amendments,
    analyses,
    breakdowns,
    caveats,
    details,
    estimates,
    extracts,
    linkage,
    marts,
    quality,
    releases,
    report,
)
from wreckoner.sources import deliveries
from wreckoner.streaming import monitors

Job = Callable[..., DataFrame]

JOB_MODULES = (
    analyses,
    report,
    deliveries,
    details,
    caveats,
    breakdowns,
    marts,
    releases,
    quality,
    amendments,
    linkage,
    estimates,
    monitors,
    fatality_odds,
    protection,
    injury_risk,
    body_styles,
    zip_profiles,
    hotspots,
    nowcast,
    offence_families,
    anomalies,
    extracts,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public ``job(spark, data_dir, ...)`` functions defined in ``module``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in discover_jobs(module).items()
    }
