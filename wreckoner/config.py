"""Report configuration: input paths, output paths and output format."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from itertools import permutations, product
from pathlib import Path, PurePosixPath
from typing import Any

import yaml
from pyspark.sql import SparkSession

from wreckoner import schema
from wreckoner.sources.scratch import qualified_path

# Maps each INPUT_FILE_PATHS key to its table name.
INPUT_KEYS = {
    "Charges": schema.CHARGES.name,
    "Damages": schema.DAMAGES.name,
    "Endorse": schema.ENDORSEMENTS.name,
    "Primary_Person": schema.PERSONS.name,
    "Units": schema.UNITS.name,
    "Restrict": schema.RESTRICTIONS.name,
}
ANALYSIS_NUMBERS = range(1, 11)

# An (original path, resolved path) pair.
_ResolvedPath = tuple[str, PurePosixPath]


class ConfigError(ValueError):
    """Raised when the configuration is incomplete or inconsistent."""


@dataclass(frozen=True)
class ReportOutputs:
    """Output directories, keyed by analysis number, and the file format to write."""

    paths: Mapping[int, str]
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        self.refuse_overlap()

    def refuse_overlap(self, spark: SparkSession | None = None) -> None:
        """Raise ConfigError if output paths overlap; see :func:`validate_output_paths`."""
        _validate_not_nested(
            permutations(_resolve_paths(self.paths.values(), spark), 2)
        )

    @staticmethod
    def under(base_dir: str, file_format: str = "parquet") -> ReportOutputs:
        """Create outputs for all ten analyses, each in its own subdirectory of ``base_dir``."""
        paths = {number: f"{base_dir}/analysis_{number}" for number in ANALYSIS_NUMBERS}
        return ReportOutputs(paths, file_format)


@dataclass(frozen=True)
class ReportConfig:
    """Settings for a report run.

    ``inputs`` maps table names to CSV paths; ``csv_options`` are passed to Spark's CSV reader.
    """

    inputs: Mapping[str, str]
    outputs: ReportOutputs
    csv_options: Mapping[str, str | bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        validate_output_paths(self.outputs.paths.values(), self.inputs.values())

    @staticmethod
    def from_mapping(settings: Mapping[str, Any]) -> ReportConfig:
        """Parse the INPUT_FILE_PATHS, OUTPUT_PATHS, FILE_FORMAT and CSV_OPTIONS sections.

        The last two are optional; the output format defaults to CSV.
        """
        inputs = {
            table: _path(settings, "INPUT_FILE_PATHS", key)
            for key, table in INPUT_KEYS.items()
        }
        outputs = {
            number: _path(settings, "OUTPUT_PATHS", f"output_path_{number}")
            for number in ANALYSIS_NUMBERS
        }
        file_format = _get_section(settings, "FILE_FORMAT").get("Output") or "csv"
        return ReportConfig(
            inputs,
            ReportOutputs(outputs, file_format),
            _get_section(settings, "CSV_OPTIONS"),
        )

    @staticmethod
    def from_yaml(path: str) -> ReportConfig:
        """Load the configuration from a local YAML file; see :meth:`from_mapping` for sections."""
        try:
            settings = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
        except (OSError, yaml.YAMLError) as error:
            raise ConfigError(
                f"cannot read the configuration {path}: {error}"
            ) from error
        if not isinstance(settings, Mapping):
            raise ConfigError(f"{path} holds no settings")
        return ReportConfig.from_mapping(settings)

    def only(self, analysis_numbers: Iterable[int]) -> ReportConfig:
        """Return a copy of this configuration restricted to the given analyses."""
        paths = {number: self.outputs.paths[number] for number in analysis_numbers}
        return replace(self, outputs=replace(self.outputs, paths=paths))


def validate_output_paths(
    outputs: Iterable[str], inputs: Iterable[str], spark: SparkSession | None = None
) -> None:
    """Raise ConfigError if overwriting any of the ``outputs`` would delete one of the ``inputs``.

    With a Spark session, paths are resolved through its file systems, so equivalent paths match.
    Without one, they can only be compared lexically.
    """
    _validate_not_nested(
        product(_resolve_paths(outputs, spark), _resolve_paths(inputs, spark))
    )


def _resolve_paths(
    paths: Iterable[str], spark: SparkSession | None
) -> list[_ResolvedPath]:
    return [
        (
            path,
            PurePosixPath(
                qualified_path(spark, path) if spark else posixpath.normpath(path)
            ),
        )
        for path in paths
    ]


def _validate_not_nested(pairs: Iterable[tuple[_ResolvedPath, _ResolvedPath]]) -> None:
    for (output_path, resolved_output), (other_path, resolved_other) in pairs:
        if resolved_other.is_relative_to(resolved_output):
            raise ConfigError(f"the output {output_path} would overwrite {other_path}")


def _get_section(settings: Mapping[str, Any], name: str) -> Mapping[str, Any]:
    section = settings.get(name) or {}
    if not isinstance(section, Mapping):
        raise ConfigError(f"{name} must map names to values")
    return section


def _path(settings: Mapping[str, Any], section: str, key: str) -> str:
    path = _get_section(settings, section).get(key)
    if not path:
        raise ConfigError(f"the configuration lacks {section}.{key}")
    return str(path)
