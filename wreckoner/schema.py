"""Schemas and join keys of the record tables.

All columns are nullable, including keys, and no key is unique.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

CRASH_KEY = ("crash_id",)
UNIT_KEY = ("crash_id", "unit_nbr")

COUNT_COLUMNS = ("tot_injry_cnt", "death_cnt")
FACTOR_COLUMNS = ("contrib_factr_1_id", "contrib_factr_2_id", "contrib_factr_p1_id")
DAMAGE_COLUMNS = ("veh_dmag_scl_1_id", "veh_dmag_scl_2_id")


@dataclass(frozen=True)
class TableSpec:
    """A table's known columns and their Spark SQL types. Inputs may contain extra columns."""

    name: str
    required: Mapping[str, str] = field(default_factory=dict)
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        """The data type of every known column, keyed by column name."""
        return {**self.required, **self.optional}

    @property
    def key(self) -> tuple[str, ...]:
        """The table's join key columns."""
        return tuple(name for name in UNIT_KEY if name in self.columns)

    @property
    def label_columns(self) -> list[str]:
        """The categorical string columns, whose values come from a code list."""
        string_cols = (
            name for name, data_type in self.columns.items() if data_type == "string"
        )
        return [name for name in string_cols if name.endswith(("_id", "_fl"))]

    @property
    def ddl(self) -> str:
        """The known columns as a Spark DDL schema string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


UNITS = TableSpec(
    "units",
    required={
        "crash_id": "bigint",
        "unit_nbr": "int",
        "vin": "string",
        "veh_body_styl_id": "string",
        "veh_make_id": "string",
        "veh_color_id": "string",
        "veh_lic_state_id": "string",
        "veh_hnr_fl": "string",
        "tot_injry_cnt": "int",
        "death_cnt": "int",
        "contrib_factr_1_id": "string",
        "contrib_factr_2_id": "string",
        "contrib_factr_p1_id": "string",
        "veh_dmag_scl_1_id": "string",
        "veh_dmag_scl_2_id": "string",
        "fin_resp_type_id": "string",
    },
    optional={
        "veh_mod_year": "int",
        "crash_ts": "timestamp_ntz",
        "report_ts": "timestamp_ntz",
    },
)

PERSONS = TableSpec(
    "primary_person",
    required={
        "crash_id": "bigint",
        "unit_nbr": "int",
        "prsn_gndr_id": "string",
        "death_cnt": "int",
        "prsn_type_id": "string",
        "prsn_airbag_id": "string",
        "prsn_ethnicity_id": "string",
        "drvr_lic_cls_id": "string",
        "drvr_lic_type_id": "string",
        "drvr_zip": "string",
    },
    optional={
        "prsn_age": "int",
        "prsn_rest_id": "string",
        "prsn_injry_sev_id": "string",
    },
)

CHARGES = TableSpec(
    "charges",
    required={"crash_id": "bigint", "unit_nbr": "int", "charge": "string"},
    optional={"citation_nbr": "string"},
)

DAMAGES = TableSpec(
    "damages", required={"crash_id": "bigint", "damaged_property": "string"}
)

ENDORSEMENTS = TableSpec(
    "endorsements",
    optional={"crash_id": "bigint", "unit_nbr": "int", "drvr_lic_endors_id": "string"},
)

RESTRICTIONS = TableSpec(
    "restrictions",
    optional={"crash_id": "bigint", "unit_nbr": "int", "drvr_lic_restric_id": "string"},
)

RECORD_TABLES = (UNITS, PERSONS, CHARGES, DAMAGES, ENDORSEMENTS, RESTRICTIONS)

AMENDMENTS = TableSpec(
    "unit_amendments",
    required={
        "amendment_id": "bigint",
        "amended_ts": "timestamp_ntz",
        "change_type": "string",
        **UNITS.columns,
    },
)

DELIVERIES = TableSpec(
    "csv_files",
    required={"file_id": "bigint", "table_name": "string", "csv_text": "string"},
)

TABLES = {spec.name: spec for spec in (*RECORD_TABLES, AMENDMENTS, DELIVERIES)}
