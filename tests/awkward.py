"""Synthetic collision records with a high rate of edge cases and data quality issues.

A third of the rows share one hot crash id, keys are duplicated or null, rankings have ties, and
labels are padded, empty, inconsistently cased or non-ASCII.
"""

import random
from datetime import datetime, timedelta

from wreckoner import labels
from wreckoner.schema import AMENDMENTS, DELIVERIES, RECORD_TABLES, UNITS, TableSpec

HOT_CRASH_ID = 9_999_999_999

VINS = [
    f"QAB{model}0000000000{serial:03d}" for model in "XY" for serial in range(0, 300, 3)
]
FACTORS = [
    "NA",
    "NONE",
    "UNKNOWN",
    "IMPAIRED BY ALCOHOL",
    "alcohol",
    "ABOVE POSTED SPEED",
    "",
]
DAMAGE = [*labels.DAMAGE_SCALE, "DAMAGED 7", "damaged 5", "DAMAGED 6 ", "NA"]
TIMES = [
    datetime(2021, 1, 1) + timedelta(days=days, seconds=seconds)
    for days in (0, 30, 31, 72, 364, 365, 396, 437, 730, 761)
    for seconds in (0, 0.5, 9000, 86399.999999)
]
LICENCE_ENTRIES = [
    "NONE",
    "UNKNOWN",
    "UNLICENSED",
    "NA",
    "GLASSES",
    "DAYTIME",
    "daytime",
    "",
]
MALFORMED_VALUES = [
    *[" 1 ", "+2", "0" * 25 + "1", "-0"],
    *["N/A", "1.5", "1.", "9" * 20, "3000000000", " ", "\t1", "١"],
    *[
        "2021-02-30 00:00:00",
        "2021-03-14 02:30:00",
        "2021-01-01T00:00:00",
        " 2021-01-01 00:00:00",
    ],
]

COLUMN_VALUES = {
    "crash_id": [HOT_CRASH_ID] * 60 + list(range(-2, 118)),
    "unit_nbr": [1, 1, 1, 2, 2, 2, 3, 0, 2_147_483_647],
    "vin": [
        *VINS,
        *["UNKNOWN", "0" * 17, "1" * 17, VINS[0].lower(), VINS[0] + "\n", ""] * 6,
    ],
    "veh_body_styl_id": [
        *["PASSENGER CAR, 4-DOOR", "CARGO VAN"] * 4,
        *labels.TWO_WHEELERS,
        *labels.UNKNOWN_BODY_STYLES,
        "OTHER (EXPLAIN IN NARRATIVE)",
        "motorcycle",
        "NONE",
    ],
    "veh_make_id": [
        "ALFA",
        "BETA",
        "GAMMA",
        "DELTA",
        "alfa",
        "ÅLFA",
        "ＺＥＴＡ",
        "𝒵ETA",
        "NA",
        "",
    ],
    "veh_color_id": [*(f"COLOUR {number}" for number in range(12)), "NA", "99"],
    "veh_lic_state_id": [
        *["XT"] * 10,
        *(f"S{number}" for number in range(26)),
        *["NA", "98", " 07 ", "-1", "+5", "9.5", "1e2", "2147483648", ""],
    ],
    "veh_hnr_fl": ["Y", "N", "N", "y", "Y "],
    "tot_injry_cnt": [0, 0, 0, 0, 1, 2, -1, 2_147_483_647],
    "death_cnt": [0, 0, 0, 1, 1, 2],
    "contrib_factr_1_id": FACTORS,
    "contrib_factr_2_id": FACTORS,
    "contrib_factr_p1_id": FACTORS,
    "veh_dmag_scl_1_id": DAMAGE,
    "veh_dmag_scl_2_id": DAMAGE,
    "fin_resp_type_id": ["INSURANCE CARD", "SELF-INSURANCE", "insurance card", "NA"],
    "veh_mod_year": [1999, 2020, 9999],
    "crash_ts": TIMES,
    "report_ts": TIMES,
    "prsn_gndr_id": ["MALE", "MALE", "MALE", "MALE", "FEMALE", "female", "UNKNOWN"],
    "prsn_type_id": [
        "DRIVER",
        "DRIVER",
        "DRIVER OF TWO-WHEELER",
        "driver",
        "PEDESTRIAN",
    ],
    "prsn_airbag_id": [
        "NOT DEPLOYED",
        "NOT DEPLOYED",
        "DEPLOYED, WHEEL",
        " NOT DEPLOYED",
    ],
    "prsn_ethnicity_id": ["GROUP A", "GROUP B", "group a", "NA", "UNKNOWN"],
    "drvr_lic_cls_id": ["CLASS C", "CLASS A AND M", "UNLICENSED", "class c"],
    "drvr_lic_type_id": [*labels.DRIVING_LICENCES, "ID CARD"],
    "drvr_zip": [
        "07030",
        "7030",
        "07030-1234",
        "10001",
        "10002",
        "10003",
        "UNKNOWN",
        "",
    ],
    "prsn_age": [-1, 0, 9, 10, 16, 24, 25, 119, 120, 999],
    "prsn_rest_id": ["BELTED", "NONE", "none"],
    "prsn_injry_sev_id": ["UNHURT", "KILLED", "NOT REPORTED"],
    "charge": [
        *["SPEEDING", "SPEEDING", "speeding", " SPEEDING  ", "SPEDING", "SPEEDINGS"],
        *["UNSAFE SPEED", 'IGNORED "STOP"  SIGN', "SEÑAL, ALTO", "señal, alto"],
        *["A\\B", "\tTAB", "🚗", "X", " ", ""],
    ],
    "citation_nbr": ["Q-1", "007", " Q-2 ", ""],
    "damaged_property": [
        *[
            "NONE",
            "NONE",
            "none",
            "NA",
            "FENCE",
            "fence ,  WIRE  FENCE,,FENCE",
            '12" PIPE, NONE',
        ],
        *["FAÇADE", " , ", ""],
    ],
    "drvr_lic_endors_id": LICENCE_ENTRIES,
    "drvr_lic_restric_id": LICENCE_ENTRIES,
}


def generate_edge_case_records(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)

    def sample_nullable(values: list) -> object:
        return None if rng.random() < 0.08 else rng.choice(values)

    def generate_record(spec: TableSpec) -> dict:
        row = {name: sample_nullable(COLUMN_VALUES[name]) for name in spec.columns}
        if row["crash_id"] == HOT_CRASH_ID and row.get("unit_nbr") == 2:
            row["unit_nbr"] = rng.randrange(4, 40)
        return row

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    records = {
        spec.name: add_duplicates(
            [generate_record(spec) for _ in range(400 if len(spec.key) > 1 else 150)]
        )
        for spec in RECORD_TABLES
    }
    records[AMENDMENTS.name] = add_duplicates(
        [
            {
                "amendment_id": amendment_id,
                "amended_ts": sample_nullable(TIMES[:6]),
                "change_type": sample_nullable(
                    ["UPSERT", "UPSERT", "UPSERT", "DELETE", "REVIEW", "upsert"]
                ),
                **generate_record(UNITS),
            }
            for amendment_id in range(200)
        ]
    )
    records[DELIVERIES.name] = _generate_corrupt_deliveries(rng, records)
    return records


def _generate_corrupt_deliveries(
    rng: random.Random, records: dict[str, list[dict]]
) -> list[dict]:
    """Serialise the records as deliberately corrupted CSV files."""
    files = [(UNITS.name, ""), (UNITS.name, "\n  \r\n"), ("Units", "crash_id\nx\n1")]
    for spec in RECORD_TABLES:
        for offset in range(8):
            columns = [
                name for name in spec.columns if name in spec.required or offset % 3
            ]
            columns += rng.sample(
                ["desk_note", "desk", "unit_nbr", "death_cnt", ""], offset % 4
            )
            columns = rng.sample(
                sorted(set(columns)), len(set(columns)) - (offset == 7)
            )
            files.append(
                (spec.name, _render_csv(rng, columns, records[spec.name][offset::8]))
            )
    files += rng.sample(files, 5)
    return [
        {"file_id": file_id, "table_name": table, "csv_text": text}
        for file_id, (table, text) in enumerate(files)
    ]


def _render_csv(rng: random.Random, columns: list[str], rows: list[dict]) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\n", "")
        if "," in text or '"' in text or rng.random() < 0.1:
            return '"' + text.replace('"', '\\"') + '"'
        return text

    def format_row(row: dict) -> str:
        values = [
            row.get(name, rng.choice(["SEEN", "A=1, B", None, None]))
            for name in columns
        ]
        values = [
            rng.choice(MALFORMED_VALUES) if rng.random() < 0.04 else value
            for value in values
        ]
        n_fields = len(values) + rng.choice([0] * 12 + [-2, -1, 1, 2])
        return ",".join(map(format_field, [*values, None, "SURPLUS"][:n_fields]))

    header = ",".join(
        format_field(rng.choice([name, name.upper()])) for name in columns
    )
    lines = [*rng.choice([[], ["", "  "]]), header, *map(format_row, rows)]
    lines.insert(rng.randrange(len(lines)), rng.choice(["", "   "]))
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending])
