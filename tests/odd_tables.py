"""Small input tables of edge-case rows. All facilities and corrupted text are synthetic test data."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

from featuretable.plans.roster.cleaning import SPINE_COLUMNS
from featuretable.sources.tables import SCHEMAS
from tests.support import write_table

REGIONS = {
    "AL": "South",
    "TX": "South",
    "NY": "East",
    "CA": "West",
    "OH": "Lakes",
    "GU": "Islands",
    "WY": "West",
}
MEASURE_DICTIONARY = [
    {"measure_id": "FALLS", "unit": "percent", "lower_is_better": True},
    {"measure_id": "falls", "unit": "percent", "lower_is_better": None},
    {
        "measure_id": "SHOT",
        "unit": "proportion",
        "lower_is_better": False,
        "bounds_confirmed": True,
    },
    {"measure_id": "PLAN.`x` '${y}'", "unit": "proportion", "lower_is_better": True},
    {"measure_id": "FLAT", "unit": None},
    {"measure_id": "UNUSED", "unit": "usd", "lower_is_better": True},
]
HOT_KEY = "000777"

_NULL_MARKERS = [None, "", "NA", "#N/A", "1.#IND", "null", "None"]
_KEYS = [f"{number:06d}" for number in range(100, 140)]
_EDGE_CASE_KEYS = [
    "101",
    "101.0",
    " 000102 ",
    "CCN 000103",
    "99000104",
    "14E247",
    "14A999",
    "tbd",
    "\uff11\uff12\uff13",
    "000105\n",
    "0",
]
_EDGE_CASE_NUMBERS = [
    "$1,200.50",
    "12%",
    "1e3",
    ".5",
    "+3",
    " 4 ",
    "5.",
    "-0",
    "0",
    "-7",
    "(5)",
    "1d",
    "inf",
    "1e999",
    "<11",
    "\t2",
]
_EDGE_CASE_DATES = [
    "2022-10-15 23:59:59",
    "2022-10-16",
    "2025-09-29 10:00:00",
    "2025-09-30",
    "2025-09-30 10:00:00",
    "2031-01-01",
    "2024-09-08",
    "2024-09-08 00:30:00",
    "1/2/2025",
    " 20250102 ",
    "2025-02-30",
    "2024-02-29",
    "13/01/2025",
    "2025-1-2",
    "2025-01-02T03:04:05",
    "2024-12-31 23:59:59",
    "2025",
    "soon",
]
_EDGE_CASE_TEXTS = [
    "\ufb01ne  care\u2122",
    "a\u200bb",
    "\u201cQ\u201d it\u2019s",
    "line\r\nbreak",
    'say "hi", \\ ok',
    " N/A ",
    "--",
    "unknown",
    "UNKNOWN",
    "Other",
    "Unknown",
    "\u200b",
    "caf\u00e9 o'neil 3rd",
    "\uff34\uff38",
    "a.b `c` ${d}",
    "\U0001f3e1",
]
_TYPICAL_VALUES = {
    "state": [*REGIONS, "AL", "AL", "tx", " ny ", "ZZ"],
    "ownership_type": [
        "for profit",
        "NON PROFIT",
        "Government - State",
        "government - city",
        "for-profit",
    ],
    "county": ["Adams"] * 30 + ["Baker", "adams"],
    "zip": ["00501", "501", "10001"],
    "payment_denial": ["Y", "yes", "True", "1", "N", "N", "N", " Y", "1.0"],
    "scope_severity_code": [*"ABCDEFGHIJKL", "d", "SS=G", "Level G", "Z", "3"],
    "measure_id": [
        *(row["measure_id"] for row in MEASURE_DICTIONARY[:-1]),
        "FALLS",
        "SHOT",
        "FALLS ",
        "LEGACY",
    ],
    "period_end": [
        "2023-06-30",
        "2023-12-31",
        "2024-06-30",
        "6/30/2024",
        "2025-03-31",
        "2025-06-30",
    ],
}
_ROW_COUNTS = {
    "provider_info": 90,
    "vbp_performance": 60,
    "state_us_averages": 70,
    "qm_claims": 500,
    "qm_mds": 900,
}
_HEADERS = {
    "roster": [
        {name.replace("_", " ").title(): name}
        for name in ("provider_name", *SPINE_COLUMNS)
    ],
    "penalties": [
        {"Penalty Date": "issued_date", "Effective From": "issued_date"},
        {"Penalty Type": "text"},
        {"Fine ($)": "fine_amount", "Amount, USD": "fine_amount"},
        {"Denial?": "payment_denial"},
    ],
    "citations": [
        {"Survey Type": "text"},
        {"Survey Date": "survey_date", "Visit Day": "survey_date"},
        {
            "Scope/Severity": "scope_severity_code",
            "Severity 2": "scope_severity_code",
            "severity": "scope_severity_code",
        },
    ],
    "survey_dates": [
        {"Health Survey Date": "survey_date", "Health Inspection Date": "survey_date"},
        {"Prior\nHealth Date": "survey_date"},
        {"Survey Type": "text"},
    ],
    "survey_summary": [
        {"# Complaints": "count", "Complaint Count": "count"},
        {"Tags": "count"},
        {"County": "county"},
    ],
    "vbp": [
        {"A\u00f1o fiscal": "count"},
        {"Incentive Multiplier": "count", "Incentive Points": "count"},
    ],
    "claims": [
        {"Measure ID": "measure_id"},
        {"Rate": "count", "Raw Score": "count"},
        {"Period Date": "period_end"},
    ],
    "mds": [
        {"Quality Measure Identifier": "measure_id"},
        {"Value": "count"},
        {"Period Start Date": "period_start"},
        {"End Date": "period_end"},
    ],
    "memo": [{"Note": "text"}],
}
_MALFORMED_FILES = [
    None,
    "",
    "\ufeff",
    "\r\n\n",
    "ccn,Survey Date",
    "A b,a_B\n1,2\n",
    "ccn\n1,2\n",
    'ccn,,x\n""\n \n,\n7',
]


def _random_cell(rng: random.Random, column: str) -> str | None:
    draw = rng.random()
    if draw < 0.08:
        return rng.choice(_NULL_MARKERS)
    is_edge_case = draw < 0.25
    if column == "provider_number":
        return (
            rng.choice(_EDGE_CASE_KEYS)
            if is_edge_case
            else HOT_KEY if draw > 0.67 else rng.choice(_KEYS)
        )
    if "date" in column or "period" in column:
        typical_dates = _TYPICAL_VALUES.get(column) or [
            f"{datetime(2020, 1, 1) + timedelta(days=rng.randrange(2100)):%Y-%m-%d}"
        ]
        return rng.choice(_EDGE_CASE_DATES if is_edge_case else typical_dates)
    if column in _TYPICAL_VALUES:
        return rng.choice(_EDGE_CASE_TEXTS if draw < 0.14 else _TYPICAL_VALUES[column])
    if "rating" in column:
        return rng.choice(_EDGE_CASE_NUMBERS) if draw < 0.12 else str(rng.randint(1, 5))
    if any(
        token in column
        for token in (
            "number",
            "amount",
            "count",
            "value",
            "score",
            "multiplier",
            "mean",
            "std",
        )
    ):
        return (
            rng.choice(_EDGE_CASE_NUMBERS)
            if is_edge_case
            else f"{rng.uniform(0, 40):.2f}"
        )
    return rng.choice(_EDGE_CASE_TEXTS if is_edge_case else ["Yes", "no", "NO"])


def _random_received_at(rng: random.Random) -> datetime:
    boundaries = [
        datetime(2025, 1, 1),
        datetime(2025, 7, 1),
        datetime(2024, 3, 31),
        datetime(2024, 9, 8, 0, 30),
    ]
    if rng.random() < 0.2:
        return rng.choice(boundaries)
    return datetime(2023, 6, 1) + timedelta(hours=rng.randrange(20_000))


def generate_extract_rows(table_name: str, seed: int = 0) -> list[dict]:
    """Generate rows for an extract, not sorted by either ``row_no`` or ``received_at``."""
    rng = random.Random(f"{table_name}-{seed}")
    columns = [
        field.split()[0]
        for field in SCHEMAS[table_name].split(", ")
        if field.endswith(" string")
    ]
    rows = [
        {column: _random_cell(rng, column) for column in columns}
        for _ in range(_ROW_COUNTS.get(table_name, 200))
    ]
    for row in rows:
        if row.get("measure_id") == "FLAT":
            row.update(measure_value="0.1", state_std="0")
    rows += rng.sample(rows, 8)
    row_numbers = rng.sample(range(-50, 5000), len(rows))
    return [
        {**row, "row_no": row_no * 10**9, "received_at": _random_received_at(rng)}
        for row, row_no in zip(rows, row_numbers)
    ]


def _generate_csv_text(rng: random.Random, kind: str) -> str:
    key_headers = {
        name: "provider_number"
        for name in (
            "CCN",
            " Provider Number ",
            "Former CCN",
            "Facility No.",
            "ccn count",
        )
    }
    columns = [
        rng.choice(list(variants.items()))
        for variants in [key_headers, *_HEADERS[kind]]
        if rng.random() < 0.9
    ]
    columns.append(("Remark", "text"))
    rng.shuffle(columns)
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(header for header, _ in columns)
    for _ in range(rng.randrange(25)):
        record = [_random_cell(rng, column) for _, column in columns]
        writer.writerow(
            record if rng.random() < 0.85 else record[: rng.randrange(len(record))]
        )
    return rng.choice(["", "", "\ufeff", "\n"]) + buffer.getvalue()


def generate_archive_rows(seed: int = 0) -> list[dict]:
    """Generate archive rows for every file kind with header drift, plus empty and malformed files."""
    rng = random.Random(seed)
    files = [
        (kind, _generate_csv_text(rng, kind)) for kind in _HEADERS for _ in range(6)
    ]
    files += [
        (kind, content)
        for content in _MALFORMED_FILES
        for kind in ("roster", "survey_dates")
    ]
    return [
        {
            "file_id": file_id,
            "kind": kind,
            "file_name": f"{kind}.csv",
            "content": content,
            "received_at": _random_received_at(rng),
        }
        for file_id, (kind, content) in zip(rng.sample(range(1000), len(files)), files)
    ]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    prebuilt_tables = {
        "state_codes": [
            {"state": state, "region_name": region} for state, region in REGIONS.items()
        ],
        "measure_dictionary": MEASURE_DICTIONARY,
        "extract_files": generate_archive_rows(seed),
    }
    return {
        name: (
            prebuilt_tables[name]
            if name in prebuilt_tables
            else generate_extract_rows(name, seed)
        )
        for name in SCHEMAS
    }


def generate_blank_rows() -> dict[str, list[dict]]:
    """Generate rows with only key and ingestion metadata columns. Lookup tables stay fully populated."""
    retained_columns = {
        "row_no",
        "provider_number",
        "received_at",
        "file_id",
        "kind",
        "file_name",
    }
    tables = generate_edge_case_rows()
    for name in tables.keys() - {"state_codes", "measure_dictionary"}:
        tables[name] = [
            {column: row[column] for column in retained_columns & row.keys()}
            for row in tables[name]
        ]
    return tables


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return data_dir
