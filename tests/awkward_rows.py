"""Random rows drawn from small pools of edge-case values to produce duplicate keys and ties.

All data is synthetic, including the deliberately malformed IDs, dates and JSON.
"""

from __future__ import annotations

import json
import random
import shutil
from datetime import datetime
from pathlib import Path

from oncoweave.sources.tables import DECLARED_TABLES
from tests.studies import StudyFolder, lookup_entry

IDS = [*["111", "0111", " 104 ", "104", "100", "199", "200", "7", "0", "9" * 18] * 3]
IDS += [
    None,
    "",
    " ",
    "9" * 19,
    "104\n",
    "\t104",
    "+104",
    "-104",
    "104.0",
    "1e2",
    "１０４",
]
DATES = [
    *["2020-03-08", "2020/03/08 00:00:00", "2020-03-08 02:30:00", "2020-03-08T23:59:59"]
    * 4,
    *[" 2020-03-22 ", "2020/03/23", "2020-04-07 23:00:00", "2020-04-08", "2020-02-07"]
    * 3,
    *["2020-11-01 01:30:00", "1900-01-01", "2199-12-31 23:59:59", "2020-02-29"],
    *[
        None,
        "",
        "2021-02-29",
        "1899-12-31",
        "2200-01-01",
        "2020-03-08 24:00:00",
        "2020-03/08",
    ],
    *[
        "2020-03-08\n",
        "2020-3-8",
        "2020-03-08 10:00",
        "2020-03-08 23:59:60",
        "2020-03-08T",
    ],
]
TIMES = [
    None,
    datetime(1500, 1, 1),
    datetime(2020, 3, 8, 2, 30),
    datetime(2020, 6, 6, 23, 59),
]
TIMES += [
    datetime(2020, 6, 7),
    datetime(2021, 12, 31, 23, 59, 59, 999_999),
    datetime(2022, 1, 1),
]
TIMES += [datetime(2023, 1, 1), datetime(2024, 1, 1), datetime(9999, 12, 31)]
SPECIMEN_IDS = [
    None,
    None,
    "",
    " ",
    "X1",
    "X1",
    "x1",
    " X1",
    "X2",
    "X3",
    "X4",
    "ß",
    "SS",
    "ä",
    "Ä",
]
STATUSES = [
    *["Positive", "Negative"] * 6,
    "High Expression",
    "Low Expression",
    "Equivocal",
    None,
]
STATUSES += [
    None,
    "",
    "N/A",
    "null",
    "positive",
    "3+",
    " NEGATIVE ",
    "Posıtıve",
    "Neg😀tive",
    "Ne",
]
TEXTS = [
    None,
    "",
    " padded ",
    "a,b",
    "a\tb",
    "a\nb",
    "a\r\nb",
    "a\rb",
    '"',
    'say "hi"',
    "back\\",
]
TEXTS += [
    '\\"',
    "#hash",
    "N/A",
    "null",
    "再検査😀",
    "long " * 5_000,
    "\n",
    "${spark.app.name}",
]
CODES = [
    *[1, 2, 3, 4, 5] * 3,
    *range(6, 15),
    401,
    402,
    403,
    404,
    900,
    901,
    0,
    -1,
    2**62,
    None,
]
FLAGS = [True, True, True, False, None]
NUMBERS = [None, 0.0, -0.0, 0.05, 0.25, 0.5, 1.0, 4.0, 20.0, 45.0, -1.0, 1e308]
NUMBERS += [float("nan"), float("inf")]
VARIANT_KEYS = [None, "", "7", "007", "VK-1", "vk-1", "VK-1 ", "7.0", "unlisted"]

SHARED_POOLS = {
    "participant_id": IDS,
    "sample_code": ["CTRL-A", "CTRL-A", "ctrl-a", "CTRL-A ", "S1", "", " ", None],
    "specimen_id": SPECIMEN_IDS,
    "entered_at": TIMES,
}
CALL_POOLS = {
    **SHARED_POOLS,
    "collection_date": DATES,
    "gene_id": CODES,
    "reported": FLAGS,
}
TABLE_POOLS = {
    "receptor_results": {
        **SHARED_POOLS,
        "result_date": DATES,
        "marker_id": CODES,
        "status": STATUSES,
        "percent_stained": [None, 0, 50, -1],
        "notes": TEXTS,
    },
    "copy_number_calls": {
        **CALL_POOLS,
        "copy_number_result": ["Gain", "Loss", "Neutral", "gain", "", "a\tb", None],
        "copy_number": NUMBERS,
    },
    "sequence_variants": {
        **CALL_POOLS,
        "position_start": [1, 1, 1, 2**40, None],
        "position_end": [2, 2, 2, 2, None],
        "reference_base": ["A", "A", "A", "AC", "", None],
        "variant_base": ["CT", "CT", "CT", "T", None],
        "variant_type_id": [1, 2, 5, 6, 9, None],
        "protein_variant_type": ["Missense", "Nonsense", "", None],
        "result_type": ["Somatic", "Somatic", "Germline", "Germline", "", None],
        "allele_fraction": NUMBERS,
        "read_depth": [None, 0, -5, 100, 2**31 - 1],
    },
    "sequencing_libraries": {
        **SHARED_POOLS,
        "library_id": [None, "", *(f"L{i}" for i in range(90))],
        "library_type_id": [1, 1, 2, 2, 4, 5, 6, 99, None],
        "instrument_id": [1, 99, None],
        "read_count": [None, 0, 5, 5, -(2**63), 2**63 - 1],
        "notes": TEXTS,
    },
    "specimens": {
        **SHARED_POOLS,
        "specimen_id": [*SPECIMEN_IDS * 4, *(f"P{i}" for i in range(40))],
        "collection_date": DATES,
        "tissue_site_id": [1, 9, 99, None],
        "parent_specimen_id": [*[None] * 20, "", "gone", *(f"P{i}" for i in range(40))],
    },
    "document_store": {
        **SHARED_POOLS,
        "document_date": DATES,
        "doc_type_id": [1, 2, 3, 3, 3, 99, None],
        "file_name": TEXTS,
        "description": TEXTS,
    },
    "cohort_members": {
        "participant_id": IDS,
        "cohort": [
            "tumor_board",
            "pilot",
            "registry",
            "Registry",
            "a/b",
            "..",
            "é" * 300,
            *TEXTS,
        ],
    },
    "variant_catalog": {
        "variant_key": VARIANT_KEYS[:-2],
        "has_label": [True, True, False],
        "display_name": TEXTS,
    },
    "variant_read_counts": {
        **SHARED_POOLS,
        "collection_date": DATES,
        "variant_key": VARIANT_KEYS,
        "alt_reads": [None, -1, 0, 5, 50, 2**31 - 1],
        "read_depth": [None, 0, 100, 100, 2**31 - 1],
        "local_copies": NUMBERS,
    },
}
ROW_COUNTS = {
    "receptor_results": 1_500,
    "copy_number_calls": 400,
    "sequence_variants": 1_500,
}

EXTRA_ENTRIES = [
    lookup_entry("gene", 900, "Date"),
    lookup_entry("gene", 901, "tp53"),
    lookup_entry("gene", 12, ""),
    lookup_entry("gene", 13, 'a.b`c,"d"\t😀'),
    lookup_entry("gene", 14, "￮"),
    lookup_entry("gene", -1, "BRCA1"),
    lookup_entry("marker", 2**62, "PR"),
    lookup_entry("marker", 8, "ER", list_schema="archive"),
    lookup_entry("marker", 111, "Looks like an id"),
]
EXTRA_DESCRIPTIONS = [
    ("receptor_results", "status", "Result", None),
    ("receptor_results", "notes", "Result", None),
    ("receptor_results", "participant_id", "Coded id", ("lists", "marker", "id")),
    ("receptor_results", "marker_id", "Archived marker", ("archive", "marker", "id")),
    ("receptor_results", "row_ord", "", None),
    ("receptor_results", "Status", "Wrong case", None),
    ("copy_number_calls", "copy_number", "Est. `Copies`", ("lists", "marker", "id")),
    ("copy_number_calls", "gene_id", "Gene", ("lists", "gene", "")),
    (
        "specimens",
        "participant_id",
        "Person",
        ("study", "participant", "visit/ParticipantID"),
    ),
    ("specimens", "entered_at", "Entered", ("lists", "marker", None)),
    ("no_such_table", "status", "Status", None),
]


def random_rows(
    table: str, rng: random.Random, num_rows: int | None = None
) -> list[dict]:
    pools = TABLE_POOLS[table]
    num_rows = num_rows or ROW_COUNTS.get(table, 150)
    return [
        {name: rng.choice(pool) for name, pool in pools.items()}
        for _ in range(num_rows)
    ]


def random_responses(rng: random.Random) -> list[dict]:
    def make_lookup(schema: str, key_column: str) -> dict:
        return {"schema": schema, "queryName": "marker", "keyColumn": key_column}

    columns = [
        {"dataIndex": "participant_id", "header": "Participant ID"},
        {"dataIndex": "marker_id", "header": "Marker", "hidden": False},
        {"dataIndex": "marker_id", "header": "Marker", "hidden": None},
        {"dataIndex": "status", "header": "Status", "hidden": "true"},
        {"dataIndex": "status", "header": "Status", "hidden": True},
        {"dataIndex": "percent_stained", "header": None},
        {"dataIndex": "absent", "header": ""},
        {},
    ]
    fields = [
        {"name": "marker_id", "lookup": make_lookup("lists", "marker/id")},
        {"name": "marker_id", "lookup": make_lookup("archive", "id")},
        {"name": "marker_id", "lookup": None},
        {"name": "marker_id"},
        {"name": "percent_stained", "lookup": make_lookup("lists", "id")},
        {"name": "participant_id", "lookup": make_lookup("lists", "ParticipantID")},
        {"name": "status", "lookup": {}},
    ]
    value_pools = {
        "participant_id": [*IDS, 104, 111],
        "result_date": DATES,
        "marker_id": [*CODES, "1", "01", " 1", True],
        "status": STATUSES,
        "percent_stained": [1, "2", "007", -1, 10**20, "", None],
        "sample_code": TEXTS[:12],
    }

    def make_valid_body() -> str:
        rows = [
            {
                key: rng.choice(pool)
                for key, pool in value_pools.items()
                if rng.random() < 0.9
            }
            for _ in range(rng.choice([0, 1, 20]))
        ]
        metadata = {"fields": rng.choices(fields, k=rng.choice([0, 4]))}
        column_model = rng.choices(columns, k=rng.choice([0, 5, 5]))
        return json.dumps(
            {"columnModel": column_model, "metaData": metadata, "rows": rows}
        )

    template = '{"columnModel": [], "metaData": {"fields": []}, "rows": %s}'
    malformed = [
        template % rows for rows in ("null", "{}", '"x"', "[1]", "[null]", "[{}, []]")
    ]
    malformed += [
        None,
        "",
        "null",
        "[]",
        f"[{template % '[]'}]",
        make_valid_body()[:-1],
    ]
    malformed += [
        make_valid_body() + suffix for suffix in (" x", "}", "]", ",{}", "{}")
    ]
    responses = [
        {
            "response_id": 10**6 + i,
            "source_table": rng.choice(
                [*["receptor_results"] * 6, "copy_number_calls", "", "a/b"]
            ),
            "fetched_at": rng.choice(TIMES),
            "body": body,
        }
        for i, body in enumerate([*malformed, *(make_valid_body() for _ in range(80))])
    ]
    return responses + rng.choices(responses, k=20)


def write_edge_case_study(
    sample_dir: Path, output_dir: Path, redescribed: bool = True, seed: int = 1
) -> str:
    """Copy a sample study to ``output_dir`` and add two files of edge-case rows per data table."""
    rng = random.Random(seed)
    study = StudyFolder(output_dir, first_row=10**7)
    for table in DECLARED_TABLES:
        shutil.copyfile(
            sample_dir / f"{table}.parquet", study.folder(table) / "sample.parquet"
        )
    tables = {table: random_rows(table, rng) for table in TABLE_POOLS}
    for table, rows in {**tables, "saved_responses": random_responses(rng)}.items():
        ordinals = rng.sample(range(10**6, 2 * 10**6), len(rows))
        rows = [{**row, "row_ord": ordinal} for row, ordinal in zip(rows, ordinals)]
        study.add(table, *rows[::2]).add(table, *rows[1::2])
    study.add("lookup_entries", *EXTRA_ENTRIES)
    lookup_columns = ("lookup_schema", "lookup_list", "lookup_key")
    descriptions = [
        {"source_table": table, "data_index": name, "caption": caption, "hidden": False}
        | dict(zip(lookup_columns, lookup or ()))
        for table, name, caption, lookup in EXTRA_DESCRIPTIONS
        if redescribed
    ]
    return study.add("column_models", *descriptions).path
