"""Helpers for building small test studies. All IDs, dates and results in the tests are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from oncoweave.sources.tables import DECLARED_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
LOOKUP_LISTS = {
    "marker": ["ER", "PR", "HER2", "Ki-67", "PD-L1", "AR", "EGFR"],
    "gene": [
        "TP53",
        "PIK3CA",
        "BRCA1",
        "BRCA2",
        "ERBB2",
        "CCND1",
        "CDKN2A",
        "EGFR",
        "MYC",
        "KRAS",
    ],
    "variant_type": ["SNV", "Deletion"],
    "library_type": ["Exome", "Transcriptome"],
    "doc_type": ["Pathology Report", "Sequencing Report"],
}
DEFAULT_DATE = "2020-01-01"
DEFAULT_TIMESTAMP = datetime(2020, 1, 1)
STATUS_BY_SIGN = {"+": "Positive", "-": "Negative"}


def code(list_name: str, label: str | None) -> int | None:
    return None if label is None else LOOKUP_LISTS[list_name].index(label) + 1


def result(participant, marker, status, date=DEFAULT_DATE, **overrides) -> dict:
    keys = {"participant_id": participant, "result_date": date}
    return {**keys, "marker_id": code("marker", marker), "status": status, **overrides}


def receptor_rows(participant, signs: str, date=DEFAULT_DATE) -> list[dict]:
    """Build ER, PR and HER2 result rows from a string like ``+--``, skipping any other sign."""
    marker_signs = zip(("ER", "PR", "HER2"), signs)
    return [
        result(participant, name, STATUS_BY_SIGN[sign], date)
        for name, sign in marker_signs
        if sign in STATUS_BY_SIGN
    ]


def copy_number(
    participant, gene, outcome, date=DEFAULT_DATE, reported=True, **overrides
) -> dict:
    keys = {
        "participant_id": participant,
        "collection_date": date,
        "gene_id": code("gene", gene),
    }
    return {**keys, "copy_number_result": outcome, "reported": reported, **overrides}


def variant(
    participant, gene, position, kind="SNV", date=DEFAULT_DATE, **overrides
) -> dict:
    return {
        "participant_id": participant,
        "collection_date": date,
        "gene_id": code("gene", gene),
        "position_start": position,
        "position_end": position,
        "reference_base": "A",
        "variant_base": "T",
        "variant_type_id": code("variant_type", kind),
        "reported": True,
        **overrides,
    }


def library(participant, library_id, specimen_id, kind="Exome", **overrides) -> dict:
    keys = {
        "participant_id": participant,
        "library_id": library_id,
        "specimen_id": specimen_id,
    }
    return {**keys, "library_type_id": code("library_type", kind), **overrides}


def specimen(participant, specimen_id, date=DEFAULT_DATE, **overrides) -> dict:
    keys = {
        "participant_id": participant,
        "specimen_id": specimen_id,
        "collection_date": date,
    }
    return {**keys, **overrides}


def lookup_entry(list_name, entry_code, label, **overrides) -> dict:
    keys = {"list_schema": "lists", "list_name": list_name, "key_column": "id"}
    return {
        **keys,
        "code": entry_code,
        "has_label": True,
        "display_name": label,
        **overrides,
    }


def described(table, name, caption, **overrides) -> dict:
    return {
        "source_table": table,
        "data_index": name,
        "caption": caption,
        "hidden": False,
        **overrides,
    }


def body(rows, columns=(), fields=()) -> str:
    return json.dumps(
        {"columnModel": columns, "metaData": {"fields": fields}, "rows": rows}
    )


def response(response_id, body_text, year=2020, table="receptor_results") -> dict:
    row = {"response_id": response_id, "source_table": table, "body": body_text}
    return row | {"fetched_at": year and datetime(year, 1, 1)}


class StudyFolder:
    """An on-disk test study. Each call to :meth:`add` writes one new Parquet part file."""

    def __init__(self, folder: Path, first_row: int = 1):
        self.path = str(folder)
        self._row_numbers = count(first_row)
        self._file_numbers = count()
        for table in DECLARED_TABLES:
            self.folder(table).mkdir(parents=True)
            self.add(table)

    def folder(self, table: str) -> Path:
        return Path(self.path, f"{table}.parquet")

    def add(self, table: str, *rows: dict) -> StudyFolder:
        """Append rows. Missing columns are null, except ``row_ord``, which auto-increments."""
        fields = [field.split() for field in DECLARED_TABLES[table].schema.split(",")]
        schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
        numbered_rows = [{"row_ord": next(self._row_numbers), **row} for row in rows]
        part_path = self.folder(table) / f"part-{next(self._file_numbers):04d}.parquet"
        pq.write_table(pa.Table.from_pylist(numbered_rows, schema), part_path)
        return self

    def with_lookups(self) -> StudyFolder:
        entries = (
            lookup_entry(name, code(name, label), label)
            for name in LOOKUP_LISTS
            for label in LOOKUP_LISTS[name]
        )
        return self.add("lookup_entries", *entries)
