"""Study table definitions, with their storage schemas and default column descriptions.

``row_ord`` is a row's sequence number in the source system. It is unique within a table and is
the only column used to determine which of two rows is more recent.
"""

from __future__ import annotations

from oncoweave.specs import ColumnDescription, Lookup, TableSpec

MARKER = Lookup("marker")
GENE = Lookup("gene")
VARIANT_TYPE = Lookup("variant_type")
LIBRARY_TYPE = Lookup("library_type")
INSTRUMENT = Lookup("instrument")
TISSUE_SITE = Lookup("tissue_site")
DOC_TYPE = Lookup("doc_type")
TRACKED_VARIANT = Lookup("variant_catalog", key="variant_key")

_ROW_ORD = ColumnDescription("row_ord", "Row", hidden=True)
_PARTICIPANT = ColumnDescription("participant_id", "Participant ID")
_COLLECTED = ColumnDescription("collection_date", "Collection Date")
_SAMPLE = ColumnDescription("sample_code", "Sample Code")
_SPECIMEN = ColumnDescription("specimen_id", "Specimen ID")
_GENE = ColumnDescription("gene_id", "Gene", GENE)
_REPORTED = ColumnDescription("reported", "Reported")
_NOTES = ColumnDescription("notes", "Notes")
_ENTERED = ColumnDescription("entered_at", "Entered", hidden=True)

RECEPTOR_RESULTS = TableSpec(
    "receptor_results",
    namespace="study",
    schema="""row_ord bigint, participant_id string, result_date string, sample_code string,
        specimen_id string, marker_id bigint, status string, percent_stained int, notes string,
        entered_at timestamp_ntz""",
    columns=(
        _ROW_ORD,
        _PARTICIPANT,
        ColumnDescription("result_date", "Date"),
        _SAMPLE,
        _SPECIMEN,
        ColumnDescription("marker_id", "Marker", MARKER),
        ColumnDescription("status", "Status"),
        ColumnDescription("percent_stained", "Percent Stained"),
        _NOTES,
        _ENTERED,
    ),
    date_column="result_date",
)

COPY_NUMBER_CALLS = TableSpec(
    "copy_number_calls",
    namespace="study",
    schema="""row_ord bigint, participant_id string, collection_date string, sample_code string,
        specimen_id string, gene_id bigint, copy_number_result string, copy_number double,
        reported boolean, entered_at timestamp_ntz""",
    columns=(
        _ROW_ORD,
        _PARTICIPANT,
        _COLLECTED,
        _SAMPLE,
        _SPECIMEN,
        _GENE,
        ColumnDescription("copy_number_result", "Copy Number Result"),
        ColumnDescription("copy_number", "Est. Copies"),
        _REPORTED,
        _ENTERED,
    ),
    date_column="collection_date",
)

SEQUENCE_VARIANTS = TableSpec(
    "sequence_variants",
    namespace="study",
    schema="""row_ord bigint, participant_id string, collection_date string, sample_code string,
        specimen_id string, gene_id bigint, position_start bigint, position_end bigint,
        reference_base string, variant_base string, variant_type_id bigint,
        protein_variant_type string, result_type string, allele_fraction double, read_depth int,
        reported boolean, entered_at timestamp_ntz""",
    columns=(
        _ROW_ORD,
        _PARTICIPANT,
        _COLLECTED,
        _SAMPLE,
        _SPECIMEN,
        _GENE,
        ColumnDescription("position_start", "Position Start"),
        ColumnDescription("position_end", "Position End"),
        ColumnDescription("reference_base", "Reference Base"),
        ColumnDescription("variant_base", "Variant Base"),
        ColumnDescription("variant_type_id", "Variant Type", VARIANT_TYPE),
        ColumnDescription("protein_variant_type", "Protein Variant Type"),
        ColumnDescription("result_type", "Result Type"),
        ColumnDescription("allele_fraction", "Allele Fraction"),
        ColumnDescription("read_depth", "Read Depth"),
        _REPORTED,
        _ENTERED,
    ),
    date_column="collection_date",
)

SEQUENCING_LIBRARIES = TableSpec(
    "sequencing_libraries",
    namespace="study",
    schema="""row_ord bigint, library_id string, participant_id string, sample_code string,
        specimen_id string, library_type_id bigint, instrument_id bigint, read_count bigint,
        notes string, entered_at timestamp_ntz""",
    columns=(
        _ROW_ORD,
        ColumnDescription("library_id", "Library ID"),
        _PARTICIPANT,
        _SAMPLE,
        _SPECIMEN,
        ColumnDescription("library_type_id", "Protocol[Library_Type]", LIBRARY_TYPE),
        ColumnDescription("instrument_id", "Instrument", INSTRUMENT),
        ColumnDescription("read_count", "Read Count"),
        _NOTES,
        _ENTERED,
    ),
)

SPECIMENS = TableSpec(
    "specimens",
    namespace="biobank",
    schema="""row_ord bigint, specimen_id string, participant_id string, collection_date string,
        tissue_site_id bigint, parent_specimen_id string, entered_at timestamp_ntz""",
    columns=(
        _ROW_ORD,
        _SPECIMEN,
        _PARTICIPANT,
        _COLLECTED,
        ColumnDescription("tissue_site_id", "Site, as Collected", TISSUE_SITE),
        ColumnDescription("parent_specimen_id", "Parent", hidden=True),
        _ENTERED,
    ),
    date_column="collection_date",
)

DOCUMENT_STORE = TableSpec(
    "document_store",
    namespace="lists",
    schema="""row_ord bigint, participant_id string, document_date string, doc_type_id bigint,
        file_name string, description string, entered_at timestamp_ntz""",
    columns=(
        _ROW_ORD,
        _PARTICIPANT,
        ColumnDescription("document_date", "Date"),
        ColumnDescription("doc_type_id", "Document Type", DOC_TYPE),
        ColumnDescription("file_name", "File Name"),
        ColumnDescription("description", "Description"),
        _ENTERED,
    ),
    date_column="document_date",
)

VARIANT_READ_COUNTS = TableSpec(
    "variant_read_counts",
    namespace="study",
    schema="""row_ord bigint, participant_id string, collection_date string, sample_code string,
        variant_key string, alt_reads int, read_depth int, local_copies double,
        entered_at timestamp_ntz""",
    columns=(
        _ROW_ORD,
        _PARTICIPANT,
        _COLLECTED,
        _SAMPLE,
        ColumnDescription("variant_key", "Variant", TRACKED_VARIANT),
        ColumnDescription("alt_reads", "Alt Reads"),
        ColumnDescription("read_depth", "Read Depth"),
        ColumnDescription("local_copies", "Local Copies"),
        _ENTERED,
    ),
    date_column="collection_date",
)

VARIANT_CATALOG = TableSpec(
    "variant_catalog",
    namespace="lists",
    schema="""row_ord bigint, variant_key string, has_label boolean, display_name string,
        entered_at timestamp_ntz""",
)

COHORT_MEMBERS = TableSpec(
    "cohort_members", namespace="study", schema="participant_id string, cohort string"
)

SAVED_RESPONSES = TableSpec(
    "saved_responses",
    namespace="study",
    schema="response_id bigint, source_table string, fetched_at timestamp_ntz, body string",
)

LOOKUP_ENTRIES = TableSpec(
    "lookup_entries",
    namespace="lists",
    schema="""row_ord bigint, list_schema string, list_name string, key_column string, code bigint,
        has_label boolean, display_name string""",
)

COLUMN_MODELS = TableSpec(
    "column_models",
    namespace="lists",
    schema="""row_ord bigint, source_table string, data_index string, caption string,
        hidden boolean, lookup_schema string, lookup_list string, lookup_key string""",
)

OBSERVATION_TABLES = (RECEPTOR_RESULTS, COPY_NUMBER_CALLS, SEQUENCE_VARIANTS)
LAB_TABLES = (*OBSERVATION_TABLES, SEQUENCING_LIBRARIES, SPECIMENS)
DECLARED_TABLES = {
    table.name: table
    for table in (
        *LAB_TABLES,
        DOCUMENT_STORE,
        VARIANT_READ_COUNTS,
        VARIANT_CATALOG,
        COHORT_MEMBERS,
        SAVED_RESPONSES,
        LOOKUP_ENTRIES,
        COLUMN_MODELS,
    )
}
