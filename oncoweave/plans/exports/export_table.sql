SELECT nullif(participant_id, '') AS participant_id, nullif(collection_date, '') AS collection_date,
    nullif(IF(code IS NULL, gene_id::VARCHAR, display_name), '') AS gene,
    nullif(copy_number_result, '') AS copy_number_result, copy_number, reported,
    nullif(sample_code, '') AS sample_code, nullif(specimen_id, '') AS specimen_id
FROM copy_number_calls
LEFT JOIN (
    SELECT code, display_name
    FROM lookup_entries
    WHERE has_label AND (list_schema, list_name, key_column) = ('lists', 'gene', 'id')
    QUALIFY row_ord = max(row_ord) OVER (PARTITION BY code)
) ON code = gene_id
