-- uses: typed_keys, labels
SELECT s.*, participant,
    CASE WHEN t.code IS NULL THEN library_type_id::VARCHAR ELSE t.label END AS library_type,
    CASE WHEN i.code IS NULL THEN instrument_id::VARCHAR ELSE i.label END AS instrument,
    library_id IS NOT NULL AND s.row_ord = max(s.row_ord) OVER (PARTITION BY library_id) AS is_last
FROM sequencing_libraries s
JOIN typed_keys k ON k.source_table = 'sequencing_libraries' AND k.row_ord = s.row_ord
LEFT JOIN labels t ON t.list_name = 'library_type' AND t.code = s.library_type_id
LEFT JOIN labels i ON i.list_name = 'instrument' AND i.code = s.instrument_id
