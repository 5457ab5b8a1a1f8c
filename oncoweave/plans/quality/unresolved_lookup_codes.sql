-- uses: labels
WITH used (source_table, list_name, code) AS (
    SELECT 'receptor_results', 'marker', marker_id FROM receptor_results
    UNION ALL SELECT 'copy_number_calls', 'gene', gene_id FROM copy_number_calls
    UNION ALL SELECT 'sequence_variants', 'gene', gene_id FROM sequence_variants
    UNION ALL SELECT 'sequence_variants', 'variant_type', variant_type_id FROM sequence_variants
    UNION ALL
    SELECT 'sequencing_libraries', 'library_type', library_type_id FROM sequencing_libraries
    UNION ALL SELECT 'sequencing_libraries', 'instrument', instrument_id FROM sequencing_libraries
    UNION ALL SELECT 'specimens', 'tissue_site', tissue_site_id FROM specimens
    UNION ALL SELECT 'document_store', 'doc_type', doc_type_id FROM document_store
)
SELECT source_table, u.list_name || '_id' AS column_name, u.code,
    CASE WHEN l.code IS NOT NULL THEN 'null_label'
         WHEN e.code IS NOT NULL THEN 'no_label' ELSE 'unknown' END AS problem,
    count(*) AS row_count
FROM used u
LEFT JOIN labels l ON l.list_name = u.list_name AND l.code = u.code
LEFT JOIN (SELECT DISTINCT list_name, code FROM lookup_entries) e
    ON e.list_name = u.list_name AND e.code = u.code
WHERE u.code IS NOT NULL AND l.label IS NULL
GROUP BY ALL
