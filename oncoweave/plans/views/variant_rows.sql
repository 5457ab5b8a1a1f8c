-- uses: typed_keys, labels
SELECT v.*, source_table, participant, biopsy_date, has_biopsy,
    g.label AS gene,
    CASE WHEN g.code IS NULL THEN gene_id::VARCHAR ELSE g.label END AS decoded_gene,
    CASE WHEN t.code IS NULL THEN variant_type_id::VARCHAR ELSE t.label END AS variant_type,
    g.label IS NOT NULL AND position_start IS NOT NULL AND position_end IS NOT NULL
        AND reference_base IS NOT NULL AND variant_base IS NOT NULL AS is_complete,
    json_array(g.label, position_start, position_end, reference_base, variant_base)::VARCHAR
        AS variant_key
FROM sequence_variants v
JOIN typed_keys k ON k.source_table = 'sequence_variants' AND k.row_ord = v.row_ord
LEFT JOIN labels g ON g.list_name = 'gene' AND g.code = v.gene_id
LEFT JOIN labels t ON t.list_name = 'variant_type' AND t.code = v.variant_type_id
