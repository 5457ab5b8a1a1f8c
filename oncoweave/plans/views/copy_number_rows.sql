-- uses: typed_keys, labels
SELECT c.*, source_table, participant, biopsy_date, has_biopsy,
    l.label AS gene,
    CASE WHEN l.code IS NULL THEN gene_id::VARCHAR ELSE l.label END AS decoded_gene
FROM copy_number_calls c
JOIN typed_keys k ON k.source_table = 'copy_number_calls' AND k.row_ord = c.row_ord
LEFT JOIN labels l ON l.list_name = 'gene' AND l.code = c.gene_id
