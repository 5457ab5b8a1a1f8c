-- uses: typed_keys
SELECT source_table, row_ord, participant_id, date_text,
    CASE WHEN participant IS NOT NULL THEN NULL
         WHEN trim(participant_id, ' ') <> '' THEN 'malformed' ELSE 'missing' END AS id_problem,
    CASE WHEN biopsy_date IS NOT NULL THEN NULL
         WHEN trim(date_text, ' ') <> '' THEN 'malformed' ELSE 'missing' END AS date_problem
FROM typed_keys
WHERE NOT has_biopsy
    AND source_table IN ('receptor_results', 'copy_number_calls', 'sequence_variants', 'specimens')
