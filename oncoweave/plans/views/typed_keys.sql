-- The participant and date of every row of the study tables, each null if its text is not valid.
SELECT *,
    CASE WHEN regexp_full_match(trim(participant_id, ' '), '[0-9]{1,18}')
        THEN TRY_CAST(participant_id AS BIGINT) END AS participant,
    CASE WHEN regexp_full_match(trim(date_text, ' '),
            '(19|20|21)\d\d(-\d\d-|/\d\d/)\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        THEN TRY_CAST(replace(trim(date_text, ' '), '/', '-') AS TIMESTAMP) END AS biopsy_date,
    participant IS NOT NULL AND biopsy_date IS NOT NULL AS has_biopsy
FROM (
    SELECT 'receptor_results' AS source_table, row_ord, participant_id, result_date AS date_text
    FROM receptor_results
    UNION ALL
    SELECT 'copy_number_calls', row_ord, participant_id, collection_date FROM copy_number_calls
    UNION ALL
    SELECT 'sequence_variants', row_ord, participant_id, collection_date FROM sequence_variants
    UNION ALL SELECT 'sequencing_libraries', row_ord, participant_id, NULL FROM sequencing_libraries
    UNION ALL SELECT 'specimens', row_ord, participant_id, collection_date FROM specimens
    UNION ALL SELECT 'document_store', row_ord, participant_id, document_date FROM document_store
)
