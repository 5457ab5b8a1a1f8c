-- uses: response_rows
SELECT row_number() OVER (ORDER BY fetched_at NULLS FIRST, response_id, row_no) AS row_ord,
    element ->> 'participant_id' AS participant_id,
    element ->> 'collection_date' AS collection_date,
    element ->> 'sample_code' AS sample_code,
    element ->> 'specimen_id' AS specimen_id,
    TRY_CAST(element ->> 'gene_id' AS BIGINT) AS gene_id,
    element ->> 'copy_number_result' AS copy_number_result,
    TRY_CAST(element ->> 'copy_number' AS DOUBLE) AS copy_number,
    TRY_CAST(element ->> 'reported' AS BOOLEAN) AS reported,
    TRY_CAST(element ->> 'entered_at' AS TIMESTAMP) AS entered_at
FROM response_rows
WHERE source_table = 'copy_number_calls'
