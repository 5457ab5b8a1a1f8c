-- uses: copy_number_rows
SELECT row_ord, participant_id, collection_date, sample_code, gene, copy_number_result, copy_number
FROM copy_number_rows
WHERE reported AND copy_number >= 4 AND copy_number < 20 AND gene IN ('ERBB2', 'CCND1', 'CDKN2A')
