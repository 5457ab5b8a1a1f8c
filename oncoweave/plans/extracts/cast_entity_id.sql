-- uses: result_rows
SELECT row_ord, participant_id, participant FROM result_rows
