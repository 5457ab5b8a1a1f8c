-- uses: last_copy_numbers
SELECT row_ord, participant, biopsy_date, gene, copy_number_result, copy_number
FROM last_copy_numbers
