-- uses: result_rows
SELECT row_ord, result_date, biopsy_date FROM result_rows
