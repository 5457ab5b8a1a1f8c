-- uses: result_rows
SELECT row_ord, status, recoded FROM result_rows
