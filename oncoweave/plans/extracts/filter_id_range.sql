-- uses: result_rows
SELECT *
FROM receptor_results
WHERE row_ord IN (SELECT row_ord FROM result_rows WHERE participant >= 100 AND participant < 200)
