-- uses: result_rows
SELECT participant, biopsy_date, row_ord, marker, status
FROM result_rows
WHERE has_biopsy AND marker IS NOT NULL
ORDER BY participant, biopsy_date, row_ord
