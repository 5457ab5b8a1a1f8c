-- uses: result_rows
SELECT *, count(*) OVER (PARTITION BY participant, biopsy_date, marker) AS versions
FROM result_rows
WHERE has_biopsy AND marker IS NOT NULL
QUALIFY row_ord = max(row_ord) OVER (PARTITION BY participant, biopsy_date, marker)
