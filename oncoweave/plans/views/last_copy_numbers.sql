-- uses: copy_number_rows
SELECT *
FROM copy_number_rows
WHERE has_biopsy AND gene IS NOT NULL AND reported
QUALIFY row_ord = max(row_ord) OVER (PARTITION BY participant, biopsy_date, gene)
