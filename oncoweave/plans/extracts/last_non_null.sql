-- uses: result_rows
SELECT participant, biopsy_date, marker, arg_max(status, row_ord) AS status,
    arg_max(percent_stained, row_ord) AS percent_stained
FROM result_rows
WHERE has_biopsy AND marker IS NOT NULL
GROUP BY ALL
