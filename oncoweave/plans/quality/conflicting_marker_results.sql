-- uses: result_rows
SELECT participant, biopsy_date, marker,
    count(*) FILTER (recoded = 'Positive') AS positive_rows,
    count(*) FILTER (recoded = 'Negative') AS negative_rows,
    count(*) FILTER (recoded IS NULL OR recoded NOT IN ('Positive', 'Negative')) AS other_rows,
    arg_max_null(recoded, row_ord) AS final_status, max(row_ord) AS final_row
FROM result_rows
WHERE has_biopsy AND marker IS NOT NULL
GROUP BY ALL
HAVING positive_rows > 0 AND negative_rows > 0
