-- uses: observation_rows
SELECT source_table, entered_at::DATE AS entry_day, count(*) AS row_count,
    count(*) FILTER (NOT has_biopsy) AS faulty_rows,
    count(*) FILTER (has_biopsy AND entered_at::DATE - biopsy_date::DATE > 90) AS overdue_rows
FROM observation_rows
WHERE entered_at IS NOT NULL
GROUP BY ALL
