-- uses: observation_rows
SELECT source_table, participant // 100 * 100 AS range_start, count(*) AS row_count,
    count(DISTINCT participant) AS participants,
    count(DISTINCT (participant, biopsy_date)) AS biopsies,
    min(biopsy_date) AS earliest_date, max(biopsy_date) AS latest_date, max(row_ord) AS last_row_ord
FROM observation_rows
WHERE participant IS NOT NULL AND biopsy_date IS NOT NULL
GROUP BY source_table, range_start
