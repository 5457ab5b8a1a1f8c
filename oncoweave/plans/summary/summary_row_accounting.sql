-- uses: observation_rows
WITH screened AS (
    SELECT *,
        CASE WHEN participant IS NULL THEN 'no_participant'
             WHEN biopsy_date IS NULL THEN 'no_date'
             WHEN NOT counts_as_reported THEN 'unreported'
             WHEN NOT on_panel THEN 'off_panel' END AS dropped
    FROM observation_rows
), ranked AS (
    SELECT *, max(row_ord) OVER (
        PARTITION BY source_table, dropped, participant, biopsy_date, finding) AS last_row
    FROM screened
)
SELECT source_table,
    coalesce(dropped, CASE WHEN row_ord = last_row THEN 'kept' ELSE 'superseded' END) AS fate,
    count(*) AS row_count
FROM ranked
GROUP BY ALL
