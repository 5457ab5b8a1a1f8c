-- uses: summary_editions
SELECT participant, biopsy_date, column_name,
    CASE WHEN bool_and(edition = 'new') THEN 'added'
         WHEN bool_and(edition = 'old') THEN 'removed'
         ELSE 'changed' END AS change,
    max(cell) FILTER (edition = 'old') AS old_value,
    max(cell) FILTER (edition = 'new') AS new_value
FROM summary_editions UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (COLUMNS(* EXCLUDE (edition, participant, biopsy_date)))
)
GROUP BY participant, biopsy_date, column_name
HAVING old_value IS DISTINCT FROM new_value
