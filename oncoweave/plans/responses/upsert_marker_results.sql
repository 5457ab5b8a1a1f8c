-- uses: response_rows, last_results
WITH fetched AS (
    SELECT participant, result_date AS biopsy_date, label AS marker, fetched_at, response_id,
        element ->> 'status' AS fetched_status
    FROM response_rows
    JOIN labels ON list_name = 'marker' AND code::VARCHAR = (element ->> 'marker_id')
    WHERE source_table = 'receptor_results'
        AND participant IS NOT NULL AND result_date IS NOT NULL AND label IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY participant, result_date, label
        ORDER BY fetched_at DESC NULLS LAST, response_id DESC, row_no DESC) = 1
), decided AS (
    SELECT *,
        CASE WHEN row_ord IS NULL THEN 'inserted'
             WHEN response_id IS NULL OR entered_at > fetched_at THEN 'kept'
             ELSE 'updated' END AS action
    FROM last_results FULL JOIN fetched USING (participant, biopsy_date, marker)
)
SELECT participant, biopsy_date, marker,
    CASE WHEN action = 'kept' THEN status ELSE fetched_status END AS status, action,
    CASE WHEN action <> 'kept' THEN response_id END AS response_id
FROM decided
