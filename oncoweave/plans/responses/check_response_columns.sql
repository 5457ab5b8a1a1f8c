-- uses: sound_responses
WITH described AS (
    SELECT response_id, source_table, item ->> 'header' AS caption,
        (item -> 'hidden')::VARCHAR IS DISTINCT FROM 'true' AS visible,
        row_count > 0 AND NOT list_contains(row_keys, item ->> 'dataIndex') AS absent
    FROM (
        SELECT response_id, source_table, unnest(model) AS item, len(elements) AS row_count,
            list_distinct(flatten([json_keys(e) FOR e IN elements])) AS row_keys
        FROM sound_responses
    )
    WHERE json_type(item, 'dataIndex') = 'VARCHAR' AND json_type(item, 'header') = 'VARCHAR'
), wanted AS (
    SELECT response_id, source_table, true AS is_needed,
        unnest(['Participant ID', 'Sample Code'] || CASE source_table
            WHEN 'receptor_results' THEN ['Date', 'Marker', 'Status']
            WHEN 'copy_number_calls' THEN ['Collection Date', 'Gene', 'Copy Number Result']
            ELSE [] END) AS caption
    FROM sound_responses
)
SELECT response_id, source_table, caption, count(is_needed) > 0 AS needed,
    CASE
        WHEN count(visible) = 0 THEN 'undescribed'
        WHEN NOT bool_or(visible) THEN 'hidden'
        WHEN count(*) FILTER (visible) > 1 THEN 'ambiguous'
        WHEN bool_or(visible AND absent) THEN 'absent'
    END AS problem
FROM (SELECT * FROM described UNION ALL BY NAME SELECT * FROM wanted)
GROUP BY response_id, source_table, caption
HAVING problem IS NOT NULL AND (needed OR bool_or(visible))
