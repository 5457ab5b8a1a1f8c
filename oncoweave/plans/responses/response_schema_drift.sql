-- uses: sound_responses
WITH forms AS (
    SELECT DISTINCT response_id, source_table, fetched_at, item ->> 'dataIndex' AS data_index,
        item ->> 'header' AS caption,
        (item -> 'hidden')::VARCHAR IS NOT DISTINCT FROM 'true' AS hidden
    FROM (SELECT *, unnest(model) AS item FROM sound_responses)
    WHERE json_type(item, 'dataIndex') = 'VARCHAR' AND json_type(item, 'header') = 'VARCHAR'
), totals AS (
    SELECT source_table, count(*) AS total FROM sound_responses GROUP BY ALL
)
SELECT source_table, data_index, caption, hidden, count(*) AS responses,
    count(*) / max(total) AS share, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM forms JOIN totals USING (source_table)
GROUP BY ALL
