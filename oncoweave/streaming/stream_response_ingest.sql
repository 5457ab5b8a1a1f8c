-- uses: response_rows
SELECT s.response_id, s.source_table,
    CASE WHEN s.response_id IN (SELECT response_id FROM sound_responses)
        THEN 'loaded' ELSE 'quarantined' END AS outcome,
    count(row_no) AS row_count, count(DISTINCT participant) AS participants
FROM (SELECT DISTINCT response_id, source_table FROM saved_responses) s
LEFT JOIN response_rows r ON r.response_id = s.response_id
GROUP BY s.response_id, s.source_table
