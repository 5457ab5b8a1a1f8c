WITH parsed AS (
    SELECT DISTINCT response_id, source_table, fetched_at,
        CASE WHEN json_valid(body) THEN body END AS document
    FROM saved_responses
), parts AS (
    SELECT *, json_extract(document, '$.columnModel[*]') AS model,
        json_extract(document, '$.metaData.fields[*]') AS fields,
        json_extract(document, '$.rows[*]') AS elements
    FROM parsed
)
SELECT * EXCLUDE (document)
FROM parts
WHERE json_type(document, ['$.columnModel', '$.metaData.fields', '$.rows'])
        = ['ARRAY', 'ARRAY', 'ARRAY']
    AND len([e FOR e IN model || fields || elements IF json_type(e) IS DISTINCT FROM 'OBJECT']) = 0
