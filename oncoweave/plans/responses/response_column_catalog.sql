-- uses: sound_responses
WITH newest AS (
    SELECT *
    FROM sound_responses
    QUALIFY row_number() OVER (
        PARTITION BY source_table ORDER BY fetched_at DESC NULLS LAST, response_id DESC) = 1
), described AS (
    SELECT source_table, fields, generate_subscripts(model, 1) AS place, unnest(model) AS item
    FROM newest
), resolved AS (
    SELECT *, [
        json_extract(f, 'lookup') FOR f IN fields
        IF json_type(f, 'lookup') = 'OBJECT' AND (f ->> 'name') = (item ->> 'dataIndex')
    ][-1] AS lookup
    FROM described
    WHERE json_type(item, 'dataIndex') = 'VARCHAR' AND json_type(item, 'header') = 'VARCHAR'
)
SELECT row_number() OVER (ORDER BY source_table, place) AS row_ord,
    source_table, item ->> 'dataIndex' AS data_index, item ->> 'header' AS caption,
    (item -> 'hidden')::VARCHAR IS NOT DISTINCT FROM 'true' AS hidden,
    lookup ->> 'schema' AS lookup_schema, lookup ->> 'queryName' AS lookup_list,
    lookup ->> 'keyColumn' AS lookup_key
FROM resolved
