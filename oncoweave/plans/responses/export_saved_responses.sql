-- uses: response_rows, build_lookup_dictionary
WITH shown AS (
    SELECT response_id, generate_subscripts(visible, 1)::INT AS column_no, unnest(visible) AS item
    FROM (
        SELECT *, [c FOR c IN model IF (c -> 'hidden')::VARCHAR IS DISTINCT FROM 'true'] AS visible
        FROM sound_responses)
), lookups AS (
    SELECT response_id, field ->> 'name' AS name, arg_max(field -> 'lookup', place) AS lookup
    FROM (SELECT response_id, generate_subscripts(fields, 1) AS place, unnest(fields) AS field
          FROM sound_responses)
    WHERE json_type(field, 'lookup') = 'OBJECT'
    GROUP BY ALL
), cells AS (
    SELECT r.response_id, source_table, row_no, column_no, item ->> 'header' AS caption,
        element ->> ('/' || (item ->> 'dataIndex')) AS text,
        lookup ->> 'schema' AS lookup_schema, lookup ->> 'queryName' AS lookup_list,
        coalesce(string_split(lookup ->> 'keyColumn', '/')[2], lookup ->> 'keyColumn') AS key_name
    FROM response_rows r
    JOIN shown s ON s.response_id = r.response_id
    LEFT JOIN lookups l ON l.response_id = r.response_id AND l.name = (item ->> 'dataIndex')
)
SELECT response_id, source_table, row_no, column_no, caption,
    CASE WHEN code IS NULL THEN text ELSE label END AS cell
FROM cells
LEFT JOIN build_lookup_dictionary
    ON list_schema = lookup_schema AND list_name = lookup_list AND key_column = key_name
    AND key_column <> 'ParticipantID' AND code::VARCHAR = text
