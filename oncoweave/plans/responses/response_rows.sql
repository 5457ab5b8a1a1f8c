-- uses: sound_responses
WITH elements AS (
    SELECT response_id, source_table, fetched_at,
        generate_subscripts(elements, 1)::INT AS row_no, unnest(elements) AS element
    FROM sound_responses
)
SELECT *,
    trim(element ->> 'participant_id', ' ') AS id_text,
    trim(element ->> 'result_date', ' ') AS date_text,
    CASE WHEN regexp_full_match(id_text, '[0-9]{1,18}')
        THEN TRY_CAST(id_text AS BIGINT) END AS participant,
    CASE WHEN regexp_full_match(date_text,
            '(19|20|21)\d\d(-\d\d-|/\d\d/)\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        THEN TRY_CAST(replace(date_text, '/', '-') AS TIMESTAMP) END AS result_date
FROM elements
