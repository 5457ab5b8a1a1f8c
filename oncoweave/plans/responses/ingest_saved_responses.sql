-- uses: response_rows
SELECT response_id, row_no, fetched_at, participant, result_date,
    element ->> 'sample_code' AS sample_code,
    TRY_CAST(regexp_extract(element ->> 'marker_id', '^[0-9]{1,18}$') AS BIGINT) AS marker_id,
    element ->> 'status' AS status,
    TRY_CAST(regexp_extract(element ->> 'percent_stained', '^[0-9]{1,18}$') AS BIGINT)
        AS percent_stained
FROM response_rows
WHERE source_table = 'receptor_results'
