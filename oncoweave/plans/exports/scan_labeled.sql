SELECT participant_id AS "Participant ID", result_date AS "Date", sample_code AS "Sample Code",
    specimen_id AS "Specimen ID", IF(code IS NULL, marker_id::VARCHAR, display_name) AS "Marker",
    status AS "Status", percent_stained AS "Percent Stained", notes AS "Notes"
FROM receptor_results
LEFT JOIN (
    SELECT code, display_name
    FROM lookup_entries
    WHERE has_label AND (list_schema, list_name, key_column) = ('lists', 'marker', 'id')
    QUALIFY row_ord = max(row_ord) OVER (PARTITION BY code)
) ON code = marker_id
