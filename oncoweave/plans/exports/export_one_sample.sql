-- uses: result_rows
SELECT nullif(participant_id, '') AS participant_id, nullif(result_date, '') AS result_date,
    sample_code, nullif(specimen_id, '') AS specimen_id, nullif(decoded_marker, '') AS marker,
    nullif(status, '') AS status, percent_stained, nullif(notes, '') AS notes
FROM result_rows
WHERE sample_code = 'CTRL-A'
