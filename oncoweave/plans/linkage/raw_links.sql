-- uses: library_rows, result_rows
SELECT l.row_ord, l.library_type, l.sample_code, l.participant_id, s.collection_date, l.library_id,
    l.specimen_id, r.decoded_marker AS marker, r.status
FROM library_rows l
JOIN specimens s ON s.specimen_id IS NOT DISTINCT FROM l.specimen_id
JOIN result_rows r ON r.participant_id IS NOT DISTINCT FROM l.participant_id
    AND r.result_date IS NOT DISTINCT FROM s.collection_date
