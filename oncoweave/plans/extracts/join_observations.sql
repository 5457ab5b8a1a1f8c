SELECT l.row_ord AS library_row, s.row_ord AS specimen_row, library_id, l.specimen_id,
    r.row_ord AS result_row, r.participant_id, collection_date, marker_id, status
FROM sequencing_libraries l
JOIN specimens s ON l.specimen_id IS NOT DISTINCT FROM s.specimen_id
JOIN receptor_results r
    ON r.participant_id IS NOT DISTINCT FROM l.participant_id
    AND result_date IS NOT DISTINCT FROM collection_date
