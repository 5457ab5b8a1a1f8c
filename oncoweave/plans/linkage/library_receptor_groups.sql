-- uses: library_rows, specimen_rows, classify_receptor_group
SELECT l.library_id, l.participant, s.biopsy_date, er, pr, her2, receptor_group
FROM library_rows l
LEFT JOIN specimen_rows s ON s.is_last AND s.specimen_id = l.specimen_id
LEFT JOIN classify_receptor_group g
    ON g.participant = l.participant AND g.biopsy_date = s.biopsy_date
WHERE l.is_last
