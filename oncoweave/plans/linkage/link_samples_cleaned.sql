-- uses: library_rows, specimen_rows, last_results
WITH cleaned AS (
    SELECT specimen_id, translate(trim(specimen_id, ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS specimen_key
    FROM (SELECT specimen_id FROM specimens UNION SELECT specimen_id FROM sequencing_libraries)
)
SELECT DISTINCT l.library_id, l.specimen_key, l.participant, s.biopsy_date, r.marker,
    r.recoded AS status
FROM (SELECT * FROM library_rows JOIN cleaned USING (specimen_id)) l
JOIN (SELECT * FROM specimen_rows JOIN cleaned USING (specimen_id)) s USING (specimen_key)
JOIN last_results r ON r.participant = l.participant AND r.biopsy_date = s.biopsy_date
WHERE l.library_id IS NOT NULL AND l.specimen_key <> ''
