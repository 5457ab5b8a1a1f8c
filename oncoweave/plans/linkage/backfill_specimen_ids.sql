-- uses: observation_rows, specimen_rows
SELECT o.source_table, o.row_ord, count(DISTINCT s.specimen_id) AS candidates,
    CASE WHEN candidates = 1 THEN min(s.specimen_id) END AS specimen_id
FROM observation_rows o
LEFT JOIN specimen_rows s ON s.participant = o.participant AND s.biopsy_date = o.biopsy_date
    AND s.parent_specimen_id IS NULL AND trim(s.specimen_id, ' ') <> ''
WHERE coalesce(trim(o.specimen_id, ' '), '') = ''
GROUP BY o.source_table, o.row_ord
