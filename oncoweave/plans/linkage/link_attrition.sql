-- uses: raw_links
SELECT row_ord, library_id, coalesce(records, 0) AS specimen_rows,
    CASE WHEN records IS NULL THEN 'no_specimen'
         WHEN row_ord NOT IN (SELECT row_ord FROM raw_links) THEN 'no_result'
         WHEN l.specimen_id IS NULL THEN 'linked_without_id'
         ELSE 'linked' END AS outcome
FROM sequencing_libraries l
LEFT JOIN (SELECT specimen_id, count(*) AS records FROM specimens GROUP BY ALL) s
    ON s.specimen_id IS NOT DISTINCT FROM l.specimen_id
