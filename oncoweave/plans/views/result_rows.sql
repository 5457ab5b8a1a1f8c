-- uses: typed_keys, labels
SELECT r.*, source_table, participant, biopsy_date, has_biopsy,
    l.label AS marker,
    CASE WHEN l.code IS NULL THEN marker_id::VARCHAR ELSE l.label END AS decoded_marker,
    CASE WHEN status = 'High Expression' THEN 'Positive'
         WHEN status IN ('Equivocal', 'Low Expression') THEN 'Negative'
         ELSE status END AS recoded
FROM receptor_results r
JOIN typed_keys k ON k.source_table = 'receptor_results' AND k.row_ord = r.row_ord
LEFT JOIN labels l ON l.list_name = 'marker' AND l.code = r.marker_id
