-- uses: typed_keys, labels
SELECT s.*, participant, biopsy_date, has_biopsy,
    CASE WHEN l.code IS NULL THEN tissue_site_id::VARCHAR ELSE l.label END AS site,
    specimen_id IS NOT NULL AND s.row_ord = max(s.row_ord) OVER (PARTITION BY specimen_id)
        AS is_last
FROM specimens s
JOIN typed_keys k ON k.source_table = 'specimens' AND k.row_ord = s.row_ord
LEFT JOIN labels l ON l.list_name = 'tissue_site' AND l.code = s.tissue_site_id
