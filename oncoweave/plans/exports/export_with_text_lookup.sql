SELECT nullif(participant_id, '') AS participant_id, nullif(collection_date, '') AS collection_date,
    nullif(sample_code, '') AS sample_code,
    nullif(CASE WHEN has_label THEN display_name ELSE variant_key END, '') AS variant,
    alt_reads, read_depth, local_copies
FROM variant_read_counts
LEFT JOIN (
    SELECT variant_key, has_label, display_name
    FROM variant_catalog
    WHERE has_label
    QUALIFY row_ord = max(row_ord) OVER (PARTITION BY variant_key)
) USING (variant_key)
