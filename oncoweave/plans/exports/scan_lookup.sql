SELECT *, (SELECT count(*) FROM sequence_variants WHERE gene_id = code) AS uses
FROM lookup_entries
WHERE list_name = 'gene'
