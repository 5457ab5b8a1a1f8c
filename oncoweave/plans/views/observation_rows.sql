-- uses: result_rows, copy_number_rows, variant_rows
SELECT *, coalesce(marker, variant_key, gene) AS finding,
    source_table = 'receptor_results' OR reported IS TRUE AS counts_as_reported,
    CASE source_table
        WHEN 'receptor_results' THEN marker IN ('ER', 'PR', 'HER2', 'Ki-67', 'PD-L1', 'AR')
        WHEN 'copy_number_calls' THEN gene IN ('ERBB2', 'CCND1', 'CDKN2A')
        ELSE gene IN ('BRCA1', 'BRCA2', 'PIK3CA', 'TP53')
    END IS TRUE AS on_panel
FROM (
    SELECT * FROM result_rows
    UNION ALL BY NAME SELECT * FROM copy_number_rows
    UNION ALL BY NAME SELECT * FROM variant_rows
)
