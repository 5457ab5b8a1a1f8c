-- uses: variant_rows
-- The alerts when all calls arrive in one batch, so that each names its variant's earliest call.
SELECT participant, gene, position_start, position_end, reference_base, variant_base, row_ord,
    biopsy_date
FROM variant_rows
WHERE has_biopsy AND reported AND is_complete AND gene IN ('BRCA1', 'BRCA2', 'PIK3CA', 'TP53')
QUALIFY row_ord = min(row_ord) OVER (PARTITION BY participant, variant_key)
