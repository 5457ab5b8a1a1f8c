-- uses: variant_rows
SELECT row_ord, participant, biopsy_date, gene, position_start, position_end, reference_base,
    variant_base, variant_type, protein_variant_type, result_type, allele_fraction
FROM variant_rows
WHERE has_biopsy AND gene IS NOT NULL AND reported
QUALIFY row_ord = max(row_ord) OVER (PARTITION BY participant, biopsy_date, variant_key)
