-- uses: variant_rows
SELECT nullif(participant_id, '') AS participant_id, nullif(collection_date, '') AS collection_date,
    nullif(sample_code, '') AS sample_code, nullif(specimen_id, '') AS specimen_id,
    nullif(decoded_gene, '') AS gene, position_start, position_end,
    nullif(reference_base, '') AS reference_base, nullif(variant_base, '') AS variant_base,
    nullif(variant_type, '') AS variant_type,
    nullif(protein_variant_type, '') AS protein_variant_type,
    nullif(result_type, '') AS result_type, allele_fraction, read_depth, reported
FROM variant_rows
