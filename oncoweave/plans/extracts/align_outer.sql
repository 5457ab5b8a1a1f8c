-- uses: participant_summary
SELECT participant, biopsy_date, ar AS "AR", er AS "ER", her2 AS "HER2", ki67 AS "Ki-67",
    pdl1 AS "PD-L1", pr AS "PR", ccnd1 AS "CCND1", cdkn2a AS "CDKN2A", erbb2 AS "ERBB2",
    brca1_protein_variant_type AS "BRCA1 Protein Variant Type",
    brca1_result_type AS "BRCA1 Result Type", brca1_variant_type AS "BRCA1 Variant Type",
    brca2_protein_variant_type AS "BRCA2 Protein Variant Type",
    brca2_result_type AS "BRCA2 Result Type", brca2_variant_type AS "BRCA2 Variant Type",
    pik3ca_protein_variant_type AS "PIK3CA Protein Variant Type",
    pik3ca_result_type AS "PIK3CA Result Type", pik3ca_variant_type AS "PIK3CA Variant Type",
    tp53_protein_variant_type AS "TP53 Protein Variant Type",
    tp53_result_type AS "TP53 Result Type", tp53_variant_type AS "TP53 Variant Type"
FROM participant_summary
