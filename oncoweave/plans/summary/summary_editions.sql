-- uses: observation_rows
-- The main report from all rows ('new'), and from those entered before 2022 ('old').
WITH kept AS (
    SELECT *
    FROM (
        SELECT 'new' AS edition, * FROM observation_rows
        UNION ALL
        SELECT 'old', * FROM observation_rows WHERE entered_at IS NULL OR entered_at < '2022-01-01'
    )
    WHERE has_biopsy AND on_panel AND counts_as_reported
    QUALIFY row_ord
        = max(row_ord) OVER (PARTITION BY edition, source_table, participant, biopsy_date, finding)
), genes AS (
    SELECT edition, participant, biopsy_date, coalesce(marker, gene) AS name,
        max(coalesce(recoded, copy_number_result)) AS outcome,
        arg_max(protein_variant_type, row_ord) AS protein,
        arg_max(result_type, row_ord) AS origin,
        arg_max(variant_type, row_ord) AS kind
    FROM kept
    WHERE coalesce(recoded, copy_number_result, protein_variant_type, result_type, variant_type)
        IS NOT NULL
    GROUP BY ALL
)
SELECT edition, participant, biopsy_date,
    max(outcome) FILTER (name = 'AR') AS ar,
    max(outcome) FILTER (name = 'ER') AS er,
    max(outcome) FILTER (name = 'HER2') AS her2,
    max(outcome) FILTER (name = 'Ki-67') AS ki67,
    max(outcome) FILTER (name = 'PD-L1') AS pdl1,
    max(outcome) FILTER (name = 'PR') AS pr,
    CASE WHEN coalesce(ar, er, her2, ki67, pdl1, pr) IS NULL THEN NULL
         WHEN 'Positive' IN (er, pr) AND her2 = 'Negative' THEN 'Luminal A'
         WHEN 'Positive' IN (er, pr) AND her2 = 'Positive' THEN 'Luminal B'
         WHEN er = 'Negative' AND pr = 'Negative' AND her2 = 'Negative' THEN 'Triple Negative'
         ELSE 'Undetermined' END AS subtype,
    max(outcome) FILTER (name = 'CCND1') AS ccnd1,
    max(outcome) FILTER (name = 'CDKN2A') AS cdkn2a,
    max(outcome) FILTER (name = 'ERBB2') AS erbb2,
    max(protein) FILTER (name = 'BRCA1') AS brca1_protein_variant_type,
    max(origin) FILTER (name = 'BRCA1') AS brca1_result_type,
    max(kind) FILTER (name = 'BRCA1') AS brca1_variant_type,
    max(protein) FILTER (name = 'BRCA2') AS brca2_protein_variant_type,
    max(origin) FILTER (name = 'BRCA2') AS brca2_result_type,
    max(kind) FILTER (name = 'BRCA2') AS brca2_variant_type,
    max(protein) FILTER (name = 'PIK3CA') AS pik3ca_protein_variant_type,
    max(origin) FILTER (name = 'PIK3CA') AS pik3ca_result_type,
    max(kind) FILTER (name = 'PIK3CA') AS pik3ca_variant_type,
    max(protein) FILTER (name = 'TP53') AS tp53_protein_variant_type,
    max(origin) FILTER (name = 'TP53') AS tp53_result_type,
    max(kind) FILTER (name = 'TP53') AS tp53_variant_type
FROM genes
GROUP BY edition, participant, biopsy_date
