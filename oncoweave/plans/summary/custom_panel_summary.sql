-- uses: observation_rows
WITH kept AS (
    SELECT *,
        CASE WHEN status IN ('High Expression', 'positive', '3+') THEN 'Positive'
             WHEN status IN ('Low Expression', 'negative') THEN 'Negative'
             ELSE status END AS meaning
    FROM observation_rows
    WHERE has_biopsy
    QUALIFY row_ord
        = max(row_ord) OVER (PARTITION BY source_table, participant, biopsy_date, finding)
)
SELECT participant, biopsy_date,
    max(meaning) FILTER (marker = 'EGFR') AS egfr_x,
    max(meaning) FILTER (marker = 'ER') AS er,
    max(meaning) FILTER (marker = 'HER2') AS her2,
    max(meaning) FILTER (marker = 'PR') AS pr,
    CASE WHEN coalesce(egfr_x, er, her2, pr) IS NULL THEN NULL
         WHEN 'Positive' IN (er, pr) AND her2 = 'Negative' THEN 'Luminal A'
         WHEN 'Positive' IN (er, pr) AND her2 = 'Positive' THEN 'Luminal B'
         WHEN er = 'Negative' AND pr = 'Negative' AND her2 = 'Negative' THEN 'Triple Negative'
         ELSE 'Undetermined' END AS subtype,
    max(copy_number_result) FILTER (gene = 'EGFR') AS egfr_y,
    max(copy_number_result) FILTER (gene = 'MYC') AS myc,
    arg_max(result_type, row_ord) FILTER (gene = 'KRAS') AS kras,
    arg_max(result_type, row_ord) FILTER (gene = 'TP53') AS tp53
FROM kept
GROUP BY participant, biopsy_date
HAVING coalesce(egfr_x, er, her2, pr, egfr_y, myc, kras, tp53) IS NOT NULL
