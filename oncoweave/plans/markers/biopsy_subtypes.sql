-- uses: last_results
SELECT participant, biopsy_date,
    max(recoded) FILTER (marker = 'AR') AS ar,
    max(recoded) FILTER (marker = 'ER') AS er,
    max(recoded) FILTER (marker = 'HER2') AS her2,
    max(recoded) FILTER (marker = 'Ki-67') AS ki67,
    max(recoded) FILTER (marker = 'PD-L1') AS pdl1,
    max(recoded) FILTER (marker = 'PR') AS pr,
    CASE WHEN 'Positive' IN (er, pr) AND her2 = 'Negative' THEN 'Luminal A'
         WHEN 'Positive' IN (er, pr) AND her2 = 'Positive' THEN 'Luminal B'
         WHEN er = 'Negative' AND pr = 'Negative' AND her2 = 'Negative' THEN 'Triple Negative'
         ELSE 'Undetermined' END AS subtype
FROM last_results
GROUP BY participant, biopsy_date
HAVING coalesce(ar, er, her2, ki67, pdl1, pr) IS NOT NULL
