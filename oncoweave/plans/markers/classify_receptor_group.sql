-- uses: biopsy_subtypes
SELECT participant, biopsy_date, er, pr, her2,
    CASE WHEN her2 = 'Positive' THEN 'HER2'
         WHEN 'Positive' IN (er, pr) THEN 'HR Positive'
         WHEN subtype = 'Triple Negative' THEN subtype END AS receptor_group
FROM biopsy_subtypes
WHERE coalesce(er, pr, her2) IS NOT NULL
