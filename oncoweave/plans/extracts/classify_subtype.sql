-- uses: biopsy_subtypes
SELECT participant, biopsy_date, er AS "ER", her2 AS "HER2", pr AS "PR", subtype AS "Subtype"
FROM biopsy_subtypes
WHERE coalesce(er, her2, pr) IS NOT NULL
