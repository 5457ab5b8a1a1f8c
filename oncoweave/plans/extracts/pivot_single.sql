-- uses: biopsy_subtypes
SELECT participant, biopsy_date, ar AS "AR", er AS "ER", her2 AS "HER2", ki67 AS "Ki-67",
    pdl1 AS "PD-L1", pr AS "PR"
FROM biopsy_subtypes
