-- uses: participant_summary
SELECT participant, biopsy_date, erbb2 AS "ERBB2", cdkn2a AS "CDKN2A", ccnd1 AS "CCND1"
FROM participant_summary
WHERE coalesce(erbb2, cdkn2a, ccnd1) IS NOT NULL
