-- uses: biopsy_subtypes
SELECT participant, biopsy_date, nullif(ar, '') AS ar, nullif(er, '') AS er,
    nullif(her2, '') AS her2, nullif(ki67, '') AS ki67, nullif(pdl1, '') AS pdl1,
    nullif(pr, '') AS pr, subtype
FROM biopsy_subtypes
