-- uses: variant_rows, copy_number_rows
SELECT participant, gene || ' variant' AS alteration
FROM variant_rows
WHERE reported AND gene IS NOT NULL AND participant IS NOT NULL
UNION
SELECT participant, gene || ' ' || copy_number_result
FROM copy_number_rows
WHERE reported AND gene IS NOT NULL AND participant IS NOT NULL
    AND copy_number_result IN ('Gain', 'Loss')
