-- uses: typed_biopsies, variant_rows, copy_number_rows
SELECT participant, t.biopsy_date AS subtype_date, list_sort(list(DISTINCT gene)) AS genes
FROM (
    SELECT * FROM typed_biopsies
    QUALIFY biopsy_date = max(biopsy_date) OVER (PARTITION BY participant)
) t
JOIN variant_rows v USING (participant)
WHERE subtype = 'Triple Negative' AND v.reported AND v.gene IN ('BRCA1', 'BRCA2')
    AND NOT EXISTS (
        SELECT 1 FROM copy_number_rows c
        WHERE c.participant = t.participant AND c.reported AND c.gene = 'ERBB2'
            AND c.copy_number_result = 'Gain')
GROUP BY ALL
