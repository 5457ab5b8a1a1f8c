-- uses: typed_biopsies, variant_rows
WITH calls AS (
    SELECT * FROM typed_biopsies JOIN variant_rows USING (participant, biopsy_date)
), totals AS (
    SELECT subtype, count(DISTINCT (participant, biopsy_date)) AS tested FROM calls GROUP BY ALL
)
SELECT subtype, gene, count(DISTINCT (participant, biopsy_date)) AS mutated, tested,
    mutated / tested AS prevalence
FROM calls JOIN totals USING (subtype)
WHERE reported AND gene IS NOT NULL
GROUP BY subtype, gene, tested
