-- uses: variant_rows
WITH calls AS (
    SELECT *, count(DISTINCT participant) OVER (PARTITION BY gene) AS gene_carriers
    FROM variant_rows
    WHERE participant IS NOT NULL AND is_complete AND reported AND result_type = 'Somatic'
), counted AS (
    SELECT gene, position_start, position_end, reference_base, variant_base, gene_carriers,
        count(DISTINCT participant) AS carriers
    FROM calls
    GROUP BY ALL
)
SELECT gene,
    row_number() OVER (PARTITION BY gene ORDER BY
        carriers DESC, position_start, position_end, reference_base, variant_base
    )::INT AS hotspot_no,
    position_start, position_end, reference_base, variant_base, carriers,
    carriers / gene_carriers AS share
FROM counted
WHERE carriers >= 2
QUALIFY hotspot_no <= 5
