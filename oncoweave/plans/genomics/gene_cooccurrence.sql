-- uses: variant_rows
WITH carried AS (
    SELECT participant, gene, count(*) OVER (PARTITION BY gene) AS carriers
    FROM variant_rows
    WHERE participant IS NOT NULL AND gene IS NOT NULL AND reported AND result_type = 'Somatic'
    GROUP BY participant, gene
), pairs AS (
    SELECT a.gene AS gene_a, b.gene AS gene_b, count(*) AS n_both,
        a.carriers - n_both AS n_only_a, b.carriers - n_both AS n_only_b,
        (SELECT count(DISTINCT participant) FROM carried) - n_both - n_only_a - n_only_b
            AS n_neither
    FROM carried a JOIN carried b ON a.participant = b.participant AND a.gene < b.gene
    GROUP BY a.gene, b.gene, a.carriers, b.carriers
)
SELECT *, (n_both + 5e-1) * (n_neither + 5e-1) / ((n_only_a + 5e-1) * (n_only_b + 5e-1))
    AS odds_ratio
FROM pairs
WHERE n_both >= 3
