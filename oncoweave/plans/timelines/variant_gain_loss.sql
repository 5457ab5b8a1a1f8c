-- uses: variant_rows
WITH sets AS (
    SELECT participant, biopsy_date, list(DISTINCT variant_key) AS variants,
        list(DISTINCT gene) AS genes
    FROM variant_rows
    WHERE has_biopsy AND is_complete AND reported
    GROUP BY ALL
), steps AS (
    SELECT *, lag(biopsy_date) OVER timeline AS previous_date,
        lag(variants) OVER timeline AS old_variants, lag(genes) OVER timeline AS old_genes
    FROM sets
    WINDOW timeline AS (PARTITION BY participant ORDER BY biopsy_date)
)
SELECT participant, biopsy_date, previous_date,
    len(variants) - len(list_intersect(variants, old_variants)) AS gained,
    len(old_variants) - len(list_intersect(variants, old_variants)) AS lost,
    len(list_intersect(variants, old_variants)) AS retained,
    list_sort([g FOR g IN genes IF NOT list_contains(old_genes, g)]) AS new_genes
FROM steps
WHERE previous_date IS NOT NULL
