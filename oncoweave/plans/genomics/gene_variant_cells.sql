-- uses: current_variant_calls
SELECT participant, biopsy_date, gene,
    arg_max(c.variant_type, row_ord) AS variant_type,
    arg_max(c.protein_variant_type, row_ord) AS protein_variant_type,
    arg_max(c.result_type, row_ord) AS result_type,
    count(*) AS variant_count,
    list_unique([
        max(row_ord) FILTER (c.variant_type IS NOT NULL),
        max(row_ord) FILTER (c.protein_variant_type IS NOT NULL),
        max(row_ord) FILTER (c.result_type IS NOT NULL)]) > 1 AS mixed
FROM current_variant_calls c
GROUP BY ALL
HAVING count(coalesce(c.variant_type, c.protein_variant_type, c.result_type)) > 0
