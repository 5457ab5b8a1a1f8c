-- uses: current_variant_calls
SELECT participant, biopsy_date, count(gene) AS somatic_variants, count(DISTINCT gene) AS genes,
    cume_dist() OVER (ORDER BY count(gene)) AS percentile
FROM (SELECT DISTINCT participant, biopsy_date FROM variant_rows WHERE has_biopsy)
LEFT JOIN (SELECT * FROM current_variant_calls WHERE result_type = 'Somatic')
    USING (participant, biopsy_date)
GROUP BY participant, biopsy_date
