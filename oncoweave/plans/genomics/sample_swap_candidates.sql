-- uses: variant_rows
WITH prints AS (
    SELECT participant, biopsy_date, variant_key,
        count(*) OVER (PARTITION BY participant, biopsy_date) AS size
    FROM variant_rows
    WHERE has_biopsy AND is_complete AND result_type = 'Germline'
    GROUP BY participant, biopsy_date, variant_key
    QUALIFY size >= 4
)
SELECT a.participant AS participant_a, a.biopsy_date AS date_a,
    b.participant AS participant_b, b.biopsy_date AS date_b,
    count(*)::INT AS shared, shared / (a.size + b.size - shared) AS similarity
FROM prints a JOIN prints b ON a.variant_key = b.variant_key AND a.participant < b.participant
GROUP BY a.participant, a.biopsy_date, a.size, b.participant, b.biopsy_date, b.size
HAVING 5 * shared >= 3 * (a.size + b.size - shared)
