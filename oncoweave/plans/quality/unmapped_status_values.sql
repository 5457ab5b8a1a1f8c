-- uses: result_rows
-- DuckDB counts edits in bytes, so each character outside ASCII is first replaced by one byte.
WITH spellings AS (
    SELECT status, count(*) AS row_count, count(DISTINCT participant) AS participants,
        lower(regexp_replace(trim(status, ' '), '[^[:ascii:]]', '?', 'g')) AS folded
    FROM result_rows
    WHERE status NOT IN ('Positive', 'High Expression', 'Negative', 'Equivocal', 'Low Expression',
                         'Insufficient', 'NA', 'N/A', 'null', '')
    GROUP BY status
), terms (place, term) AS (
    VALUES (1, 'Positive'), (2, 'High Expression'), (3, 'Negative'), (4, 'Equivocal'),
        (5, 'Low Expression')
)
SELECT status, row_count, participants,
    first(term ORDER BY levenshtein(folded, lower(term)), place) AS suggestion
FROM spellings LEFT JOIN terms ON levenshtein(folded, lower(term)) <= 2
GROUP BY ALL
