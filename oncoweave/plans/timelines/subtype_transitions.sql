-- uses: typed_biopsies
SELECT from_subtype, subtype AS to_subtype, count(*) AS transitions,
    count(DISTINCT participant) AS participants,
    median(biopsy_date::DATE - previous_date::DATE)::DOUBLE AS median_days
FROM (
    SELECT *, lag(subtype) OVER timeline AS from_subtype,
        lag(biopsy_date) OVER timeline AS previous_date
    FROM typed_biopsies
    WINDOW timeline AS (PARTITION BY participant ORDER BY biopsy_date)
)
WHERE from_subtype IS NOT NULL
GROUP BY ALL
