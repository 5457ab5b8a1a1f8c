-- uses: last_results
SELECT marker, year(biopsy_date)::INT AS biopsy_year, count(*) AS results,
    count(*) FILTER (status IN ('Positive', 'High Expression')) AS positive,
    count(*) FILTER (status IN ('Negative', 'Equivocal', 'Low Expression')) AS negative,
    count(*) FILTER (coalesce(status, '') IN ('Insufficient', 'NA', 'N/A', 'null', '')) AS missing,
    results - positive - negative - missing AS unmapped,
    positive / nullif(positive + negative, 0) AS positive_rate
FROM last_results
GROUP BY marker, biopsy_year
