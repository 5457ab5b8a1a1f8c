-- uses: last_results
SELECT participant, marker, biopsy_date, lag(biopsy_date) OVER timeline AS previous_date,
    CASE recoded WHEN 'Positive' THEN 'gain' ELSE 'loss' END AS direction,
    (biopsy_date::DATE - previous_date::DATE)::INT AS days_between
FROM last_results
WHERE marker IN ('ER', 'PR', 'HER2') AND recoded IN ('Positive', 'Negative')
WINDOW timeline AS (PARTITION BY participant, marker ORDER BY biopsy_date)
QUALIFY lag(recoded) OVER timeline <> recoded
