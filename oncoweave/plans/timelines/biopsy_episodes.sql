-- uses: observation_rows
WITH gaps AS (
    SELECT participant, biopsy_date, biopsy_date::DATE
        - lag(biopsy_date::DATE) OVER (PARTITION BY participant ORDER BY biopsy_date) AS gap
    FROM (SELECT DISTINCT participant, biopsy_date FROM observation_rows WHERE has_biopsy)
), numbered AS (
    SELECT *, sum(CASE WHEN gap <= 14 THEN 0 ELSE 1 END)
        OVER (PARTITION BY participant ORDER BY biopsy_date)::INT AS episode_no
    FROM gaps
)
SELECT participant, episode_no, min(biopsy_date) AS start_date, max(biopsy_date) AS end_date,
    count(DISTINCT biopsy_date) AS date_count,
    count(*) FILTER (source_table = 'receptor_results') AS marker_rows,
    count(*) FILTER (source_table = 'copy_number_calls') AS copy_number_rows,
    count(*) FILTER (source_table = 'sequence_variants') AS variant_rows
FROM observation_rows JOIN numbered USING (participant, biopsy_date)
GROUP BY ALL
