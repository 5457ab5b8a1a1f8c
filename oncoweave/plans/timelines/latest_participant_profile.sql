-- uses: observation_rows, last_results
WITH seen AS (
    SELECT participant, count(DISTINCT biopsy_date) AS biopsies, max(biopsy_date) AS latest_date,
        list_sort(list_distinct(list(CASE WHEN reported AND on_panel THEN gene END)))
            AS mutated_genes
    FROM observation_rows
    WHERE has_biopsy AND source_table <> 'copy_number_calls'
    GROUP BY ALL
), latest AS (
    SELECT participant,
        arg_max(recoded, biopsy_date) FILTER (marker = 'ER') AS er,
        arg_max(recoded, biopsy_date) FILTER (marker = 'PR') AS pr,
        arg_max(recoded, biopsy_date) FILTER (marker = 'HER2') AS her2
    FROM last_results
    WHERE recoded IN ('Positive', 'Negative')
    GROUP BY ALL
)
SELECT participant, biopsies, latest_date, er, pr, her2, mutated_genes
FROM seen LEFT JOIN latest USING (participant)
