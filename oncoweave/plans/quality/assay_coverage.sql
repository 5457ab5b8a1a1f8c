-- uses: observation_rows
SELECT year(biopsy_date)::INT AS biopsy_year, has_markers, has_copy_numbers, has_variants,
    count(*) AS biopsies, count(DISTINCT participant) AS participants
FROM (
    SELECT participant, biopsy_date,
        bool_or(source_table = 'receptor_results') AS has_markers,
        bool_or(source_table = 'copy_number_calls') AS has_copy_numbers,
        bool_or(source_table = 'sequence_variants') AS has_variants
    FROM observation_rows
    WHERE has_biopsy
    GROUP BY ALL
)
GROUP BY ALL
