-- uses: last_copy_numbers
SELECT participant, biopsy_date, gene, dense_rank() OVER (ORDER BY gene)::INT AS column_no,
    copy_number_result
FROM last_copy_numbers
WHERE copy_number_result IS NOT NULL
