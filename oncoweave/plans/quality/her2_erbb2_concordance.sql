-- uses: last_results, last_copy_numbers
SELECT recoded AS her2_status, copy_number_result AS erbb2_result, count(*) AS biopsies,
    count(*) / sum(count(*)) OVER (PARTITION BY recoded) AS share
FROM last_results JOIN last_copy_numbers USING (participant, biopsy_date)
WHERE marker = 'HER2' AND recoded IN ('Positive', 'Negative')
    AND gene = 'ERBB2' AND copy_number_result IS NOT NULL
GROUP BY recoded, copy_number_result
