-- uses: cohort_summary_reports
SELECT participant,
    row_number() OVER (PARTITION BY participant ORDER BY biopsy_date)::INT AS line_no,
    * EXCLUDE (cohort, participant)
FROM cohort_summary_reports
WHERE cohort = 'tumor_board'
