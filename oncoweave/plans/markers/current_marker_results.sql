-- uses: last_results
SELECT participant, biopsy_date, marker, recoded AS status, status AS raw_status, row_ord, versions
FROM last_results
