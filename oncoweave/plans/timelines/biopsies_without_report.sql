-- uses: result_rows
WITH reports AS (
    SELECT participant, biopsy_date AS report_date
    FROM document_store d
    JOIN typed_keys k ON k.source_table = 'document_store' AND k.row_ord = d.row_ord
    JOIN labels ON list_name = 'doc_type' AND code = doc_type_id
    WHERE label = 'Pathology Report'
), biopsies AS (
    SELECT participant, biopsy_date, count(*) AS result_rows
    FROM result_rows WHERE has_biopsy GROUP BY ALL
)
SELECT participant, biopsy_date, result_rows,
    min(report_date) FILTER (report_date::DATE - biopsy_date::DATE > 30) AS next_report_date
FROM biopsies LEFT JOIN reports USING (participant)
GROUP BY ALL
HAVING count(*) FILTER (report_date::DATE - biopsy_date::DATE BETWEEN 0 AND 30) = 0
