-- uses: result_rows
WITH starts AS (
    SELECT *
    FROM result_rows
    WHERE has_biopsy AND marker IS NOT NULL
    WINDOW entries AS (PARTITION BY participant, biopsy_date, marker ORDER BY row_ord)
    QUALIFY row_number() OVER entries = 1 OR lag(recoded) OVER entries IS DISTINCT FROM recoded
)
SELECT participant, biopsy_date, marker, (row_number() OVER runs)::INT AS version_no,
    recoded AS status, row_ord AS from_row, lead(row_ord) OVER runs AS to_row, entered_at
FROM starts
WINDOW runs AS (PARTITION BY participant, biopsy_date, marker ORDER BY row_ord)
