-- uses: library_rows
WITH best AS (
    SELECT *
    FROM library_rows
    WHERE is_last AND participant IS NOT NULL AND sample_code <> ''
    QUALIFY row_number() OVER (PARTITION BY participant, sample_code, library_type
                               ORDER BY read_count DESC NULLS LAST, library_id) = 1
)
SELECT participant, sample_code, e.library_id AS exome_library, e.read_count AS exome_reads,
    t.library_id AS transcriptome_library, t.read_count AS transcriptome_reads,
    e.library_id IS NOT NULL AND t.library_id IS NOT NULL AS paired
FROM (SELECT * FROM best WHERE library_type = 'Exome') e
FULL JOIN (SELECT * FROM best WHERE library_type = 'Transcriptome') t
    USING (participant, sample_code)
