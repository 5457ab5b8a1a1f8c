-- uses: biopsy_subtypes
SELECT subtype,
    row_number() OVER (PARTITION BY subtype ORDER BY
        sha256(participant || '|' || strftime(biopsy_date, '%Y-%m-%d %H:%M:%S')))::INT AS draw_no,
    participant, biopsy_date, count(*) OVER (PARTITION BY subtype) AS stratum_size
FROM biopsy_subtypes
QUALIFY draw_no <= 50
