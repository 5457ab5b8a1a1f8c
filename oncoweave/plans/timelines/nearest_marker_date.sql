-- uses: observation_rows, typed_biopsies
SELECT s.participant, s.biopsy_date, t.biopsy_date AS marker_date, subtype,
    (t.biopsy_date::DATE - s.biopsy_date::DATE)::INT AS days_apart
FROM (SELECT DISTINCT participant, biopsy_date FROM observation_rows WHERE has_biopsy AND reported) s
LEFT JOIN typed_biopsies t
    ON t.participant = s.participant AND abs(t.biopsy_date::DATE - s.biopsy_date::DATE) <= 30
QUALIFY row_number() OVER (
    PARTITION BY s.participant, s.biopsy_date
    ORDER BY abs(epoch(t.biopsy_date) - epoch(s.biopsy_date)), t.biopsy_date) = 1
