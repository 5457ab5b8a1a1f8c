-- uses: specimen_rows, library_rows
WITH RECURSIVE mentions AS (
    SELECT specimen_id, participant FROM specimen_rows
    UNION ALL SELECT specimen_id, participant FROM library_rows
), links AS (
    SELECT DISTINCT a.participant, b.participant AS other
    FROM mentions a JOIN mentions b USING (specimen_id)
    WHERE a.participant <> b.participant AND trim(specimen_id, ' ') <> ''
), reach AS (
    SELECT participant, other FROM links
    UNION
    SELECT r.participant, l.other FROM reach r JOIN links l ON l.participant = r.other
)
SELECT participant, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
