-- uses: library_rows, specimen_rows
SELECT l.row_ord, library_id, specimen_id, l.participant AS library_participant,
    o.participant AS specimen_owner,
    bool_or(l.participant = o.participant) OVER (PARTITION BY l.row_ord) AS also_owned
FROM library_rows l
JOIN (SELECT DISTINCT specimen_id, participant FROM specimen_rows) o USING (specimen_id)
QUALIFY l.participant <> o.participant
