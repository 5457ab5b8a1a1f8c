-- uses: participant_alterations
-- Grows each frequent set by one larger member at a time, keeping the list of who has it.
WITH RECURSIVE population AS (
    SELECT count(DISTINCT participant) AS size FROM participant_alterations
), sets AS (
    SELECT alteration AS alterations, alteration AS largest, 1 AS set_size,
        list(participant) AS holders
    FROM participant_alterations
    GROUP BY alteration
    UNION ALL
    SELECT s.alterations || ';' || alteration, alteration, set_size + 1, list(participant)
    FROM (SELECT * EXCLUDE (holders), unnest(holders) AS holder FROM sets) s
    JOIN participant_alterations ON participant = holder AND alteration > largest
    GROUP BY s.alterations, alteration, set_size
    HAVING count(*) >= 10 AND count(*) * 100 >= (SELECT size FROM population)
)
SELECT alterations, set_size, len(holders) AS participants,
    len(holders) / (SELECT size FROM population) AS support
FROM sets
WHERE set_size >= 2
