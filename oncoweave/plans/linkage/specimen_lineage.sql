-- uses: specimen_rows
-- Walks down from the ends of the chains; whatever is never reached leads into a circle.
WITH RECURSIVE known AS (
    SELECT * FROM specimen_rows WHERE is_last
), reached AS (
    SELECT specimen_id,
        CASE WHEN parent_specimen_id IS NULL THEN 'rooted' ELSE 'dangling' END AS outcome,
        specimen_id AS root_id, 0 AS depth, biopsy_date AS root_date
    FROM known k
    WHERE NOT EXISTS (SELECT 1 FROM known p WHERE p.specimen_id = k.parent_specimen_id)
    UNION ALL
    SELECT k.specimen_id, outcome, root_id, depth + 1, root_date
    FROM known k JOIN reached r ON r.specimen_id = k.parent_specimen_id
)
SELECT specimen_id, coalesce(outcome, 'cyclic') AS outcome, root_id, depth, root_date
FROM known LEFT JOIN reached USING (specimen_id)
