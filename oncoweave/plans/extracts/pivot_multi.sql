-- uses: align_outer
SELECT participant, biopsy_date, COLUMNS(' Type$')
FROM (SELECT *, coalesce(*COLUMNS(' Type$')) AS any_cell FROM align_outer)
WHERE any_cell IS NOT NULL
