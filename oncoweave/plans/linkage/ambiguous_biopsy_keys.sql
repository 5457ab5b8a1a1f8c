-- uses: specimen_rows
SELECT participant, biopsy_date, count(*) AS specimen_count,
    list_sort(list_distinct(list(site))) AS sites,
    min(specimen_id) AS lowest_id, max(specimen_id) AS highest_id
FROM specimen_rows
WHERE is_last AND has_biopsy AND parent_specimen_id IS NULL
GROUP BY ALL
HAVING count(*) >= 2
