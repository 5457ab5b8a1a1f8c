-- uses: build_lookup_dictionary
WITH stored AS (
    SELECT 'receptor_results' AS source_table, COLUMNS(*)::VARCHAR FROM receptor_results
    UNION ALL BY NAME
    SELECT 'copy_number_calls' AS source_table, COLUMNS(*)::VARCHAR FROM copy_number_calls
    UNION ALL BY NAME
    SELECT 'sequence_variants' AS source_table, COLUMNS(*)::VARCHAR FROM sequence_variants
    UNION ALL BY NAME
    SELECT 'sequencing_libraries' AS source_table, COLUMNS(*)::VARCHAR FROM sequencing_libraries
    UNION ALL BY NAME
    SELECT 'specimens' AS source_table, COLUMNS(*)::VARCHAR FROM specimens
), cells AS (
    SELECT *
    FROM stored UNPIVOT INCLUDE NULLS (cell FOR data_index IN (COLUMNS(* EXCLUDE (source_table))))
), described AS (
    SELECT *, min(row_ord) OVER (PARTITION BY source_table, data_index) AS place,
        coalesce(string_split(lookup_key, '/')[2], lookup_key) AS key_name
    FROM column_models
    WHERE NOT hidden
        AND source_table IN ('receptor_results', 'copy_number_calls', 'sequence_variants',
                             'sequencing_libraries', 'specimens')
        AND EXISTS (SELECT 1 FROM information_schema.columns
                    WHERE table_name = source_table AND column_name = data_index)
    QUALIFY row_ord = max(row_ord) OVER (PARTITION BY source_table, data_index)
)
SELECT d.source_table,
    row_number() OVER (PARTITION BY d.source_table ORDER BY place)::INT AS column_no,
    d.data_index, caption,
    count(c.data_index) AS row_count,
    count(c.data_index) - count(CASE WHEN l.code IS NULL THEN cell ELSE label END) AS null_count,
    count(label) AS labeled_count
FROM described d
LEFT JOIN cells c ON c.source_table = d.source_table AND c.data_index = d.data_index
LEFT JOIN build_lookup_dictionary l
    ON l.list_schema = lookup_schema AND l.list_name = lookup_list AND l.key_column = key_name
    AND l.key_column <> 'ParticipantID' AND l.code::VARCHAR = cell
GROUP BY d.source_table, d.data_index, caption, place
