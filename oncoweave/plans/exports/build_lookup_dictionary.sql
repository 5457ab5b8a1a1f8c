SELECT list_schema, list_name, key_column, code,
    arg_max_null(display_name, row_ord) AS label, count(*) AS entry_count
FROM lookup_entries
WHERE has_label AND code IS NOT NULL
GROUP BY ALL
