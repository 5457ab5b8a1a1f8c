-- The entry of each code: its list's last row that has a label field.
SELECT list_name, code, display_name AS label
FROM lookup_entries
WHERE has_label AND code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY list_name, code ORDER BY row_ord DESC) = 1
