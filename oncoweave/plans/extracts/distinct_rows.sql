SELECT DISTINCT * EXCLUDE (row_ord, entered_at) FROM specimens
