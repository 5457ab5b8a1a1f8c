SELECT * RENAME (collection_date AS date_text) FROM copy_number_calls
