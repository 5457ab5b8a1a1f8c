SELECT row_ord, nullif(participant_id, '') AS participant_id,
    nullif(document_date, '') AS document_date, doc_type_id, nullif(file_name, '') AS file_name,
    nullif(description, '') AS description, entered_at
FROM document_store
