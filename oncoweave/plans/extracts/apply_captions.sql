SELECT row_ord AS "Row", participant_id AS "Participant ID", document_date AS "Date",
    doc_type_id AS "Document Type", file_name AS "File Name", description AS "Description",
    entered_at AS "Entered"
FROM document_store
