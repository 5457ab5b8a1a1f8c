-- uses: labels
SELECT *
FROM document_store
WHERE entered_at >= '2020-01-01' AND doc_type_id IN (
    SELECT code FROM labels
    WHERE list_name = 'doc_type' AND label IN ('Pathology Report', 'Sequencing Report'))
