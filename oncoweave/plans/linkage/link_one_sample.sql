-- uses: raw_links
SELECT DISTINCT participant_id, collection_date, library_id, specimen_id, marker, status
FROM raw_links
WHERE library_type = 'Transcriptome' AND sample_code = 'CTRL-A'
