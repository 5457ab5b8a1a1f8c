-- uses: link_samples
SELECT *
FROM link_samples
WHERE participant_id IS NOT NULL AND collection_date IS NOT NULL AND specimen_id IS NOT NULL
