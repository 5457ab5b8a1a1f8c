-- uses: labels
SELECT r.*, label AS marker
FROM receptor_results r JOIN labels ON list_name = 'marker' AND code = marker_id
WHERE label IN ('ER', 'PR', 'HER2', 'Ki-67', 'PD-L1', 'AR')
