-- uses: participant_summary
SELECT * FROM participant_summary WHERE participant >= 100 AND participant < 200
