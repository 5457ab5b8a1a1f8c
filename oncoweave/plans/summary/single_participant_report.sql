-- uses: participant_summary
SELECT * EXCLUDE (participant) FROM participant_summary WHERE participant = 111
