-- uses: participant_summary
SELECT * FROM participant_summary
