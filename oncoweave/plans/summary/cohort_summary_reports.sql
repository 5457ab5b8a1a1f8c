-- uses: participant_summary, memberships
SELECT cohort, s.* FROM participant_summary s JOIN memberships USING (participant)
