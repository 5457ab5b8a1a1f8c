-- uses: write_report, memberships
SELECT r.* FROM write_report r JOIN memberships USING (participant) WHERE cohort = 'pilot'
