-- uses: biopsy_subtypes, memberships
SELECT b.* FROM biopsy_subtypes b JOIN memberships USING (participant) WHERE cohort = 'registry'
