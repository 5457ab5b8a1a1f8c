-- uses: biopsy_subtypes, memberships
SELECT cohort, period, subtype, count(*) AS biopsies, count(DISTINCT participant) AS participants,
    count(*) / sum(count(*)) OVER (PARTITION BY cohort, period) AS share
FROM (SELECT *, unnest([strftime(biopsy_date, '%Y'), 'all']) AS period FROM biopsy_subtypes)
JOIN memberships USING (participant)
GROUP BY cohort, period, subtype
