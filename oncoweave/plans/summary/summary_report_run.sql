-- uses: participant_summary
SELECT report, participant_summary.*,
    subtype IS NOT DISTINCT FROM 'Undetermined'
        AND er IS DISTINCT FROM 'Positive' AND pr IS DISTINCT FROM 'Positive' AS warned
FROM participant_summary
JOIN (VALUES ('all'), ('cohort'), ('single')) AS reports(report) ON CASE report
    WHEN 'cohort' THEN participant IN (132, 133, 135, 136, 137, 147)
    WHEN 'single' THEN participant = 111
    ELSE true END
