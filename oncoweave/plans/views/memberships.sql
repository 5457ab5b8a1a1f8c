SELECT DISTINCT cohort, TRY_CAST(participant_id AS BIGINT) AS participant
FROM cohort_members
WHERE cohort IS NOT NULL AND regexp_full_match(trim(participant_id, ' '), '[0-9]{1,18}')
