-- uses: biopsy_subtypes
SELECT participant, biopsy_date, er, pr, her2
FROM biopsy_subtypes
WHERE ('Positive' IN (er, pr)) IS NOT TRUE AND subtype <> 'Triple Negative'
