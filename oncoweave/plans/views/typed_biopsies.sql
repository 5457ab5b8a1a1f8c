-- uses: biopsy_subtypes
SELECT participant, biopsy_date, subtype FROM biopsy_subtypes WHERE subtype <> 'Undetermined'
