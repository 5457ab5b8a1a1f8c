-- uses: biopsy_subtypes
SELECT * EXCLUDE (participant) FROM biopsy_subtypes WHERE participant = 111
