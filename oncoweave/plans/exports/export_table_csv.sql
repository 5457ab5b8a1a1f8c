-- uses: library_rows
SELECT nullif(library_id, '') AS library_id, nullif(participant_id, '') AS participant_id,
    nullif(sample_code, '') AS sample_code, nullif(specimen_id, '') AS specimen_id,
    nullif(library_type, '') AS library_type, nullif(instrument, '') AS instrument,
    read_count, nullif(notes, '') AS notes
FROM library_rows
