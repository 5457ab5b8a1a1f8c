-- uses: library_rows
SELECT row_ord, library_id, participant_id, sample_code, specimen_id,
    library_type AS library_type_id, instrument AS instrument_id, read_count, notes, entered_at
FROM library_rows
