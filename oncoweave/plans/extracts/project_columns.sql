SELECT participant_id, library_id, specimen_id FROM sequencing_libraries
