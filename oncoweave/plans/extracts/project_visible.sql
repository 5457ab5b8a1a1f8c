SELECT specimen_id, participant_id, collection_date, tissue_site_id FROM specimens
