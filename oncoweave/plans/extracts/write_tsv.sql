SELECT row_ord, nullif(specimen_id, '') AS specimen_id,
    nullif(participant_id, '') AS participant_id, nullif(collection_date, '') AS collection_date,
    tissue_site_id, nullif(parent_specimen_id, '') AS parent_specimen_id, entered_at
FROM specimens
