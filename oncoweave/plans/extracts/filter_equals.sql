-- uses: decode_lookups
SELECT * FROM decode_lookups WHERE library_type_id = 'Exome'
