-- uses: labels
SELECT c.*
FROM copy_number_calls c JOIN labels ON list_name = 'gene' AND code = gene_id
WHERE label IN ('ERBB2', 'CCND1', 'CDKN2A')
