-- uses: labels
SELECT code, label, count(*) AS uses
FROM labels JOIN copy_number_calls ON list_name = 'gene' AND code = gene_id
GROUP BY ALL
