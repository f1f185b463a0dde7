-- Tax IDs on more than 50 records.
SELECT tax_id, count(*) AS n_records, count(DISTINCT full_name) AS n_names
FROM id_records WHERE tax_id IS NOT NULL GROUP BY tax_id HAVING count(*) > 50
