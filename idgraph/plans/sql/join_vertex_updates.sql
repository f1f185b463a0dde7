-- Tax ID from each record's latest insert or update, else its own.
WITH u AS (
  SELECT record_id, arg_max_null(tax_id, (changed_at, change_seq)) AS tax_id, true AS matched
  FROM record_changes WHERE op IN ('insert', 'update') GROUP BY record_id)
SELECT r.record_id, CASE WHEN u.matched THEN u.tax_id ELSE r.tax_id END AS tax_id
FROM id_records r LEFT JOIN u USING (record_id)
