-- Records plus link ends missing from them, with default attributes.
SELECT record_id, tax_id, full_name FROM id_records
UNION ALL
SELECT id, 'unknown', 'missing' FROM (
  SELECT src_id AS id FROM id_links WHERE src_id IS NOT NULL
  UNION SELECT dst_id FROM id_links WHERE dst_id IS NOT NULL
  EXCEPT SELECT record_id FROM id_records)
