-- Links with both end vertices' attributes.
WITH vx AS (
  SELECT record_id, tax_id, full_name FROM id_records
  UNION ALL
  SELECT id, 'unknown', 'missing' FROM (
    SELECT src_id AS id FROM id_links WHERE src_id IS NOT NULL
    UNION SELECT dst_id FROM id_links WHERE dst_id IS NOT NULL
    EXCEPT SELECT record_id FROM id_records))
SELECT l.link_id, l.link_type,
       {'record_id': s.record_id, 'tax_id': s.tax_id, 'full_name': s.full_name} AS src,
       {'record_id': d.record_id, 'tax_id': d.tax_id, 'full_name': d.full_name} AS dst
FROM id_links l JOIN vx s ON s.record_id = l.src_id JOIN vx d ON d.record_id = l.dst_id
WHERE l.dst_id IS NOT NULL
