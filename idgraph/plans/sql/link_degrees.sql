-- Links touching each record, either direction.
SELECT id, CAST(count(*) AS INTEGER) AS degree FROM (
  SELECT src_id AS id FROM id_links WHERE dst_id IS NOT NULL
  UNION ALL SELECT dst_id FROM id_links WHERE dst_id IS NOT NULL) GROUP BY id
