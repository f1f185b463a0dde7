-- Distinct ends of links with both ends.
SELECT id, 'linked' AS attr FROM (
  SELECT src_id AS id FROM id_links WHERE dst_id IS NOT NULL
  UNION SELECT dst_id FROM id_links WHERE dst_id IS NOT NULL)
