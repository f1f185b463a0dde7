-- Smallest key received from link neighbours.
SELECT id, min(nb) AS min_neighbour FROM (
  SELECT dst_id AS id, src_id AS nb FROM id_links WHERE dst_id IS NOT NULL
  UNION ALL SELECT src_id, dst_id FROM id_links WHERE dst_id IS NOT NULL) GROUP BY id
