-- Links among branch records.
SELECT link_id, src_id, dst_id FROM id_links
WHERE dst_id IS NOT NULL
  AND src_id IN (SELECT record_id FROM id_records WHERE source_system = 'branch')
  AND dst_id IN (SELECT record_id FROM id_records WHERE source_system = 'branch')
