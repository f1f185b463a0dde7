-- Links whose source key exceeds their target key.
SELECT link_id, src_id, dst_id, link_type FROM id_links WHERE dst_id IS NOT NULL AND src_id > dst_id
