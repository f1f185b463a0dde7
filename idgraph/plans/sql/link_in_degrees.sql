-- Incoming links per target record.
SELECT dst_id AS id, CAST(count(*) AS INTEGER) AS in_degree FROM id_links WHERE dst_id IS NOT NULL GROUP BY dst_id
