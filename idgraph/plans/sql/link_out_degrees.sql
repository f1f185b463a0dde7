-- Outgoing links per source record.
SELECT src_id AS id, CAST(count(*) AS INTEGER) AS out_degree FROM id_links WHERE dst_id IS NOT NULL GROUP BY src_id
