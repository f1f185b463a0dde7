-- Vertices of the link graph and online records.
SELECT (SELECT count(*) FROM (
          SELECT record_id AS id FROM id_records
          UNION SELECT src_id FROM id_links WHERE src_id IS NOT NULL
          UNION SELECT dst_id FROM id_links WHERE dst_id IS NOT NULL)) AS n_vertices,
       (SELECT count(*) FROM id_records WHERE source_system = 'online') AS n_matching
