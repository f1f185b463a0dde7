-- Every record with its out-degree, zero when none.
SELECT r.record_id, r.full_name, CAST(coalesce(d.n, 0) AS INTEGER) AS out_degree
FROM id_records r LEFT JOIN (
  SELECT src_id, count(*) AS n FROM id_links WHERE dst_id IS NOT NULL GROUP BY src_id) d
ON d.src_id = r.record_id
