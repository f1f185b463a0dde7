-- Distance from record 10000000001 to every reachable vertex.
WITH RECURSIVE v AS (
  SELECT record_id AS id FROM id_records
  UNION SELECT src_id FROM id_links WHERE src_id IS NOT NULL
  UNION SELECT dst_id FROM id_links WHERE dst_id IS NOT NULL
), e AS (
  SELECT src_id AS a, dst_id AS b FROM id_links WHERE dst_id IS NOT NULL AND src_id <> dst_id
  UNION SELECT dst_id, src_id FROM id_links WHERE dst_id IS NOT NULL AND src_id <> dst_id
), dist(id, d) USING KEY (id) AS (
  SELECT id, 0 FROM v WHERE id = 10000000001
  UNION
  SELECT e.b, min(l.d) + 1 FROM dist l JOIN e ON e.a = l.id LEFT JOIN recurring.dist r ON r.id = e.b
  GROUP BY e.b, r.d HAVING r.d IS NULL OR min(l.d) + 1 < r.d
)
SELECT id, CAST(d AS INTEGER) AS hops FROM dist
