-- The component of record 10000000001.
WITH RECURSIVE v AS (
  SELECT record_id AS id FROM id_records
  UNION SELECT src_id FROM id_links WHERE src_id IS NOT NULL
  UNION SELECT dst_id FROM id_links WHERE dst_id IS NOT NULL
), e AS (
  SELECT src_id AS a, dst_id AS b FROM id_links WHERE dst_id IS NOT NULL AND src_id <> dst_id
  UNION SELECT dst_id, src_id FROM id_links WHERE dst_id IS NOT NULL AND src_id <> dst_id
), lab(id, component) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT e.b, min(l.component) FROM lab l JOIN e ON e.a = l.id JOIN recurring.lab r ON r.id = e.b
  GROUP BY e.b, r.component HAVING min(l.component) < r.component
)
SELECT id, CAST(10000000001 AS BIGINT) AS label FROM lab WHERE component = (SELECT component FROM lab WHERE id = 10000000001)
