-- Three rounds of smallest-label propagation.
WITH v AS (
  SELECT record_id AS id FROM id_records
  UNION SELECT src_id FROM id_links WHERE src_id IS NOT NULL
  UNION SELECT dst_id FROM id_links WHERE dst_id IS NOT NULL
), e AS (
  SELECT src_id AS a, dst_id AS b FROM id_links WHERE dst_id IS NOT NULL AND src_id <> dst_id
  UNION SELECT dst_id, src_id FROM id_links WHERE dst_id IS NOT NULL AND src_id <> dst_id
),
l1 AS (SELECT v.id, least(v.id, min(e.a)) AS label FROM v LEFT JOIN e ON e.b = v.id GROUP BY v.id),
l2 AS (SELECT l.id, least(l.label, min(n.label)) AS label FROM l1 l LEFT JOIN e ON e.b = l.id LEFT JOIN l1 n ON n.id = e.a GROUP BY l.id, l.label),
l3 AS (SELECT l.id, least(l.label, min(n.label)) AS label FROM l2 l LEFT JOIN e ON e.b = l.id LEFT JOIN l2 n ON n.id = e.a GROUP BY l.id, l.label)
SELECT id, label FROM l3
