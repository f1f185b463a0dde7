-- Size, link count and depth of every component of two or more vertices.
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
),
dist(id, d) USING KEY (id) AS (
  SELECT id, 0 FROM lab WHERE id = component
  UNION
  SELECT e.b, min(l.d) + 1 FROM dist l JOIN e ON e.a = l.id LEFT JOIN recurring.dist r ON r.id = e.b
  GROUP BY e.b, r.d HAVING r.d IS NULL OR min(l.d) + 1 < r.d
), sizes AS (SELECT component, count(*) AS n_vertices FROM lab GROUP BY component),
edges AS (SELECT lab.component, count(*) AS n_edges FROM id_links l JOIN lab ON lab.id = l.src_id
          WHERE l.dst_id IS NOT NULL GROUP BY lab.component),
depth AS (SELECT lab.component, max(dist.d) AS depth FROM lab JOIN dist USING (id) GROUP BY lab.component)
SELECT s.component, s.n_vertices, coalesce(e.n_edges, 0) AS n_edges, CAST(d.depth AS INTEGER) AS depth
FROM sizes s LEFT JOIN edges e USING (component) JOIN depth d USING (component)
WHERE s.n_vertices >= 2
