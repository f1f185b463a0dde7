-- The 20 clusters with the most ID tokens.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT id, group_id FROM group_members WHERE id IS NOT NULL AND group_id IS NOT NULL
), edges AS (
  SELECT id AS a, group_id AS b FROM pairs UNION SELECT group_id, id FROM pairs
), nodes AS (SELECT DISTINCT a AS node FROM edges),
lab(node, comp) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.b, min(l.comp)
  FROM lab l JOIN edges e ON e.a = l.node JOIN recurring.lab r ON r.node = e.b
  GROUP BY e.b, r.comp HAVING min(l.comp) < r.comp
)
, ids AS (SELECT DISTINCT id AS node FROM pairs), grps AS (SELECT DISTINCT group_id AS node FROM pairs),
stats AS (
  SELECT l.comp AS first_node,
         count(*) FILTER (WHERE i.node IS NOT NULL) AS n_ids,
         count(*) FILTER (WHERE g.node IS NOT NULL) AS n_groups
  FROM lab l LEFT JOIN ids i USING (node) LEFT JOIN grps g USING (node) GROUP BY l.comp)
SELECT CAST(row_number() OVER (ORDER BY n_ids DESC, first_node) AS INTEGER) AS rank, first_node, n_ids, n_groups
FROM stats ORDER BY n_ids DESC, first_node LIMIT 20
