-- IDs clustered through shared groups, IDs and groups kept apart; each group
-- links its members to its smallest member.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT id, group_id FROM group_members WHERE id IS NOT NULL AND group_id IS NOT NULL
), star AS (
  SELECT p.id AS a, f.first AS b FROM pairs p
  JOIN (SELECT group_id, min(id) AS first FROM pairs GROUP BY group_id) f USING (group_id)
), edges AS (SELECT a, b FROM star WHERE a <> b UNION SELECT b, a FROM star WHERE a <> b),
nodes AS (SELECT DISTINCT id AS node FROM pairs),
lab(node, comp) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.b, min(l.comp) FROM lab l JOIN edges e ON e.a = l.node JOIN recurring.lab r ON r.node = e.b
  GROUP BY e.b, r.comp HAVING min(l.comp) < r.comp
)
SELECT node AS id, comp AS canonical_id, count(*) OVER (PARTITION BY comp) AS cluster_size,
       CAST(dense_rank() OVER (ORDER BY comp) AS INTEGER) AS cluster_id
FROM lab
